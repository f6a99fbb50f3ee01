"""String helpers used by the cleaning jobs and the generator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.timestamps import _col

# A two-letter ISO prefix: two ASCII letters, digits or underscores at the very start.
ISO2_PATTERN = r"^([A-Za-z0-9_]{2})"


def sentinel_to_null(c: Column | str, sentinel: str) -> Column:
    """Null a value that is exactly ``sentinel`` (such as the text ``\\N``); keep all others."""
    return F.nullif(_col(c), F.lit(sentinel))


def regex_extract(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern``'s ``group``; null when the text is null or does not match.

    Spark's ``regexp_extract`` gives an empty string on no match; this returns null so that
    a code that failed to parse can never join to anything.
    """
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def iso2_code(c: Column | str) -> Column:
    """Two-letter code at the start of an ISO field, ``TH / THA`` -> ``TH``, else null.

    No trimming and no case change: a leading blank gives null and ``th / tha`` gives ``th``.
    """
    return regex_extract(c, ISO2_PATTERN, 1)


def string_prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters of any kind (Unicode code points); shorter text is returned whole."""
    return F.substring(_col(c), 1, n)


def first_token(c: Column | str) -> Column:
    """First maximal run of non-white-space characters, skipping leading blanks; null if none.

    White space is space, tab and line breaks; hyphens and any script belong to the word.
    """
    return regex_extract(c, r"([^ \t\n\r\f\u000B]+)", 1)
