"""Seeded pseudo-random values that do not depend on partitioning.

``rand(seed)`` changes with the number of partitions. Here every value is a hash of
``(seed, tag, row id)``: the same seed, tag and id give the same value on any cluster,
and each column uses its own tag so columns are independent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.timestamps import _col

MICROS_PER_DAY = 86_400_000_000


def uniform_hash(seed: int, tag: str, row_id: Column | str) -> Column:
    """A non-negative 63-bit hash of ``(seed, tag, row_id)``."""
    return F.xxhash64(F.lit(seed), F.lit(tag), _col(row_id)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def random_int(seed: int, tag: str, row_id: Column | str, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high)``; ``high`` is excluded."""
    return (F.lit(low) + F.pmod(uniform_hash(seed, tag, row_id), F.lit(high - low))).cast("bigint")


def random_choice(seed: int, tag: str, row_id: Column | str, values: Sequence[str]) -> Column:
    """Uniform pick from a literal list."""
    index = F.pmod(uniform_hash(seed, tag, row_id), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def random_timestamp(
    seed: int,
    tag: str,
    row_id: Column | str,
    start: dt.datetime = dt.datetime(2010, 1, 1, 0, 0),
    end: dt.datetime = dt.datetime(2024, 12, 31, 23, 59),
) -> Column:
    """Uniform ``timestamp_ntz`` with microseconds in ``[start, end)``.

    Built from a day offset and a time of day, so no time zone is involved.
    """
    span = int((end - start) / dt.timedelta(microseconds=1))
    start_micros = int((start - dt.datetime(start.year, start.month, start.day)) / dt.timedelta(microseconds=1))
    offset = F.pmod(uniform_hash(seed, tag, row_id), F.lit(span)) + F.lit(start_micros)
    day = F.date_add(F.lit(start.date()), (offset / F.lit(MICROS_PER_DAY)).cast("int"))
    of_day = F.pmod(offset, F.lit(MICROS_PER_DAY))
    seconds = (F.pmod(of_day, F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (of_day / F.lit(3_600_000_000)).cast("int"),
        F.pmod((of_day / F.lit(60_000_000)).cast("bigint"), F.lit(60)).cast("int"),
        seconds,
    )


def random_digits(seed: int, tag: str, row_id: Column | str, n: int = 9, prefix: str = "0") -> Column:
    """``prefix`` followed by ``n`` uniform random digits, such as a zero-led phone number."""
    number = F.pmod(uniform_hash(seed, tag, row_id), F.lit(10**n))
    return F.concat(F.lit(prefix), F.lpad(number.cast("string"), n, "0"))


# Syllables that invented names are made of; two or three of them form one word.
NAME_SYLLABLES = [
    "ka", "lo", "mi", "ra", "ten", "vo", "shi", "dan", "el", "ru", "po", "zi", "an", "mar", "ne", "tho",
    "bel", "cor", "di", "fa", "gu", "ha", "is", "jo", "ke", "lin", "mo", "na", "or", "pe", "qua", "ri",
]

# Reserved example domains for invented email addresses.
EXAMPLE_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.com", "travel.example.net"]


def invented_word(seed: int, tag: str, row_id: Column | str) -> Column:
    """A capitalised word of two or three syllables, e.g. ``Kamira``."""
    parts = [random_choice(seed, f"{tag}:s{i}", row_id, NAME_SYLLABLES) for i in range(3)]
    third = F.when(F.pmod(uniform_hash(seed, f"{tag}:len", row_id), F.lit(2)) == 0, parts[2]).otherwise(F.lit(""))
    return F.initcap(F.concat(parts[0], parts[1], third))


def invented_email(seed: int, tag: str, row_id: Column | str) -> Column:
    """An address at a reserved example domain, unrelated to any name drawn for the row."""
    local = F.lower(invented_word(seed, f"{tag}:local", row_id))
    digits = random_int(seed, f"{tag}:num", row_id, 0, 10_000).cast("string")
    return F.concat(local, digits, F.lit("@"), random_choice(seed, f"{tag}:domain", row_id, EXAMPLE_DOMAINS))


def synthetic_identity(seed: int, row_id: Column | str) -> Column:
    """An invented person: ``struct(first_name, last_name, email)``, each drawn independently.

    Names are single invented words and the address is at a reserved example domain, so
    no real person is described and the email is unrelated to the names.
    """
    return F.struct(
        invented_word(seed, "first_name", row_id).alias("first_name"),
        invented_word(seed, "last_name", row_id).alias("last_name"),
        invented_email(seed, "email", row_id).alias("email"),
    )
