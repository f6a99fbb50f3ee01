"""Casting of loosely typed numeric text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.timestamps import _col

# Optional sign, digits, and optionally a dot followed only by zeros ("12", "-3", "12.0", "12.").
# The end anchor is \z: Java's $ would also accept a trailing line break.
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)([.]0*)?\z"


def whole_number_text_to_long(c: Column | str) -> Column:
    """Whole-number text to bigint: ``'12.0'`` -> 12; ``'12.5'``, blanks, letters, overflow -> null."""
    return F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def whole_double_to_long(c: Column | str) -> Column:
    """A double holding a whole number to bigint; fractions, NaN, infinities and overflow -> null."""
    x = _col(c)
    whole = (~F.isnan(x)) & (F.floor(x) == x) & (F.abs(x) < F.lit(9.2e18))
    return F.when(whole, x.try_cast("bigint"))


def to_nullable_long(c: Column | str, data_type: T.DataType) -> Column:
    """Convert a column of ``data_type`` to bigint, keeping only exact whole numbers."""
    x = _col(c)
    if isinstance(data_type, T.StringType):
        return whole_number_text_to_long(x)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return whole_double_to_long(x)
    if isinstance(data_type, T.DecimalType):
        return F.when(F.floor(x) == x, x.try_cast("bigint"))
    if isinstance(data_type, T.NullType):
        return F.lit(None).cast("bigint")
    return x.try_cast("bigint")


def cast_nullable_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the named columns to bigint in place, keeping only exact whole numbers.

    Text such as ``'201.0'`` becomes 201, ``'12.5'`` or letters become null, and doubles
    convert only when whole. Absent columns are ignored.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_nullable_long(c, present[c]) for c in columns if c in present})
