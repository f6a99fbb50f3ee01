"""Column-level functions. All are built-in Spark expressions, so they stay in codegen."""

from tarmac.functions.numeric import (
    cast_nullable_int, to_nullable_long, whole_double_to_long, whole_number_text_to_long,
)
from tarmac.functions.text import first_token, iso2_code, regex_extract, sentinel_to_null, string_prefix
from tarmac.functions.timestamps import hours_between, parse_timestamp

__all__ = [
    "cast_nullable_int", "first_token", "hours_between", "iso2_code", "parse_timestamp", "regex_extract",
    "sentinel_to_null", "string_prefix", "to_nullable_long", "whole_double_to_long",
    "whole_number_text_to_long",
]
