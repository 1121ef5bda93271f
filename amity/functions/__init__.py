"""Column expressions: each takes and returns ``pyspark.sql.Column``."""

from amity.functions.text import (
    INTEGER_TEXT, DECIMAL_TEXT, drop_trailing_cr, split_fields, parse_long, parse_int,
    parse_double, is_integer_text, format_list, pair_key, parse_number,
)
from amity.functions.aggregates import truncated_mean
from amity.functions.dates import DATE_TEXT, parse_birth_date, age_years
from amity.functions.lists import retain_common

__all__ = [
    "INTEGER_TEXT", "DECIMAL_TEXT", "drop_trailing_cr", "split_fields", "parse_long",
    "parse_int", "parse_double", "is_integer_text", "format_list", "pair_key", "parse_number",
    "truncated_mean",
    "DATE_TEXT", "parse_birth_date", "age_years",
     "retain_common",
]
