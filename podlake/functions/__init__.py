"""Column expressions shared by the jobs: keys, safe parsing and text clean-up.

Every function returns a Spark ``Column`` built from built-in expressions, so
the jobs stay inside whole-stage code generation.
"""

from podlake.functions.keys import surrogate_key, nullable_key, EMPTY_KEY
from podlake.functions.parsing import (
    parse_timestamp,
    parse_date,
    parse_whole_number,
    parse_money,
    blank_to_null,
    enum_text,
    title_case,
    seconds_between,
    half_up_minutes,
    is_numeric_text,
    is_timestamp_text,
)

__all__ = [
    "surrogate_key", "nullable_key", "EMPTY_KEY",
    "parse_timestamp", "parse_date", "parse_whole_number", "parse_money",
    "blank_to_null", "enum_text", "title_case", "seconds_between",
    "half_up_minutes", "is_numeric_text", "is_timestamp_text",
]
