"""Column expressions shared by the jobs; all run inside the JVM."""

from logtally.functions.dates import (
    day_of,
    day_text,
    report_day,
    shift_time,
    time_of_day_micros,
    time_text,
)
from logtally.functions.jsonfields import json_int, json_object, json_string, json_string_array
from logtally.functions.numbers import (
    DECIMAL_TEXT,
    DIGITS_TEXT,
    INT_TEXT,
    parse_decimal,
    parse_digits_id,
    parse_int32,
)
from logtally.functions.records import row_to_map
from logtally.functions.text import java_split, keep_all_split, utf16_length

__all__ = [
    "DECIMAL_TEXT",
    "DIGITS_TEXT",
    "INT_TEXT",
    "day_of",
    "day_text",
    "java_split",
    "json_int",
    "json_object",
    "json_string",
    "json_string_array",
    "keep_all_split",
    "parse_decimal",
    "parse_digits_id",
    "parse_int32",
    "report_day",
    "row_to_map",
    "shift_time",
    "time_of_day_micros",
    "time_text",
    "utf16_length",
]
