"""Strict number parsing for fields of landed text records.

A field is a number only when its whole text matches the pattern: Spark's
casts would otherwise accept surrounding spaces, a leading ``+`` or a trailing
newline.  Values that match but do not fit the target type give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns (\A and \z anchor at the absolute start and end).
INT_TEXT = r"\A-?[0-9]+\z"  # optional minus sign, then decimal digits
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"  # as INT_TEXT, plus optional .digits
DIGITS_TEXT = r"\A[0-9]+\z"  # digits only: no sign, no spaces

# Exact type for summing money amounts, and the texts whose decimals it holds.
AMOUNT_SUM_TYPE = "decimal(38,10)"
AMOUNT_TEXT = r"\A-?[0-9]+(\.[0-9]{1,10}0*)?\z"


def parse_int32(c: Column) -> Column:
    """32-bit signed integer, or null when the text is not one."""
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_int64(c: Column) -> Column:
    """64-bit signed integer, or null when the text is not one."""
    return F.when(c.rlike(INT_TEXT), c.try_cast("bigint"))


def parse_digits_id(c: Column) -> Column:
    """Non-negative 64-bit id written as digits only, or null."""
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("bigint"))


def digits_only(c: Column) -> Column:
    """A number of any length written as digits only, without leading zeros, or null.

    Equal numbers have equal texts, so ids beyond 64 bits can be counted and compared.
    """
    return F.when(c.rlike(DIGITS_TEXT), F.regexp_replace(c, r"\A0+(?=[0-9])", ""))


def parse_decimal(c: Column, decimal_type: str = AMOUNT_SUM_TYPE) -> Column:
    """Exact decimal value of a plain decimal text, or null if there is none or it would be rounded."""
    return F.when(c.rlike(AMOUNT_TEXT), c.try_cast(decimal_type))
