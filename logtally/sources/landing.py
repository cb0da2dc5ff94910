"""Typed views of raw landed record lines, with the invalid lines set aside.

Landed files hold small delimited records without header lines; the first
folder of a file name is the record kind.  Each ``parse_*`` function takes the
raw lines (``line_id, file_name, line_no, line``) of any kinds, keeps its own
kind, and returns the typed columns plus a boolean ``valid``; callers split on
it so every line either becomes a typed row or goes to quarantine.

Field layouts per kind:

* ``sales``: ``day,amount,user_id`` - exactly 3 comma fields, decimal amount.
* ``visits``: ``day,user_id`` - exactly 2 comma fields, digits-only user.
* ``scores``: ``class score`` - exactly 2 single-space fields, 32-bit score.
* ``pairs``: ``first second`` - exactly 2 single-space 32-bit integers.
* ``numbers``: one 32-bit integer per line.
* ``products``: ``product``, ``category``, ``revenue`` separated by U+0001,
  at least 3 fields, 32-bit revenue.
* ``students``: ``id,name,age`` - at least 3 comma fields, 32-bit id and age.

Splitting follows Java's ``String.split``: trailing empty fields are dropped,
so ``2025-10-03,15.20,`` (a sale without user) has only two fields.
"""

from __future__ import annotations

import typing
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.numbers import (
    digits_only,
    parse_decimal,
    parse_digits_id,
    parse_int32,
    parse_int64,
)
from logtally.functions.text import java_split, keep_all_split

PRODUCT_SEP = "\u0001"  # field separator of product files
TEXT_TABLE_NULL = "\\N"  # how text tables write a null field


def kind_of(file_name: Column) -> Column:
    """Record kind: the part of the file name before the first '/'."""
    return F.substring_index(file_name, "/", 1)


def of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of one record kind; the prefix test reaches the Parquet scan."""
    return lines.where(F.col("file_name").startswith(f"{kind}/"))


def _get(arr: Column, i: int) -> Column:
    return F.get(arr, i)


@dataclass(frozen=True)
class Student:
    """A record of the student files; its fields stand in the order of the file's columns."""

    id: int
    name: str
    age: int


def record_columns(fields: Column, record_type: type) -> dict[str, Column]:
    """The split fields as columns of a record type, by position, null where one is not of its type."""
    parsers = {int: parse_int32, str: lambda text: text}
    hints = typing.get_type_hints(record_type)
    return {name: parsers[kind](_get(fields, i)) for i, (name, kind) in enumerate(hints.items())}


@dataclass(frozen=True)
class Layout:
    """How the lines of one record kind are split, typed and checked.

    ``columns`` maps the split fields (or the whole line when ``sep`` is
    None) to the typed output columns; ``rule`` says, from the fields and
    those columns, whether a line fits the layout.
    """

    kind: str
    sep: str | None
    columns: Callable[[Column], dict[str, Column]]
    rule: Callable[[Column, dict[str, Column]], Column]

    def fields(self) -> Column:
        line = F.col("line")
        return line if self.sep is None else java_split(line, self.sep)

    def typed(self) -> tuple[dict[str, Column], Column]:
        f = self.fields()
        cols = self.columns(f)
        return cols, F.coalesce(self.rule(f, cols), F.lit(False))


LAYOUTS = {
    layout.kind: layout
    for layout in (
        Layout(
            "sales", ",",
            lambda f: {
                "sale_day": _get(f, 0),
                "amount": parse_decimal(_get(f, 1)),
                "user_id": parse_digits_id(_get(f, 2)),
                "user_digits": digits_only(_get(f, 2)),
                "signed_user_id": parse_int64(_get(f, 2)),
            },
            lambda f, c: (F.size(f) == 3) & c["amount"].isNotNull(),
        ),
        Layout(
            "visits", ",",
            lambda f: {
                "visit_day": _get(f, 0),
                "user_id": parse_digits_id(_get(f, 1)),
                "user_digits": digits_only(_get(f, 1)),
            },
            lambda f, c: (F.size(f) == 2) & c["user_digits"].isNotNull(),
        ),
        Layout(
            "scores", " ",
            lambda f: {"class": _get(f, 0), "score": parse_int32(_get(f, 1))},
            lambda f, c: (F.size(f) == 2) & c["score"].isNotNull(),
        ),
        Layout(
            "pairs", " ",
            lambda f: {"first": parse_int32(_get(f, 0)), "second": parse_int32(_get(f, 1))},
            lambda f, c: (F.size(f) == 2) & c["first"].isNotNull() & c["second"].isNotNull(),
        ),
        Layout(
            "numbers", None,
            lambda line: {"n": parse_int32(line)},
            lambda line, c: c["n"].isNotNull(),
        ),
        Layout(
            "products", PRODUCT_SEP,
            lambda f: {
                "product": _get(f, 0),
                "category": _get(f, 1),
                "revenue": parse_int32(_get(f, 2)),
            },
            lambda f, c: (F.size(f) >= 3) & c["revenue"].isNotNull(),
        ),
        Layout(
            "students", ",",
            lambda f: record_columns(f, Student),
            lambda f, c: (F.size(f) >= 3) & c["id"].isNotNull() & c["age"].isNotNull(),
        ),
    )
}


def parse(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of ``kind`` with their typed columns and a boolean ``valid``."""
    cols, valid = LAYOUTS[kind].typed()
    return of_kind(lines, kind).select(
        "line_id", "file_name", "line_no", "line",
        *[c.alias(name) for name, c in cols.items()],
        valid.alias("valid"),
    )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Sales lines -> ``sale_day, amount, user_id, signed_user_id, valid``.

    ``amount`` is an exact decimal; ``user_id`` is the third field when it
    is digits only, else null, and ``signed_user_id`` also accepts a leading
    minus.  A line with a non-numeric user is still a valid sale.
    """
    return parse(lines, "sales")


def parse_visits(lines: DataFrame) -> DataFrame:
    """Visit lines -> ``visit_day, user_id, user_digits, valid``.

    ``user_digits`` is the id as text, of any length; ``user_id`` is null beyond 64 bits.
    """
    return parse(lines, "visits")


def parse_scores(lines: DataFrame) -> DataFrame:
    """Class score lines -> ``class, score, valid``."""
    return parse(lines, "scores")


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Integer pair lines -> ``first, second, valid``."""
    return parse(lines, "pairs")


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Number lines -> ``n, valid``."""
    return parse(lines, "numbers")


def parse_products(lines: DataFrame) -> DataFrame:
    """Product lines -> ``product, category, revenue, valid``."""
    return parse(lines, "products")


def parse_students(lines: DataFrame) -> DataFrame:
    """Student lines -> ``id, name, age, valid`` (strict layout)."""
    return parse(lines, "students")


def parse_students_lenient(lines: DataFrame) -> DataFrame:
    """Student lines read the way a text table reads them.

    Every line becomes a row ``id INT, name STRING, age INT``: all fields are
    kept (trailing empty ones too), missing fields are null, ``\\N`` is null,
    a non-integer id or age is null and an empty name stays empty.
    """
    f = keep_all_split(F.col("line"), ",")

    def field(i: int) -> Column:
        v = _get(f, i)
        return F.when(v != F.lit(TEXT_TABLE_NULL), v)

    return of_kind(lines, "students").select(
        parse_int32(field(0)).alias("id"),
        field(1).alias("name"),
        parse_int32(field(2)).alias("age"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the lines that fit their layout."""
    return parsed.where(F.col("valid")).drop("valid")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the raw line and where it came from."""
    return parsed.where(~F.col("valid")).select(
        "line_id", kind_of(F.col("file_name")).alias("kind"), "file_name", "line_no", "line"
    )


def validate_all(lines: DataFrame) -> DataFrame:
    """Every landed line with its kind and whether it fits that kind's layout.

    One pass over the lines: the layout rule is chosen per row by kind, so
    the input is scanned once whatever the number of kinds.  Lines of an
    unknown kind are invalid.
    """
    kind = kind_of(F.col("file_name"))
    ok = F.lit(False)
    for name, layout in reversed(LAYOUTS.items()):
        ok = F.when(kind == name, layout.typed()[1]).otherwise(ok)
    return lines.select("line_id", kind.alias("kind"), "file_name", "line_no", "line",
                        ok.alias("valid"))
