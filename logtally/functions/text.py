"""String splitting and length with the semantics of line-oriented Java tools.

Line-oriented record files are split the way ``java.lang.String.split`` does
it: leading and inner empty fields are kept, trailing empty fields are
dropped.  So ``"a  b "`` split on a space gives ``["a", "", "b"]``, an empty
line gives ``[""]`` and a line made only of separators gives ``[]``.  Spark's
own ``split`` keeps trailing empties, so the trailing run of separators is cut
off first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(sep: str) -> str:
    # Literal separator as a Java regular expression.
    return re.escape(sep)


def java_split(c: Column | str, sep: str) -> Column:
    """Split on the character ``sep`` and drop trailing empty fields."""
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    c = _col(c)
    pat = _pattern(sep)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pat, -1))
    )


def keep_all_split(c: Column | str, sep: str) -> Column:
    """Split on the literal ``sep`` keeping every field, trailing empties too."""
    return F.split(_col(c), _pattern(sep), -1)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")
