"""Text forms of result values, as written into result folders.

A count prints as a bare integer. A ranking line is ``(item,value)`` with no
quoting or escaping. A 32-bit measure prints through Spark's float-to-text
cast, which gives the short form that reads back to the same float
(``4.318``, ``1.0``); widening to double first would print
``4.317999839782715``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(c: Column | str) -> Column:
    """The value's own text form, without any widening."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def ranking_line(item: Column | str, value: Column | str) -> Column:
    """``(item,value)`` for one ranked row."""
    item = F.col(item) if isinstance(item, str) else item
    return F.concat(F.lit("("), item, F.lit(","), value_text(value), F.lit(")"))
