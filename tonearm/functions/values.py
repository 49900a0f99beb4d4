"""Validation of raw text cells.

Every measure arrives as text. A measure is usable only when its text, less
surrounding spaces, is a plain finite decimal number that fits a 32-bit
float; it is then taken at 32-bit precision. Anything else (empty, ``NA``,
``n/a``, ``nan``, ``inf``, ``Infinity``, ``1e50``, suffixed or hex spellings)
becomes NULL, so each query decides for itself which rows it can use.

All helpers return JVM-side column expressions; nothing here runs in Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent: what "a decimal number"
# means for the measure columns. Spark's own float cast would also accept
# "1.5f", "0x1p3", "nan" and "Infinity", which are not valid measures.
# "(?!.)" is the end of the text; "$" would also fit before a last line break.
DECIMAL_TEXT = r"(?s)^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?(?!.)"

# Years are kept only when the text is all digits.
DIGITS_TEXT = r"(?s)^[0-9]+(?!.)"

# The seven measure columns of a song row.
SONG_MEASURES = (
    "duration", "loudness", "tempo", "key_confidence",
    "artist_familiarity", "artist_hotness", "song_hotness",
)

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True for a non-null, non-empty id; ids are never trimmed."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def measure(c: Column | str, as_type: str = "float") -> Column:
    """The cell as a finite ``as_type`` number, or NULL when not valid.

    ``-0.0`` is folded into ``0.0`` so both spellings are one value. For a
    column name the expression is given to Spark as one SQL expression,
    which is much cheaper to build than the same tree call by call.
    """
    if isinstance(c, str):
        text = f"trim(`{c}`)"
        value = f"try_cast({text} AS {as_type})"
        return F.expr(
            f"CASE WHEN {text} RLIKE '{DECIMAL_TEXT}' "
            f"AND abs({value}) < CAST('Infinity' AS {as_type}) "
            f"THEN {value} + CAST(0.0 AS {as_type}) END")
    text = F.trim(_col(c))
    value = text.try_cast(as_type)
    ok = text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(_INF))
    # Adding +0.0 turns -0.0 into 0.0 and leaves every other value as is.
    return F.when(ok, value + F.lit(0.0).cast(as_type))


def invalid_measure(c: Column | str) -> Column:
    """True for a non-null, non-empty cell that is not a valid measure."""
    c = _col(c)
    return present(c) & measure(c).isNull()


def year_value(c: Column | str) -> Column:
    """The year as an int when the text is all digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def known_year(c: Column | str) -> Column:
    """A release year that is stated: all digits and not ``0``."""
    y = year_value(c)
    return F.when(y != F.lit(0), y)


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
