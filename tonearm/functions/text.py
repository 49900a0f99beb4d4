"""Title words: normalizing, splitting and the stop list.

A title is turned into words by deleting every character that is neither a
letter nor whitespace (and every character outside the Basic Multilingual
Plane), upper-casing with full Unicode case mapping (``ß`` becomes ``SS``),
and splitting on the space character alone. Tabs therefore stay inside
words, ``Don't`` becomes ``DONT`` and digits vanish.

Everything runs as built-in expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that never count as title words, compared after upper-casing.
STOP_WORDS = (
    "A", "AND", "AS", "AT", "BUT", "FOR", "HE", "HER", "I", "IN", "IT",
    "NOT", "OF", "ON", "OR", "SHE", "THAT", "THE", "THIS", "TO", "WITH", "YOU",
)

# Characters deleted from a title before it is upper-cased: anything that is
# not a letter or Java whitespace, and anything beyond U+FFFF.
NON_WORD_CHARS = r"[^\p{L}\p{javaWhitespace}]|[^\x{0}-\x{FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_title(c: Column | str) -> Column:
    """Letters and whitespace only, upper-cased; nothing split or trimmed."""
    return F.upper(F.regexp_replace(_col(c), NON_WORD_CHARS, ""))


def title_tokens(c: Column | str) -> Column:
    """All non-empty space-separated tokens of the normalized title, in order."""
    return F.filter(F.split(normalize_title(c), " "), lambda w: w != F.lit(""))


def title_words(c: Column | str, stop_words=STOP_WORDS) -> Column:
    """The title's tokens without stop words, as an array (NULL title: NULL)."""
    stops = list(stop_words)
    return F.filter(title_tokens(c), lambda w: ~w.isin(stops))
