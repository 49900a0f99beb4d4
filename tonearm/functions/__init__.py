"""Column expressions shared by every query."""

from tonearm.functions.text import (
    NON_WORD_CHARS, STOP_WORDS, normalize_title, title_tokens, title_words,
)
from tonearm.functions.values import (
    DECIMAL_TEXT, SONG_MEASURES, invalid_measure, known_year, measure, present,
    year_value,
)

__all__ = [
    "DECIMAL_TEXT", "NON_WORD_CHARS", "SONG_MEASURES", "STOP_WORDS",
    "invalid_measure", "known_year", "measure", "normalize_title", "present",
    "title_tokens", "title_words", "year_value",
]
