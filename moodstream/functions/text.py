"""Text helpers: single-space tokens, alphabetic words, stop words, ASCII cleaning.

The word rankings use one tokenisation everywhere: lower-case the text, split on the
space character U+0020 only (tabs and line feeds stay inside tokens), and keep a token
only when it is one or more ASCII letters.  Stop-word entries are compared after being
lower-cased and trimmed of surrounding whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABETIC = r"\A[a-z]+\z"
# Outer ASCII punctuation, as in Python's string.punctuation.
ASCII_PUNCT = r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~"""
# Everything that is not printable ASCII, tab, line feed or carriage return.
UNUSUAL_CHARS = r"[^\x20-\x7E\t\n\r]"


def space_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` split on U+0020, empty pieces dropped."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), " "), lambda t: t != "")


def is_alphabetic(token: Column) -> Column:
    return token.rlike(ALPHABETIC)


def stop_word_set(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct normalised stop words in column ``word``."""
    norm = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return stop_words.select(norm.alias("word")).where(F.col("word") != "").distinct()


def strip_unusual(text: Column) -> Column:
    """Remove every character except printable ASCII, tab, line feed and carriage return."""
    return F.regexp_replace(text, UNUSUAL_CHARS, "")


def alnum_words(text: Column) -> Column:
    """Maximal runs of ASCII letters and digits, lower-cased."""
    # Cut before lower-casing: some letters beyond ASCII have a lower case that starts with an ASCII letter.
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([A-Za-z0-9]+)"), 1), F.lower)
