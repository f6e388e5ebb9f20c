"""Tracked coin terms: whole-word mentions in any case, hashtags included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodstream.functions.text import alnum_words

# The coin terms the live tweet collector tracks, as it spells them.
DEFAULT_TERMS = ("croptocurrency", "bitcoin", "ethereum", "Ripple", "Litecoin", "Tether", "Libra", "Monero")


def _term_array(terms: Sequence[str]) -> Column:
    return F.array(*[F.lit(t.lower()) for t in dict.fromkeys(t.lower() for t in terms)]).cast("array<string>")


def matched_terms(text: Column, terms: Sequence[str] = DEFAULT_TERMS) -> Column:
    """Distinct lower-cased terms that equal some ASCII letter-and-digit run of ``text``,
    ascending."""
    return F.array_sort(F.array_intersect(F.array_distinct(alnum_words(text)), _term_array(terms)))


def mentions_any(text: Column, terms: Sequence[str] = DEFAULT_TERMS) -> Column:
    if not terms:
        return F.lit(False)
    return F.arrays_overlap(alnum_words(text), _term_array(terms))
