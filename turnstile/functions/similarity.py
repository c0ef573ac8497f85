"""Fuzzy text matching used by the class search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def similar(term: Column, text: Column) -> Column:
    """Edit-distance similarity of at least 0.2, in integer form.

    1 - d / m >= 0.2 misbehaves in floating point (1 - 4/5 falls just below 0.2), so the
    test is written as 5 * d < 4 * m, with d the character edit distance and m the longer
    length. Two empty strings are not similar.
    """
    d = F.levenshtein(term, text)
    m = F.greatest(F.char_length(term), F.char_length(text))
    return (F.lit(5) * d) < (F.lit(4) * m)


def fuzzy_match(term: str, plain: list[Column], fuzzy: list[Column]) -> Column:
    """True when the term is a substring of any `plain` column or similar to any `fuzzy` one.

    Columns are expected lower-cased already; NULL columns never match.
    """
    t = F.lit(term)
    cond = F.lit(False)
    for c in plain:
        cond = cond | F.coalesce(c.contains(t), F.lit(False))
    for c in fuzzy:
        cond = cond | F.coalesce(similar(t, c), F.lit(False))
    return cond
