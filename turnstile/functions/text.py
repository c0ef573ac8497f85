"""Text expressions: stripping, blank handling, ASCII case folding, names, masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (tabs, newlines, no-break spaces...).
# Spark's trim() only removes the ASCII space, so a Unicode-aware regex is used.
_OUTER_WS = r"(?U)^\s+|\s+$"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space, like Python's str.strip(); NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip, then turn an empty result into NULL."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def nocase(c: Column | str) -> Column:
    """Sort key that folds only ASCII capitals, so accented capitals keep their place."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def mask_left(c: Column | str, keep: int) -> Column:
    """Replace every character but the last `keep` by '*'; short values stay as they are."""
    col = _col(c)
    n = F.char_length(col)
    return F.when(n <= keep, col).otherwise(
        F.concat(F.repeat(F.lit("*"), n - keep), F.substring(col, -keep, keep)))


def present(c: Column | str) -> Column:
    """True when the text is neither NULL nor empty (spaces count as present)."""
    return F.coalesce(F.char_length(_col(c)) > 0, F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
