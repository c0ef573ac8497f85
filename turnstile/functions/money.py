"""Money labels for exported reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(c: Column | str, group_sep: str = ".") -> Column:
    """'$' and the amount rounded to a whole number (halves to even), digits grouped by three.

    format_number rounds half to even; its ',' group separator is swapped for `group_sep`.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.format_number(col, 0)
    if group_sep != ",":
        digits = F.translate(digits, ",", group_sep)
    return F.concat(F.lit("$"), digits)
