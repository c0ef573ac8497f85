"""Column expressions shared by the jobs; all are Spark built-ins."""

from turnstile.functions.dates import add_months_rollover, as_of_ts, month_start, parse_ymd, today
from turnstile.functions.money import money_label
from turnstile.functions.similarity import fuzzy_match
from turnstile.functions.text import blank_to_null, full_name, mask_left, nocase, strip_ws

__all__ = [
    "add_months_rollover", "as_of_ts", "blank_to_null", "full_name", "fuzzy_match", "mask_left",
    "money_label", "month_start", "nocase", "parse_ymd", "strip_ws", "today",
]
