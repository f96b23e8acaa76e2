"""Column-level helpers shared by operators and recipes."""

from tidyledger.functions.dates import month_label, parse_date, quarter_label
from tidyledger.functions.numeric import (
    count_true,
    rate,
    ratio,
    round_half_up,
)
from tidyledger.functions.stats import median, quantiles, safe_corr, safe_intercept, safe_slope
from tidyledger.functions.text import first_char, norm_key, strip_ws, title_case, upper_key

__all__ = [
    "count_true", "first_char", "median", "month_label",
    "norm_key", "parse_date", "quantiles", "quarter_label", "rate", "ratio",
    "round_half_up", "safe_corr", "safe_intercept", "safe_slope", "strip_ws",
    "title_case", "upper_key",
]
