"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay in codegen."""

from driftguard.functions.money import cents_sum, half_even_long, mean_of_cents
from driftguard.functions.timefns import in_window, month_start, month_starts, parse_ts, second_text
from driftguard.functions.trip_hash import trip_hash

__all__ = [
    "cents_sum",
    "half_even_long",
    "mean_of_cents",
    "in_window",
    "month_start",
    "month_starts",
    "parse_ts",
    "second_text",
    "trip_hash",
]
