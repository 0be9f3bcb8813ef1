"""Exact money arithmetic.

Amounts arrive as doubles holding whole cents. Summing doubles leaves float noise that changes with the
order rows are added in, so results would depend on partitioning. Summing integer cents is exact and
order-independent, keeps a fixed-width aggregation buffer (hash aggregate, partial combine before the
shuffle), and dividing the exact total by 100 gives the double nearest to the true sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """The amount as a whole number of cents (rounded half away from zero)."""
    return F.round(_col(c) * 100).cast("long")


def cents_sum(c: str | Column) -> Column:
    """Sum of an amount, exact to the cent, as a double. NULL when every value is NULL."""
    return F.sum(cents(c)) / F.lit(100.0)


def mean_of_cents(c: str | Column) -> Column:
    """The exact cent sum over the number of non-null values: an average that does not depend on row order."""
    return cents_sum(c) / F.count(_col(c))


def half_even_long(c: str | Column) -> Column:
    """A double rounded half to even, as bigint: 1.5 -> 2, 2.5 -> 2, 2.7 -> 3."""
    return F.bround(_col(c), 0).cast("long")
