"""Binary search in a sorted array column, as one Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_values: Column, value: Column, max_size_log2: int = 20) -> Column:
    """Number of elements of the ascending array ``sorted_values`` below ``value``.

    A fold over ``max_size_log2`` halving steps (binary lifting), so the cost per row
    is logarithmic in the array size rather than linear. Arrays may hold up to
    ``2 ** max_size_log2 - 1`` elements.
    """
    n = F.size(sorted_values)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max_size_log2))])

    def step(acc: Column, width: Column) -> Column:
        nxt = acc + width
        return F.when((nxt <= n) & (F.element_at(sorted_values, nxt) < value), nxt).otherwise(acc)

    return F.aggregate(steps, F.lit(0), step)
