"""Per-subscriber traffic totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import checked_add, checked_sum


def traffic_totals(usage: DataFrame, key: str = "phone", up: str = "up", down: str = "down") -> DataFrame:
    """Sum upstream and downstream bytes per key; ``total`` is their sum.

    Aggregation is partial before the exchange, so a hot subscriber costs one
    row per map task in the shuffle. Overflow raises rather than wraps.
    """
    sums = usage.groupBy(key).agg(
        checked_sum(up, "up").alias("up"), checked_sum(down, "down").alias("down")
    )
    return sums.select(key, "up", "down", checked_add(F.col("up"), F.col("down"), "total").alias("total"))
