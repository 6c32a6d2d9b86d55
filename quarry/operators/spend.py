"""Hourly spend per account and event-time lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import checked_sum

WINDOW = "60 minutes"
DELAY_SECONDS = 5
REPORT_KEY = ["account_id", "log_ts"]
REPORT_SCHEMA = "account_id bigint, log_ts timestamp_ntz, amount bigint"


def window_start(ts: str | Column, duration: str = WINDOW) -> Column:
    """Start of the half-open, epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, duration).start


def hourly_spend(txns: DataFrame, time: str = "transaction_time", duration: str = WINDOW) -> DataFrame:
    """(account_id, log_ts, amount): sum of amounts per account and window,
    labelled by window start. Sums are partial before the exchange, so a hot
    account costs one row per task; overflow raises."""
    return txns.groupBy("account_id", window_start(time, duration).alias("log_ts")).agg(
        checked_sum("amount", "hourly amount").alias("amount")
    )


def message_watermarks(
    msgs: DataFrame,
    order: list[str],
    time: str = "transaction_time",
    prior_max: Column | None = None,
    delay_seconds: int = DELAY_SECONDS,
    bucket: str = "1 minute",
) -> DataFrame:
    """Add ``watermark``: the greatest ``time`` of all earlier messages in
    ``order`` (plus ``prior_max``, the greatest time seen before these
    messages) minus the delay; null for the very first message.

    A running maximum over a global order is computed without a
    single-partition window: messages are cut into buckets of ``bucket`` on
    the first order column; the maximum of all earlier buckets comes from a
    prefix maximum over one row per bucket, and the maximum within a bucket
    from a window partitioned by bucket.
    """
    b = F.window(order[0], bucket).start
    m = msgs.withColumn("_bucket", b)
    per_bucket = m.groupBy("_bucket").agg(F.max(time).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = m.join(prefix, "_bucket").withColumn("_inside", F.max(time).over(inside))
    parts = [F.col("_before"), F.col("_inside")] + ([prior_max] if prior_max is not None else [])
    seen = F.greatest(*parts)
    return joined.withColumn("watermark", seen - F.expr(f"INTERVAL {delay_seconds} SECONDS")).drop(
        "_bucket", "_before", "_inside"
    )


def window_end(ts: str | Column, duration: str = WINDOW) -> Column:
    return F.window(ts, duration).end


def mark_late(msgs_with_watermark: DataFrame, time: str = "transaction_time", duration: str = WINDOW) -> DataFrame:
    """Add ``late``: the message's window ended at or before its watermark."""
    late = F.coalesce(window_end(time, duration) <= F.col("watermark"), F.lit(False))
    return msgs_with_watermark.withColumn("late", late)
