"""Hourly spend per account as a Structured Streaming job.

The payment feed is read as a stream of Parquet files with an explicit
schema, or from any stream with the feed's columns. Each micro-batch is
processed by ``foreachBatch`` with message-exact event-time semantics: the
watermark before a message is the greatest event time among all earlier valid
messages (in delivery order) minus 5 seconds, so lateness does not depend on
where micro-batches happen to be cut.

State kept between batches, all below the job's root folder:

* ``counted/v=<batch>`` -- the messages that the batch counted. Those of open
  windows are read again to leave out messages delivered twice; a copy that
  comes after its window has closed is late anyway;
* ``progress/v=<batch>`` -- the greatest event time seen so far, and the first
  batch that counted messages of a window still open;
* ``report`` -- the keyed report of closed windows, by date;
* ``quarantine/batch=<batch>`` -- undecodable messages of the batch.

Every output of a batch is written from the newest progress before it and
overwritten if the batch runs again, so a batch replayed after a failure or
restart changes nothing. Windows close exactly once, because any later
message of a closed window is late by construction.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import ntz_literal
from quarry.operators import spend as sp
from quarry.operators.keyed import latest_version, read_keyed, upsert
from quarry.sources.transactions import (
    DELIVERY_ORDER,
    MESSAGE_KEY,
    bad_messages,
    decode_payloads,
    read_feed_stream,
    valid_transactions,
)

COUNTED_SCHEMA = (
    "msg_partition int, msg_offset bigint, account_id bigint, amount bigint, transaction_time timestamp_ntz, v bigint"
)
PROGRESS_SCHEMA = "seen timestamp_ntz, first_open bigint"
FILES_PER_BATCH = 1000


def _is_open(seen: datetime.datetime | None, time: str = "transaction_time") -> Column:
    """True for times whose window ends after the watermark of ``seen``."""
    if seen is None:
        return F.lit(True)
    watermark = ntz_literal(seen) - F.expr(f"INTERVAL {sp.DELAY_SECONDS} SECONDS")
    return sp.window_end(time) > watermark


def _first_open(spark: SparkSession, root: str, first: int, version: int, seen: datetime.datetime | None) -> int:
    """The first batch from ``first`` to ``version`` that counted messages of a
    window still open after ``seen``; the next batch if nothing was seen yet.

    It is the first batch after which the greatest event time lay in a window
    still open: that time was its own, and those of earlier batches are smaller."""
    if seen is None:
        return version + 1
    paths = [f"{root}/progress/v={v}" for v in range(first, version)]
    if not paths:
        return version
    earlier = spark.read.schema(f"{PROGRESS_SCHEMA}, v bigint").option("basePath", f"{root}/progress").parquet(*paths)
    found = earlier.where(_is_open(seen, "seen")).agg(F.min("v")).first()[0]
    return version if found is None else found


def _counted(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """Messages counted by the batches from ``first`` to ``last``."""
    paths = [f"{root}/counted/v={v}" for v in range(first, last + 1)]
    if not paths:
        return spark.createDataFrame([], COUNTED_SCHEMA)
    return spark.read.schema(COUNTED_SCHEMA).option("basePath", f"{root}/counted").parquet(*paths)


def _process_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    version = batch_id + 1
    before = latest_version(spark, f"{root}/progress", below=version)
    seen, first = spark.read.parquet(before).first() if before else (None, version)

    # Read and decoded once, for good and bad messages; only bad ones keep their payload.
    bad_payload = F.when(~F.col("valid"), F.col("payload"))
    decoded = decode_payloads(batch).drop("msg_key").withColumn("payload", bad_payload).persist()
    # Messages of open windows: to leave out their copies, and to add up windows that close.
    columns = [*MESSAGE_KEY, "account_id", "amount", "transaction_time"]
    earlier = _counted(spark, root, first, version - 1).where(_is_open(seen)).select(*columns).persist()
    txns = valid_transactions(decoded)
    if first < version:
        txns = txns.join(earlier.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    txns = txns.persist()
    try:
        bad_messages(decoded).write.mode("overwrite").parquet(f"{root}/quarantine/batch={version}")
        prior = None if seen is None else ntz_literal(seen)
        marked = sp.mark_late(sp.message_watermarks(txns, DELIVERY_ORDER, prior_max=prior))
        marked.where(~F.col("late")).select(*columns).write.mode("overwrite").parquet(f"{root}/counted/v={version}")
        # The message with the greatest event time is never late.
        newest = txns.agg(F.max("transaction_time")).first()[0]
        txns.unpersist()
        decoded.unpersist()

        now_seen = max((t for t in (seen, newest) if t is not None), default=None)
        messages = earlier.unionByName(_counted(spark, root, version, version).select(*columns))
        closed = sp.hourly_spend(messages.where(~_is_open(now_seen)))
        upsert(spark, f"{root}/report", closed, sp.REPORT_KEY, F.to_date("log_ts"), version)
    finally:
        for kept in (txns, decoded, earlier):
            kept.unpersist()

    progress = [(now_seen, _first_open(spark, root, first, version, now_seen))]
    # Written last: a batch that broke off before is done again.
    spark.createDataFrame(progress, PROGRESS_SCHEMA).write.mode("overwrite").parquet(f"{root}/progress/v={version}")


def run_spend_stream(feed: DataFrame, root: str) -> DataFrame:
    """Process what the stream ``feed`` (columns of ``FEED_SCHEMA``) now offers
    and stop; progress and state live under ``root``, so calling again resumes
    where the last run ended. Returns the keyed report of closed windows."""
    spark = feed.sparkSession
    query = (
        feed.writeStream.foreachBatch(lambda df, bid: _process_batch(spark, root, df, bid))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_keyed(spark, f"{root}/report", sp.REPORT_SCHEMA)


def run_hourly_spend(spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """:func:`run_spend_stream` over the feed's files in ``landing``."""
    return run_spend_stream(read_feed_stream(spark, landing, files_per_batch), root)
