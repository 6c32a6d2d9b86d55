"""Payment-feed jobs over ``txn_feed``: decoding and quarantine, the hourly
spend report as a batch backfill, the messages an event-time stream drops as
late, and keyed upserts of the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import ntz_literal
from quarry.operators import spend as sp
from quarry.operators.keyed import upsert
from quarry.session import scratch_path
from quarry.sources.transactions import DELIVERY_ORDER, bad_messages, read_feed, valid_transactions

# Messages that arrived before this instant form the first load of the
# report table in the upsert job.
FIRST_LOAD_BEFORE = dt.datetime(2026, 3, 15)


def transaction_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of the distinct valid messages."""
    return valid_transactions(read_feed(spark, folder))


def spend_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages whose payload cannot be decoded."""
    return bad_messages(read_feed(spark, folder))


def hourly_spend_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly spend per account over every valid message, late or not."""
    return sp.hourly_spend(transaction_stream_source(spark, folder))


def late_messages(txns: DataFrame) -> DataFrame:
    """Valid messages an hourly event-time stream with a 5-second watermark
    drops as late, with the watermark that closed their window."""
    marked = sp.mark_late(sp.message_watermarks(txns, DELIVERY_ORDER))
    return marked.where("late").select(
        "msg_partition", "msg_offset", "account_id", "amount", "transaction_time", "watermark"
    )


def watermark_late_data(spark: SparkSession, folder: str) -> DataFrame:
    return late_messages(transaction_stream_source(spark, folder))


def late_summary(late: DataFrame) -> DataFrame:
    """Per calendar day of transaction_time: late messages, their amount and
    the greatest lateness in seconds (watermark minus window end), to check
    whether the watermark delay fits the feed."""
    micros = F.timestamp_diff("MICROSECOND", sp.window_end("transaction_time"), F.col("watermark"))
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return late.groupBy(F.to_date("transaction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.sum("amount").alias("late_amount"),
        F.max(lag).alias("max_lateness_seconds"),
    )


def spend_late_summary(spark: SparkSession, folder: str) -> DataFrame:
    return late_summary(watermark_late_data(spark, folder))


def spend_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the report from the messages of the first half of the month,
    merge the backfill over all messages into it, then replay that merge."""
    txns = transaction_stream_source(spark, folder)
    root = scratch_path(spark, "spend-report")
    first = sp.hourly_spend(txns.where(F.col("arrival_time") < ntz_literal(FIRST_LOAD_BEFORE)))
    day = F.to_date("log_ts")
    upsert(spark, root, first, sp.REPORT_KEY, day, 1)
    full = sp.hourly_spend(txns)
    upsert(spark, root, full, sp.REPORT_KEY, day, 2)
    return upsert(spark, root, full, sp.REPORT_KEY, day, 3)


# Reference SQL (DuckDB) for the payment jobs, stating the decoding rules
# independently of the Spark expressions.
_DECODED_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM txn_feed),
s AS (SELECT *, string_split(payload, ',') AS f FROM m),
d AS (
  SELECT msg_partition, msg_offset, arrival_time, payload,
    CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS account_id,
    CASE WHEN len(f) = 3 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS amount,
    CASE WHEN len(f) = 3 AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,3})?')
         THEN TRY_CAST(f[3] AS TIMESTAMP) END AS transaction_time
  FROM s),
v AS (SELECT * FROM d WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL)
"""

VALID_TXNS_SQL = _DECODED_SQL + """
SELECT msg_partition, msg_offset, arrival_time, account_id, amount, transaction_time FROM v
"""

BAD_MESSAGES_SQL = _DECODED_SQL + """
SELECT msg_partition, msg_offset, arrival_time, payload FROM d
WHERE NOT (account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL)
"""

HOURLY_SPEND_SQL = _DECODED_SQL + """
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM v GROUP BY 1, 2
"""

LATE_MESSAGES_SQL = _DECODED_SQL + """
, w AS (
  SELECT *, max(transaction_time) OVER (ORDER BY arrival_time, msg_partition, msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM v)
SELECT msg_partition, msg_offset, account_id, amount, transaction_time, watermark FROM w
WHERE date_trunc('hour', transaction_time) + INTERVAL 1 HOUR <= watermark
"""

# The stream's final report: counted (not late) amounts per window, for the
# windows that end at or before the final watermark.
STREAM_REPORT_SQL = _DECODED_SQL + """
, w AS (
  SELECT *, max(transaction_time) OVER (ORDER BY arrival_time, msg_partition, msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM v),
c AS (SELECT * FROM w WHERE watermark IS NULL OR date_trunc('hour', transaction_time) + INTERVAL 1 HOUR > watermark)
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM c GROUP BY 1, 2
HAVING date_trunc('hour', transaction_time) + INTERVAL 1 HOUR
       <= (SELECT max(transaction_time) FROM v) - INTERVAL 5 SECOND
"""

LATE_SUMMARY_SQL = LATE_MESSAGES_SQL.replace(
    "SELECT msg_partition, msg_offset, account_id, amount, transaction_time, watermark FROM w",
    """SELECT CAST(transaction_time AS DATE) AS day, count(*) AS late_messages, CAST(sum(amount) AS BIGINT) AS late_amount,
       max((epoch_us(watermark) - epoch_us(date_trunc('hour', transaction_time) + INTERVAL 1 HOUR)) // 1000000) AS max_lateness_seconds
FROM w""",
) + "GROUP BY 1\n"
