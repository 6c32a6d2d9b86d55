"""Payment messages from a partitioned topic.

Each message carries a CSV payload ``account_id,amount,transaction_time``.
Decoding is done with built-in expressions: exactly three comma-separated
fields, integer account and amount (an optional minus and ASCII digits that
fit a bigint), and a zone-less time ``yyyy-MM-dd HH:mm:ss`` with an optional
fraction of one to three digits that names a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import NEG_DIGITS, strict_bigint, utc_wall_clock

FEED_SCHEMA = "msg_key string, msg_partition int, msg_offset bigint, arrival_time timestamp_ntz, payload string"
MESSAGE_KEY = ["msg_partition", "msg_offset"]
DELIVERY_ORDER = ["arrival_time", "msg_partition", "msg_offset"]
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


def decode_payloads(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``account_id``, ``amount``, ``transaction_time`` and ``valid``. A feed
    that has them already is returned as it is."""
    if {"account_id", "amount", "transaction_time", "valid"} <= set(feed.columns):
        return feed
    fields = F.split(F.col(payload), ",", -1)
    three = F.size(fields) == 3
    account = F.when(three, strict_bigint(F.element_at(fields, 1), NEG_DIGITS))
    amount = F.when(three, strict_bigint(F.element_at(fields, 2), NEG_DIGITS))
    raw_time = F.element_at(fields, 3)
    when = F.when(three & raw_time.rlike(TIME_PATTERN), raw_time.try_cast("timestamp_ntz"))
    return (
        feed.withColumn("account_id", account)
        .withColumn("amount", amount)
        .withColumn("transaction_time", when)
        .withColumn(
            "valid",
            F.coalesce(
                F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_time").isNotNull(),
                F.lit(False),
            ),
        )
    )


def valid_transactions(feed: DataFrame) -> DataFrame:
    """One typed row per distinct valid message: msg_partition, msg_offset,
    arrival_time, account_id, amount, transaction_time.

    Decoding runs before the de-duplicating shuffle so only typed columns
    travel, never the payload text."""
    t = decode_payloads(feed).where("valid")
    return t.select(*MESSAGE_KEY, "arrival_time", "account_id", "amount", "transaction_time").dropDuplicates(MESSAGE_KEY)


def bad_messages(feed: DataFrame) -> DataFrame:
    """Distinct undecodable messages with their topic position and payload."""
    b = decode_payloads(feed).where(~F.col("valid"))
    return b.select(*MESSAGE_KEY, "arrival_time", "payload").dropDuplicates(MESSAGE_KEY)


def read_feed(spark: SparkSession, folder: str, name: str = "txn_feed.parquet") -> DataFrame:
    """Batch read of a feed stored as Parquet."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{folder.rstrip('/')}/{name}")


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``folder`` in delivery
    order, at most ``files_per_batch`` of them per micro-batch."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Feed rows from the columns of Spark's Kafka source, batch or stream:
    ``spark.readStream.format("kafka")...load()``. The arrival time is the
    message's timestamp on the UTC clock."""
    return messages.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        utc_wall_clock(F.col("timestamp")).alias("arrival_time"),
        F.col("value").cast("string").alias("payload"),
    )
