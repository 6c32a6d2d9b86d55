"""Landing a message topic in a table, each message once.

A broker may deliver a message again at any time, so offsets are remembered
without a time limit. They are kept as ranges: a partition without gaps costs one
short row for every ``BLOCK`` offsets, however many messages it had::

    <root>/messages/v=<n>   the messages that batch n brought first
    <root>/seen/v=<n>       all offsets landed up to batch n, as ranges

The ranges are written last and commit the batch; a batch that broke off before is
done again and writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.keyed import latest_version
from quarry.sources.transactions import MESSAGE_KEY, decode_payloads, from_kafka

BLOCK = 100_000
RANGE = ["msg_partition", "block", "first", "last"]


def offset_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets as ``ranges`` (columns ``RANGE``) in as few rows as can be.
    No range crosses a block, so a partition is joined up by many tasks."""
    order = Window.partitionBy("msg_partition", "block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("msg_partition", "block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(*RANGE)


def _land_batch(spark: SparkSession, root: str, records: DataFrame, batch_id: int) -> None:
    version = batch_id + 1
    block = F.floor(F.col("msg_offset") / BLOCK).alias("block")
    messages = decode_payloads(from_kafka(records).dropDuplicates(MESSAGE_KEY))
    typed = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("account_id", "amount", "transaction_time")]
    messages = messages.select("msg_key", *MESSAGE_KEY, "arrival_time", "payload", *typed, "valid")
    before = latest_version(spark, f"{root}/seen", below=version)
    if before:
        seen, m = spark.read.parquet(before).alias("seen"), messages.select("*", block).alias("m")
        same = (F.col("m.msg_partition") == F.col("seen.msg_partition")) & (F.col("m.block") == F.col("seen.block"))
        messages = m.join(seen, same & F.col("msg_offset").between(F.col("first"), F.col("last")), "left_anti").drop("block")
    landed = f"{root}/messages/v={version}"
    messages.write.mode("overwrite").parquet(landed)
    ranges = spark.read.parquet(landed).select("msg_partition", block, F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"))
    if before:
        ranges = ranges.unionByName(spark.read.parquet(before))
    offset_ranges(ranges).write.mode("overwrite").parquet(f"{root}/seen/v={version}")


def land_topic(records: DataFrame, root: str) -> DataFrame:
    """Land what the stream ``records`` now offers below ``root`` and stop; calling
    again resumes where the last run ended. Returns all landed messages.

    ``records`` has the columns of Spark's Kafka source. Messages are the same if
    partition and offset are. Undecodable ones land too, with ``valid`` false and
    null typed fields."""
    spark = records.sparkSession
    query = (
        records.writeStream.foreachBatch(lambda batch, number: _land_batch(spark, root, batch, number))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    newest = latest_version(spark, f"{root}/seen")
    if newest is None:
        raise ValueError("the topic holds no messages yet")
    return spark.read.parquet(f"{root}/messages").where(F.col("v") <= int(newest.rpartition("=")[2])).drop("v")


def partition_report(messages: DataFrame) -> DataFrame:
    """Per partition the number of messages and of valid ones, the least and
    greatest offset, how many offsets between them are missing, and the last
    arrival."""
    first, last, count = F.min("msg_offset"), F.max("msg_offset"), F.count("*")
    return messages.groupBy("msg_partition").agg(
        count.alias("messages"),
        F.count_if("valid").alias("valid_messages"),
        first.alias("first_offset"),
        last.alias("last_offset"),
        (last - first + 1 - count).alias("missing"),
        F.max("arrival_time").alias("last_arrival"),
    )
