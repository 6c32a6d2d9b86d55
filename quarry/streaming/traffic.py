"""Running per-phone traffic totals over log files as they arrive.

Log files land as Parquet rows (file_name, byte_offset, line). The stream
takes whole files per micro-batch, so all copies of a re-ingested line (same
file and offset) that land together are dropped there. Each batch keeps the
names of its log files, and a file delivered again in a later batch is left
out. Each batch quarantines its invalid lines and adds its per-phone sums to
the totals table, which is split by a hash of the phone. Everything is
versioned by batch id, so a batch replayed after a stop starts from the one
before and no file is counted twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import checked_add, checked_sum
from quarry.operators.keyed import latest_version, read_keyed, upsert
from quarry.operators.traffic import traffic_totals
from quarry.sources.traffic import invalid_lines, valid_usage

LINES_SCHEMA = "file_name string, byte_offset bigint, line string"
TOTALS_SCHEMA = "phone string, up bigint, down bigint, total bigint"
PHONE_PARTS = 16


def add_totals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per-phone sums of two totals tables."""
    both = current.unionByName(batch).groupBy("phone").agg(
        checked_sum("up", "up").alias("up"), checked_sum("down", "down").alias("down")
    )
    return both.select("phone", "up", "down", checked_add(F.col("up"), F.col("down"), "total").alias("total"))


def _new_files(spark: SparkSession, root: str, batch: DataFrame, version: int) -> DataFrame:
    """Lines of log files that no earlier batch has counted. Lines without a
    file name always count."""
    if latest_version(spark, f"{root}/files", below=version) is None:
        return batch
    done = spark.read.parquet(f"{root}/files").where(F.col("v") < version).select("file_name")
    return batch.join(done, "file_name", "left_anti")


def _apply(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    version = batch_id + 1
    lines = _new_files(spark, root, batch, version)
    invalid_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine/batch={version}")
    part = F.pmod(F.xxhash64("phone"), F.lit(PHONE_PARTS))
    totals = traffic_totals(valid_usage(lines))
    upsert(spark, f"{root}/totals", totals, ["phone"], part, version, lambda now, new, _: add_totals(now, new))
    lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{root}/files/v={version}")


def run_traffic_totals(spark: SparkSession, landing: str, root: str, files_per_batch: int = 64) -> DataFrame:
    """Process the log files now in ``landing`` (``files_per_batch`` whole
    files per micro-batch) and stop; calling again resumes from the
    checkpoint under ``root``. Returns the current totals."""
    q = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(lambda df, bid: _apply(spark, root, df, bid))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_keyed(spark, f"{root}/totals", TOTALS_SCHEMA)
