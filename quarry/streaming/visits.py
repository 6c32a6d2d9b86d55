"""Streaming jobs over the visit log: live distinct visitors per window, and
landing the log into date folders followed by compaction.

Distinct counts are kept by Spark's stateful streaming aggregation, one
HyperLogLog sketch (16,384 registers) per window in the state store, so the
state per window has a fixed size whatever the traffic. Repeated rows of a
visit cannot change a distinct count, so they need no de-duplication state.
Updated windows are upserted into a keyed result table after every
micro-batch, which rewrites only the dates it touches; the table is versioned
by batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import utc_instant, utc_wall_clock
from quarry.operators import distinct as dc
from quarry.operators import layout
from quarry.operators.keyed import read_keyed, upsert
from quarry.session import is_folder, table_path

VISITS_SCHEMA = (
    "visit_id bigint, ts timestamp_ntz, user_id bigint, ip string, page string, search_term string"
)
LATENESS = "1 day"


def read_visits_stream(spark: SparkSession, path: str) -> DataFrame:
    """The visit log read as a stream of Parquet files, explicit schema.
    ``path`` is a folder of files or one file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(VISITS_SCHEMA)
    if not is_folder(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def windowed_visitors(visits: DataFrame, duration: str, by: list[str]) -> DataFrame:
    """Estimated distinct non-null user_id per window (and ``by``) with an
    event-time watermark trailing the newest ts by one day. Watermarks need
    zoned time, so ts is read as UTC; windows align to the UTC clock."""
    timed = visits.withColumn("event_time", utc_instant(F.col("ts"))).withWatermark("event_time", LATENESS)
    w = timed.groupBy(F.window("event_time", duration).alias("w"), *by)
    return w.agg(dc.hll_estimate("user_id").alias("users")).select(
        *by, utc_wall_clock(F.col("w.start")).alias("window_start"), F.col("users").cast("bigint").alias("users")
    )


def run_window_updates(stream: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Run ``stream`` in update mode until the available input is processed,
    upserting each batch's updated windows into the keyed table under ``root``
    (checkpoint included). Returns the table."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, f"{root}/table", batch, keys, F.to_date("window_start"), batch_id + 1)

    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_keyed(spark, f"{root}/table", stream.schema)


def page_live_visitors(spark: SparkSession, visits_path: str, root: str) -> DataFrame:
    """(page, window_start, users) over 10-minute windows."""
    stream = windowed_visitors(read_visits_stream(spark, visits_path), "10 minutes", ["page"])
    return run_window_updates(stream, root, ["page", "window_start"])


def online_visitors(spark: SparkSession, visits_path: str, root: str) -> DataFrame:
    """(window_start, users) over 5-minute windows."""
    stream = windowed_visitors(read_visits_stream(spark, visits_path), "5 minutes", [])
    return run_window_updates(stream, root, ["window_start"])


def land_by_date(spark: SparkSession, visits_path: str, landing: str, checkpoint: str) -> None:
    """Append the visit log, read as a stream, into Parquet date folders
    (``visit_date``); the file sink's log makes each batch visible once."""
    stream = read_visits_stream(spark, visits_path).withColumn("visit_date", F.to_date("ts"))
    q = (
        stream.writeStream.format("parquet")
        .partitionBy("visit_date")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def landing_with_compaction(spark: SparkSession, visits_path: str, root: str, target_bytes: int) -> DataFrame:
    """Land the visit log as a stream, compact each date folder into a new
    location (row counts checked) and return the compacted table."""
    land_by_date(spark, visits_path, f"{root}/landing", f"{root}/landing-checkpoint")
    layout.compact(spark, f"{root}/landing", f"{root}/compacted", "visit_date", target_bytes)
    return spark.read.parquet(f"{root}/compacted").select(
        "visit_id", "ts", "user_id", "ip", "page", "search_term", "visit_date"
    )


def visits_path(folder: str) -> str:
    return table_path(folder, "page_visits")
