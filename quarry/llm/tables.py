"""Written intermediate tables shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path


def written(frame: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``frame`` written once below the shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors, and gives later joins the
    real size of the table."""
    spark: SparkSession = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run meanwhile pass rows to Python ``rows`` at a time, or fewer if the
    session says so. This saves memory where rows are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_side(frame: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``frame``, sent whole to every task of a join if it was counted to have
    at most ``rows`` short rows; a larger one is joined by a shuffle."""
    return F.broadcast(frame) if frame.count() <= rows else frame
