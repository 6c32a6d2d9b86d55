"""Relational building blocks: typed tables with positional overwrite,
lookups with a default, global row numbering and a star-schema monthly
report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def create_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create a Parquet table with the given column DDL unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace every row of ``name`` with ``df``, matching columns by position
    and widening types where the table's column is wider."""
    df.write.insertInto(name, overwrite=True)


def lookup(df: DataFrame, dim: DataFrame, on: str, dim_key: str, value: str, default: str, alias: str) -> DataFrame:
    """Left-join ``value`` from a dimension with unique keys, with a default.

    Rows whose key is null can never match; they bypass the join so that a
    large share of null keys cannot pile up in one shuffle partition. The
    join strategy (broadcast or shuffle) is left to the optimizer, which
    broadcasts the dimension only when its measured size is below the
    session threshold.
    """
    keyed = df.where(F.col(on).isNotNull())
    unkeyed = df.where(F.col(on).isNull())
    d = dim.select(F.col(dim_key).alias("_k"), F.col(value).alias("_v"))
    joined = keyed.join(d, keyed[on] == d["_k"], "left").drop("_k")
    out = joined.withColumn(alias, F.coalesce(F.col("_v"), F.lit(default))).drop("_v")
    return out.unionByName(unkeyed.withColumn(alias, F.lit(default)))


def row_numbers(df: DataFrame, order: list[Column | str], name: str = "rn") -> DataFrame:
    """Number rows 1..N in a global sort order without a single-partition window.

    The sort range-partitions the data; each row gets its partition id and
    an increasing id within the partition. After a reliable checkpoint (so
    the numbering cannot change on recomputation), per-partition counts are
    prefix-summed over a table with one row per partition and joined back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_ = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (
        # One row per partition: the broadcast is bounded by the partition count.
        sorted_.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_before")
    )


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def monthly_report(
    lines: DataFrame,
    channel: Column,
    keys: list[str],
    date: str,
    amount: Column,
    size: Column,
) -> DataFrame:
    """One conditional sum per month per channel and key, then channels
    combined per key: ``<m>_sales`` and ``<m>_sales_per_size`` where the
    per-size figure is summed over channels of channel sales / size."""
    month = F.month(F.col(date))
    per_channel = lines.groupBy(channel.alias("_channel"), *keys, size.alias("_size")).agg(
        *[F.sum(F.when(month == i + 1, amount).otherwise(F.lit(0.0))).alias(f"{m}_sales") for i, m in enumerate(MONTHS)]
    )
    return per_channel.groupBy(*keys).agg(
        *[F.sum(f"{m}_sales").alias(f"{m}_sales") for m in MONTHS],
        *[F.sum(F.col(f"{m}_sales") / F.col("_size")).alias(f"{m}_sales_per_size") for m in MONTHS],
    )
