"""Keyed tables kept as Parquet and updated one numbered version at a time.

Rows are spread over parts by an expression of their key, such as a date. A
version rewrites only the parts its updates touch::

    <root>/staging/v=<n>           the updates of version n
    <root>/versions/v=<n>/_part=*  the parts that version n rewrote
    <root>/parts/v=<n>             the version that holds each part after n

The list of parts is written last and commits the version. Version n always
starts from the newest version below n, so doing it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_keyed(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus ``updates``.

    Updates must hold one row per key. Replaying the same updates gives the
    same result."""
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def latest_version(spark: SparkSession, folder: str, below: int | None = None) -> str | None:
    """Path of the newest complete ``v=<n>`` folder (optionally older than
    ``below``) in ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    versions = sorted((int(n[2:]), n) for n in names if n.startswith("v="))
    for number, name in reversed(versions):
        if (below is None or number < below) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}"
    return None


def _parts(spark: SparkSession, root: str, below: int | None = None) -> dict[str, int]:
    """Version that holds each part; one short row per part."""
    path = latest_version(spark, f"{root}/parts", below)
    return {r.part: r.version for r in spark.read.parquet(path).collect()} if path else {}


def _read_parts(spark: SparkSession, root: str, parts: dict[str, int], schema) -> DataFrame:
    paths = [f"{root}/versions/v={version}/_part={part}" for part, version in sorted(parts.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table after its newest version; empty before the first."""
    return _read_parts(spark, root, _parts(spark, root), schema)


def upsert(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    keys: list[str],
    part: Column,
    version: int,
    merge: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = merge_keyed,
) -> DataFrame:
    """Merge ``updates`` into the table under ``root`` as ``version`` and
    return the table. ``part`` maps a key to its part: a date or a number."""
    schema = updates.schema
    staging = f"{root}/staging/v={version}"
    updates.withColumn("_part", F.coalesce(part.cast("string"), F.lit("none"))).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    touched = [r[0] for r in staged.select("_part").distinct().collect()]
    parts = _parts(spark, root, below=version)
    if touched:
        current = _read_parts(spark, root, {p: parts[p] for p in touched if p in parts}, schema)
        merged = merge(current, staged.drop("_part"), keys)
        merged = merged.withColumn("_part", F.coalesce(part.cast("string"), F.lit("none")))
        # Even files: small parts share a task, a large one is split.
        merged.hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(f"{root}/versions/v={version}")
    parts |= dict.fromkeys(touched, version)
    rows = spark.createDataFrame(list(parts.items()), "part string, version bigint").coalesce(1)
    rows.write.mode("overwrite").parquet(f"{root}/parts/v={version}")
    return _read_parts(spark, root, parts, schema)
