"""Ragged mobile-traffic logs: tab-separated lines of varying width.

The phone is the second field; upstream and downstream bytes are the
third-last and second-last fields once trailing tabs are removed, because
optional host and category fields sit in the middle of the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import strict_bigint

LINE_KEY = ["file_name", "byte_offset"]


SPLIT = ["file_name", "split_start"]


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and where the split begins that Spark read them in.
    Only a line feed ends a line; a carriage return stays in it."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    return reader.text(path).select(
        F.url_decode(encoded).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def log_file_splits(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, split_start, lines, first_offset) of every split of the log
    files under ``path``: its number of lines, and the byte at which they begin.

    Spark gives a line to the split in which it begins, so the lines of a split
    start where those of the splits before it end."""
    size = F.sum(F.octet_length("line").cast("bigint") + 1)
    splits = _raw_lines(spark, path).groupBy(*SPLIT).agg(F.count("*").alias("lines"), size.alias("bytes"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(*SPLIT, "lines", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_offset"))


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line the bytes of the lines before it in its split. A task
    reads the lines of a split one after another."""
    split, done = None, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column("line")).to_numpy().astype("i8") + 1
        keys = list(zip(*(batch.column(c).to_pylist() for c in SPLIT)))
        before = np.cumsum(sizes) - sizes
        new = [k for k, key in enumerate(keys) if key != (keys[k - 1] if k else split)]
        for begin, end in zip([0, *new], [*new, len(keys)]):
            if begin in new:
                done = 0
            if end > begin:
                before[begin:end] += done - before[begin]
                done = int(before[end - 1] + sizes[end - 1])
                split = keys[end - 1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], [*batch.schema.names, "within"])


def read_log_files(spark: SparkSession, path: str, splits: DataFrame | None = None) -> DataFrame:
    """Lines (file_name, byte_offset, line) of the raw log files in the folder
    ``path`` and below, with the true byte at which each line begins.

    Large files are read by several tasks. ``splits`` may hold the saved result of
    :func:`log_file_splits`. A byte order mark at the start of a file isn't counted."""
    splits = log_file_splits(spark, path) if splits is None else splits
    lines = _raw_lines(spark, path).mapInArrow(_count_bytes, "file_name string, split_start bigint, line string, within bigint")
    found = lines.join(splits.select(*SPLIT, "first_offset"), SPLIT)
    return found.select("file_name", (F.col("first_offset") + F.col("within")).alias("byte_offset"), "line")


def parse_traffic_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``phone``, ``up``, ``down`` and ``valid`` to a DataFrame of log lines.

    A line is valid when, after stripping trailing tabs, it has at least five
    tab-separated fields and both byte counts are signed ASCII integers that
    fit a bigint. Everything is a built-in expression.
    """
    fields = F.split(F.rtrim(F.col(line), F.lit("\t")), "\t", -1)
    up = strict_bigint(F.element_at(fields, -3))
    down = strict_bigint(F.element_at(fields, -2))
    n = F.size(fields)
    return (
        lines.withColumn("_f", fields)
        .withColumn("phone", F.when(n >= 2, F.element_at("_f", 2)))
        .withColumn("up", F.when(n >= 5, up))
        .withColumn("down", F.when(n >= 5, down))
        .withColumn("valid", (n >= 5) & up.isNotNull() & down.isNotNull())
        .drop("_f")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, byte_offset); re-ingested copies are identical."""
    return lines.dropDuplicates(LINE_KEY)


def valid_usage(lines: DataFrame) -> DataFrame:
    """Typed rows (file_name, byte_offset, phone, up, down) of valid lines.

    Parsing happens before de-duplication so that the shuffle carries only
    the key and three small columns, never the raw line text.
    """
    parsed = parse_traffic_lines(lines).where("valid")
    return distinct_lines(parsed.select(*LINE_KEY, "phone", "up", "down"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that fail validation, one row per (file_name, byte_offset)."""
    parsed = parse_traffic_lines(lines).where(~F.col("valid"))
    return distinct_lines(parsed.select(*LINE_KEY, "line"))


def write_traffic_report(totals: DataFrame, path: str) -> None:
    """Write (phone, up, down, total) as tab-separated text without a header.

    Rows are sorted by phone within each output file and the write fails if
    the target folder already exists.
    """
    (
        totals.sortWithinPartitions("phone")
        .select(
            F.concat_ws(
                "\t",
                "phone",
                F.col("up").cast("string"),
                F.col("down").cast("string"),
                F.col("total").cast("string"),
            ).alias("value")
        )
        .write.mode("errorifexists")
        .text(path)
    )


def read_traffic_report(spark: SparkSession, path: str) -> DataFrame:
    """Read back a report written by :func:`write_traffic_report`."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.element_at(parts, 1).alias("phone"),
        F.element_at(parts, 2).cast("bigint").alias("up"),
        F.element_at(parts, 3).cast("bigint").alias("down"),
        F.element_at(parts, 4).cast("bigint").alias("total"),
    )
