"""Traffic-log jobs over the ``usage_lines`` table of a data folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import checked_sum
from quarry.operators.traffic import traffic_totals
from quarry.operators.treecopy import qualified
from quarry.session import scratch_path, table
from quarry.sources.traffic import (
    LINE_KEY,
    invalid_lines,
    log_file_splits,
    parse_traffic_lines,
    read_log_files,
    read_traffic_report,
    valid_usage,
    write_traffic_report,
)


def traffic_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (file_name, byte_offset, phone, up, down) rows of valid lines."""
    return valid_usage(table(spark, folder, "usage_lines"))


def traffic_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail validation, kept for quarantine."""
    return invalid_lines(table(spark, folder, "usage_lines"))


def usage_report(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Validate, quarantine bad lines next to the report, total per phone,
    write the totals as TSV to ``out`` (which must not exist) and return the
    written report read back."""
    invalid_lines(lines).write.mode("errorifexists").parquet(f"{out}_quarantine")
    write_traffic_report(traffic_totals(valid_usage(lines)), out)
    return read_traffic_report(spark, out)


def traffic_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals written as tab-separated text and read back."""
    return usage_report(spark, table(spark, folder, "usage_lines"), scratch_path(spark, "traffic-report"))


def load_log_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the raw log files below ``path`` into the typed table ``out``/usage,
    put bad lines into ``out``/quarantine, and account for every file.

    Returns ``file_name`` (relative to ``path``), ``lines``, ``valid_lines``,
    ``bad_lines``, ``up`` and ``down``. The number of lines is counted apart from
    the two tables; the job fails if they don't add up to it."""
    log_file_splits(spark, path).write.parquet(f"{out}/splits")
    splits = spark.read.parquet(f"{out}/splits")
    root = qualified(spark, path).rstrip("/") + "/"
    bare = r"^file:/+"  # local paths are written with one slash or three
    name = F.regexp_replace("file_name", bare, "/").substr(F.lit(len(re.sub(bare, "/", root)) + 1), F.length("file_name"))
    parsed = parse_traffic_lines(read_log_files(spark, path, splits).withColumn("file_name", name))
    parsed.where("valid").select(*LINE_KEY, "phone", "up", "down").write.parquet(f"{out}/usage")
    parsed.where("not valid").select(*LINE_KEY, "line").write.parquet(f"{out}/quarantine")

    usage = spark.read.parquet(f"{out}/usage").groupBy("file_name").agg(
        F.count("*").alias("valid_lines"), checked_sum("up", "up").alias("up"), checked_sum("down", "down").alias("down")
    )
    bad = spark.read.parquet(f"{out}/quarantine").groupBy("file_name").agg(F.count("*").alias("bad_lines"))
    files = splits.withColumn("file_name", name).groupBy("file_name").agg(F.sum("lines").alias("lines"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("valid_lines", "bad_lines", "up", "down")]
    report = files.join(usage, "file_name", "left").join(bad, "file_name", "left").select("file_name", "lines", *counts)
    report.write.parquet(f"{out}/files")
    report = spark.read.parquet(f"{out}/files")
    if not report.where("lines != valid_lines + bad_lines").isEmpty():
        raise RuntimeError(f"lines were lost while loading; see {out}/files")
    return report


def traffic_top_phones(spark: SparkSession, folder: str, phones: int = 10) -> DataFrame:
    """The phones with the most total bytes, ties by phone."""
    totals = traffic_totals(valid_usage(table(spark, folder, "usage_lines")))
    order = [F.col("total").desc(), F.col("phone")]
    top = totals.orderBy(*order).limit(phones)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "phone", "up", "down", "total")


# Reference SQL (DuckDB) for the traffic jobs: the same validation rules
# stated over the raw table, used by the tests as an independent oracle.
_PARSED_LINES_SQL = """
WITH l AS (SELECT DISTINCT file_name, byte_offset, line FROM usage_lines),
f AS (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS a FROM l),
p AS (
  SELECT file_name, byte_offset, line, a[2] AS phone,
         CASE WHEN regexp_full_match(a[-3], '[+-]?[0-9]+') THEN TRY_CAST(a[-3] AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(a[-2], '[+-]?[0-9]+') THEN TRY_CAST(a[-2] AS BIGINT) END AS down,
         len(a) AS n
  FROM f)
"""

VALID_TRAFFIC_LINES_SQL = _PARSED_LINES_SQL + """
SELECT file_name, byte_offset, phone, up, down FROM p
WHERE n >= 5 AND up IS NOT NULL AND down IS NOT NULL
"""

INVALID_TRAFFIC_LINES_SQL = _PARSED_LINES_SQL + """
SELECT file_name, byte_offset, line FROM p
WHERE NOT (n >= 5 AND up IS NOT NULL AND down IS NOT NULL)
"""

TRAFFIC_TOTALS_SQL = _PARSED_LINES_SQL + """
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM p WHERE n >= 5 AND up IS NOT NULL AND down IS NOT NULL
GROUP BY phone
"""

TOP_PHONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank, *
FROM ({TRAFFIC_TOTALS_SQL}) ORDER BY total DESC, phone LIMIT 10
"""

FILE_REPORT_SQL = _PARSED_LINES_SQL + """
, v AS (SELECT *, n >= 5 AND up IS NOT NULL AND down IS NOT NULL AS valid FROM p)
SELECT file_name, count(*) AS lines, count(*) FILTER (valid) AS valid_lines, count(*) FILTER (NOT valid) AS bad_lines,
       CAST(coalesce(sum(up) FILTER (valid), 0) AS BIGINT) AS up, CAST(coalesce(sum(down) FILTER (valid), 0) AS BIGINT) AS down
FROM v GROUP BY 1
"""
