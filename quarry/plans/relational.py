"""Relational jobs over the (id, name) lists and the order and supplier
tables: positional overwrite, nested filters, constants, unions, set
difference, ordered numbering, lookups and a monthly star report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.session import scratch_path, table

NOT_FOUND = "学号没找到"  # default name for an unknown id ("id not found")


def name_list(spark: SparkSession, folder: str, list_id: int) -> DataFrame:
    """(id, name) pairs of one list of ``id_names``, repeated rows kept."""
    return table(spark, folder, "id_names").where(F.col("list_id") == list_id).select("id", "name")


def create_insert_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Create test1, overwrite it with list 2 (list_id into id by position),
    then with list 1; return the final content. Each run has a database of its
    own, so that tables of that name elsewhere stay as they are."""
    names = table(spark, folder, "id_names")
    database = f"names_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{scratch_path(spark, 'names')}'")
    tname = f"{database}.test1"
    rel.create_table(spark, tname, "id BIGINT, name STRING", scratch_path(spark, "test1"))
    rel.overwrite_table(names.where("list_id = 2").select("list_id", "name"), tname)
    rel.overwrite_table(names.where("list_id = 1").select("id", "name"), tname)
    return spark.table(tname)


def nested_filter_project(spark: SparkSession, folder: str) -> DataFrame:
    t1 = name_list(spark, folder, 1)
    inner = t1.where(F.col("id") > 2).select("id", (F.col("id") + 1).alias("id1"))
    outer = inner.where((F.col("id") > 1) & ((F.lit(1) == 1) | (F.lit(1) == 2)))
    return outer.select("id", "id1", (F.col("id1") + 1).alias("id2"))


def constant_columns_filter(spark: SparkSession, folder: str) -> DataFrame:
    t1 = name_list(spark, folder, 1)
    with_consts = t1.select(
        "id", "name",
        F.lit(1.0).cast("decimal(2,1)").alias("x"),
        F.lit("abc").alias("y"),
        F.current_timestamp().alias("z"),
    )
    kept = with_consts.orderBy("x", "y", "z").where((F.col("id") == 1) & (F.col("x") == F.lit(1.0).cast("decimal(2,1)")))
    return kept.select("id", "name")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    return name_list(spark, folder, 1).union(name_list(spark, folder, 2))


def except_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct test1 pairs absent from test2; nulls compare equal."""
    return name_list(spark, folder, 1).subtract(name_list(spark, folder, 2))


def order_by_alias_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sorted by n, l and column 3 (id), numbered in that order."""
    sel = table(spark, folder, "id_names").select(F.col("name").alias("n"), F.col("list_id").alias("l"), "id")
    order = [F.col("n").asc_nulls_first(), F.col("l").asc_nulls_first(), F.col(sel.columns[2]).asc_nulls_first()]
    return rel.row_numbers(sel, order).select("rn", "n", "l", "id")


def lookup_with_default(spark: SparkSession, folder: str) -> DataFrame:
    orders = table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    customers = table(spark, folder, "customer").select("c_custkey", "c_name")
    return rel.lookup(orders, customers, "o_custkey", "c_custkey", "c_name", NOT_FOUND, "name")


def star_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly 1998 sales per supplier, channels O and F combined."""
    li = table(spark, folder, "lineitem").where(
        (F.col("l_shipdate") >= F.lit("1998-01-01").cast("timestamp_ntz"))
        & (F.col("l_shipdate") < F.lit("1999-01-01").cast("timestamp_ntz"))
        & F.col("l_linestatus").isin("O", "F")
    )
    sup = table(spark, folder, "supplier").select("s_suppkey", "s_name", "s_nationkey")
    nat = table(spark, folder, "nation").select("n_nationkey", "n_name")
    lines = li.join(sup, li.l_suppkey == sup.s_suppkey).join(nat, F.col("s_nationkey") == nat.n_nationkey)
    report = rel.monthly_report(
        lines,
        channel=F.col("l_linestatus"),
        keys=["s_suppkey", "s_name", "n_name"],
        date="l_shipdate",
        amount=F.coalesce(F.col("l_extendedprice") * F.col("l_quantity"), F.lit(0.0)),
        size=(F.lit(1000) + F.col("s_suppkey")).cast("double"),
    )
    cols = [f"{m}_sales" for m in rel.MONTHS] + [f"{m}_sales_per_size" for m in rel.MONTHS]
    return report.select("s_suppkey", "s_name", "n_name", F.lit(1998).alias("year"), *cols)


# Reference SQL (DuckDB) for the relational jobs.
_LISTS = """
WITH test1 AS (SELECT id, name FROM id_names WHERE list_id = 1),
test2 AS (SELECT id, name FROM id_names WHERE list_id = 2)
"""

LIST_ONE_SQL = _LISTS + "SELECT id, name FROM test1"
NESTED_FILTER_SQL = _LISTS + """
SELECT id, id1, id1 + 1 AS id2 FROM (SELECT id, id + 1 AS id1 FROM test1 WHERE id > 2) t
WHERE id > 1 AND (1 = 1 OR 1 = 2)
"""
CONSTANT_FILTER_SQL = _LISTS + "SELECT id, name FROM test1 WHERE id = 1"
UNION_ALL_SQL = _LISTS + "SELECT id, name FROM test1 UNION ALL SELECT id, name FROM test2"
EXCEPT_SQL = _LISTS + "SELECT id, name FROM test1 EXCEPT SELECT id, name FROM test2"
ORDERED_NAMES_SQL = """
SELECT row_number() OVER (ORDER BY n NULLS FIRST, l NULLS FIRST, id NULLS FIRST) AS rn, n, l, id
FROM (SELECT name AS n, list_id AS l, id FROM id_names)
"""
LOOKUP_SQL = """
SELECT o_orderkey, o_custkey, coalesce(c_name, '学号没找到') AS name
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
"""
_MONTH_COLS = ",\n".join(
    f"  sum(CASE WHEN month(l_shipdate) = {i + 1} THEN coalesce(l_extendedprice * l_quantity, 0) ELSE 0 END) AS {m}"
    for i, m in enumerate(rel.MONTHS)
)
STAR_MONTHLY_SQL = f"""
WITH ch AS (
SELECT l_linestatus, s_suppkey, s_name, n_name, 1000 + s_suppkey AS size,
{_MONTH_COLS}
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
WHERE l_shipdate >= TIMESTAMP '1998-01-01' AND l_shipdate < TIMESTAMP '1999-01-01'
  AND l_linestatus IN ('O', 'F')
GROUP BY 1, 2, 3, 4, 5)
SELECT s_suppkey, s_name, n_name, 1998 AS year,
{", ".join(f"sum({m}) AS {m}_sales" for m in rel.MONTHS)},
{", ".join(f"sum({m} / size) AS {m}_sales_per_size" for m in rel.MONTHS)}
FROM ch GROUP BY 1, 2, 3
"""
