"""Distinct counting: exact, HyperLogLog sketches and id bitmaps.

Sketches use 2^14 registers (about 0.81% standard error) and stay a fixed
size per group whatever the count; they are stored as binary columns and
merged without rereading rows. Bitmaps give exact, mergeable sets of integer
ids, one 64-bit word per 64 neighbouring ids of which a group holds any.
Theta sketches are larger than HyperLogLog ones but can be intersected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 14


def exact_distinct(df: DataFrame, col: str | Column, by: list, name: str = "n") -> DataFrame:
    """Exact distinct non-null values per group (0 when all are null).

    Spark plans this as a partial aggregate on (group, value) before the
    exchange, which spreads a hot group across many reducers."""
    return df.groupBy(*by).agg(F.count_distinct(col).alias(name))


def hll_estimate(col: str | Column, lg_k: int = LG_K) -> Column:
    """Aggregate expression: HyperLogLog estimate of distinct non-null values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct(df: DataFrame, col: str | Column, by: list, name: str = "n", lg_k: int = LG_K) -> DataFrame:
    return df.groupBy(*by).agg(hll_estimate(col, lg_k).alias(name))


def build_sketches(df: DataFrame, col: str | Column, by: list, lg_k: int = LG_K) -> DataFrame:
    """One stored sketch per group: (by..., sketch binary)."""
    return df.groupBy(*by).agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, by: list) -> DataFrame:
    """Union stored sketches into coarser groups: (by..., sketch)."""
    return sketches.groupBy(*by).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def add_to_sketches(sketches: DataFrame, new_rows: DataFrame, col: str, by: list, lg_k: int = LG_K) -> DataFrame:
    """Fold new rows into stored sketches of the same grouping."""
    fresh = build_sketches(new_rows, col, by, lg_k)
    return merge_sketches(sketches.select(*by, "sketch").unionByName(fresh), by)


def sketch_estimate(sketches: DataFrame, by: list, name: str = "n") -> DataFrame:
    return sketches.select(*by, F.hll_sketch_estimate("sketch").alias(name))


def build_bitmaps(df: DataFrame, col: str, by: list) -> DataFrame:
    """Exact id sets per group as (by..., bucket, bitmap) rows. A group's null
    ids make one row without bucket and bits, so groups without ids stay."""
    bit = F.expr(f"shiftleft(1L, cast(pmod(`{col}`, 64) as int))")
    bucket = F.shiftright(F.col(col).cast("bigint"), 6)
    return df.groupBy(*by, bucket.alias("bucket")).agg(F.coalesce(F.bit_or(bit), F.lit(0)).cast("bigint").alias("bitmap"))


def merge_bitmaps(bitmaps: DataFrame, by: list) -> DataFrame:
    """Union of stored bitmaps per coarser group, bucket by bucket."""
    return bitmaps.groupBy(*by, "bucket").agg(F.bit_or("bitmap").alias("bitmap"))


def bitmap_cardinality(bitmaps: DataFrame, by: list, name: str = "n") -> DataFrame:
    """Number of ids in the union of each group's buckets."""
    return bitmaps.groupBy(*by).agg(F.sum(F.bit_count("bitmap")).cast("bigint").alias(name))


def build_theta_sketches(df: DataFrame, col: str | Column, by: list, lg_k: int = LG_K) -> DataFrame:
    """One sketch per group that can be united and intersected: (by..., sketch).

    It is exact up to 2^``lg_k`` values and holds at most twice as many hashes."""
    return df.groupBy(*by).agg(F.theta_sketch_agg(col, lg_k).alias("sketch"))


def shared_estimate(sketch: str | Column, other: str | Column) -> Column:
    """Estimated number of values that two theta sketches share, 0 without a second
    one. The standard error is about 0.8% of all values of both."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_intersection(sketch, other)), F.lit(0).cast("bigint"))
