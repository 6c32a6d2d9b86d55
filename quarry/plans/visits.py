"""Visit-log reports over ``page_visits``: distinct visitors per page and
day, sketches and bitmaps that merge without rereading visits, retention
and daily summaries.

Repeated rows of one visit are exact copies, and every count here is a
distinct count, so copies need no separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import calendar_day, clean_address, week_start
from quarry.operators import distinct as dc
from quarry.session import scratch_path, table


def _visits(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return table(spark, folder, "page_visits").select(*cols)


def exact_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct signed-in visitors per page."""
    return dc.exact_distinct(_visits(spark, folder, "page", "user_id"), "user_id", ["page"], "users")


def approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct signed-in visitors per page."""
    return dc.approx_distinct(_visits(spark, folder, "page", "user_id"), "user_id", ["page"], "users")


def page_day_sketches(spark: SparkSession, visits: DataFrame, out: str) -> DataFrame:
    """Store one visitor sketch per (page, day) at ``out`` and read it back."""
    daily = visits.select("page", calendar_day(F.col("ts")).alias("day"), "user_id")
    dc.build_sketches(daily, "user_id", ["page", "day"]).write.mode("errorifexists").parquet(out)
    return daily.sparkSession.read.parquet(out)


def hll_sketch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly distinct visitors per page from stored daily sketches. The newest
    day comes last and is merged into what is stored."""
    visits = _visits(spark, folder, "page", "ts", "user_id")
    day = calendar_day(F.col("ts"))
    newest = F.lit(visits.agg(F.max(day)).first()[0])
    stored = page_day_sketches(spark, visits.where(day < newest), scratch_path(spark, "page-day-hll"))
    fresh = visits.where(day == newest).select("page", day.alias("day"), "user_id")
    stored = dc.add_to_sketches(stored, fresh, "user_id", ["page", "day"])
    weekly = dc.merge_sketches(stored.withColumn("week_start", week_start(F.col("day"))), ["page", "week_start"])
    return dc.sketch_estimate(weekly, ["page", "week_start"], "users")


def page_day_bitmaps(spark: SparkSession, visits: DataFrame, out: str) -> DataFrame:
    """Store one visitor bitmap per (page, day) at ``out`` and read it back."""
    daily = visits.select("page", calendar_day(F.col("ts")).alias("day"), "user_id")
    dc.build_bitmaps(daily, "user_id", ["page", "day"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def bitmap_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct visitors per page as the union of daily bitmaps."""
    visits = _visits(spark, folder, "page", "ts", "user_id")
    stored = page_day_bitmaps(spark, visits, scratch_path(spark, "page-day-bitmap"))
    return dc.bitmap_cardinality(dc.merge_bitmaps(stored, ["page"]), ["page"], "users")


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    v = _visits(spark, folder, "ts", "user_id").select(calendar_day(F.col("ts")).alias("day"), "user_id")
    return dc.approx_distinct(v, "user_id", ["day"], "visitors")


def daily_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    v = _visits(spark, folder, "ts", "ip").select(calendar_day(F.col("ts")).alias("day"), clean_address(F.col("ip")).alias("addr"))
    return dc.approx_distinct(v, "addr", ["day"], "ips")


def daily_distinct_searches(spark: SparkSession, folder: str) -> DataFrame:
    v = (
        _visits(spark, folder, "ts", "user_id", "search_term")
        .where(F.col("user_id").isNotNull() & F.col("search_term").isNotNull())
        .select("user_id", calendar_day(F.col("ts")).alias("day"), "search_term")
    )
    return dc.exact_distinct(v, "search_term", ["user_id", "day"], "terms")


def _active_days(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _visits(spark, folder, "ts", "user_id")
        .where(F.col("user_id").isNotNull())
        .select(calendar_day(F.col("ts")).alias("day"), "user_id")
        .distinct()
    )


def next_day_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct signed-in users, and how many of them return the next
    day: those whose next active day is the following one."""
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days = _active_days(spark, folder).withColumn("next_day", next_day)
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("next_day") == F.date_add("day", 1)).alias("retained"),
    )


def page_returns(sketches: DataFrame) -> DataFrame:
    """Visitors per page and day, and how many come back to the page on the next
    day, from stored theta sketches (page, day, sketch) alone."""
    days = Window.partitionBy("page").orderBy("day")
    next_day = F.when(F.lead("day").over(days) == F.date_add("day", 1), F.lead("sketch").over(days))
    found = sketches.select("page", "day", "sketch", next_day.alias("next"))
    return found.select("page", "day", F.theta_sketch_estimate("sketch").alias("active"), dc.shared_estimate("sketch", "next").alias("returned"))


def page_return_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated next-day return of signed-in visitors to every page. One sketch per
    page and day is stored; visits are read once."""
    visits = _visits(spark, folder, "page", "ts", "user_id").select("page", calendar_day(F.col("ts")).alias("day"), "user_id")
    out = scratch_path(spark, "page-day-theta")
    dc.build_theta_sketches(visits, "user_id", ["page", "day"]).write.mode("errorifexists").parquet(out)
    return page_returns(spark.read.parquet(out))


def active_all_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: distinct active users and users active on all seven days.

    One bitmap per day and id bucket is kept; a week's loyal users are the
    intersection (AND) of its seven daily bitmaps, a week's active users the
    union (OR)."""
    visits = _visits(spark, folder, "ts", "user_id").where(F.col("user_id").isNotNull())
    visits = visits.select(calendar_day(F.col("ts")).alias("day"), "user_id")
    daily = dc.build_bitmaps(visits, "user_id", ["day"]).withColumn("week_start", week_start(F.col("day")))
    per_bucket = daily.groupBy("week_start", "bucket").agg(
        F.bit_or("bitmap").alias("any_day"),
        F.bit_and("bitmap").alias("every_day"),
        F.count(F.lit(1)).alias("days"),
    )
    return per_bucket.groupBy("week_start").agg(
        F.sum(F.bit_count("any_day")).cast("bigint").alias("active"),
        F.sum(F.when(F.col("days") == 7, F.bit_count("every_day")).otherwise(0)).cast("bigint").alias("loyal"),
    )


def visitor_report(visits: DataFrame) -> DataFrame:
    """Per calendar day: visits, visitors, addresses and search terms."""
    v = visits.select(
        calendar_day(F.col("ts")).alias("day"),
        "visit_id",
        "user_id",
        clean_address(F.col("ip")).alias("addr"),
        "search_term",
    )
    return v.groupBy("day").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct("addr").alias("ips"),
        F.count_distinct("search_term").alias("search_terms"),
    )


def daily_visitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary, written as a table and read back."""
    out = scratch_path(spark, "daily-visitor-report")
    visitor_report(table(spark, folder, "page_visits")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def registered_ip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses from which accounts were registered.

    The visit log carries no registration event, so an account's
    registration is taken to be its first signed-in visit (earliest ts, then
    visit_id) and its address that visit's address. One row: accounts and
    the estimated number of distinct registration addresses.
    """
    v = _visits(spark, folder, "visit_id", "ts", "user_id", "ip").where(F.col("user_id").isNotNull())
    first = v.groupBy("user_id").agg(
        F.min_by(clean_address(F.col("ip")), F.struct("ts", "visit_id")).alias("addr")
    )
    return first.agg(
        F.count(F.lit(1)).alias("accounts"),
        dc.hll_estimate("addr").alias("registration_ips"),
    )


# Reference SQL (DuckDB) for the exact visit-log jobs. Estimates are checked
# against the exact figures with an error bound instead.
_ADDR = "CASE WHEN lower(trim(ip)) NOT IN ('', '-', 'unknown') THEN lower(trim(ip)) END"

PAGE_VISITORS_SQL = "SELECT page, count(DISTINCT user_id) AS users FROM page_visits GROUP BY page"
PAGE_WEEK_VISITORS_SQL = """
SELECT page, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(DISTINCT user_id) AS users
FROM page_visits GROUP BY 1, 2
"""
DAILY_VISITORS_SQL = "SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS visitors FROM page_visits GROUP BY 1"
DAILY_IPS_SQL = f"SELECT CAST(ts AS DATE) AS day, count(DISTINCT {_ADDR}) AS ips FROM page_visits GROUP BY 1"
DAILY_SEARCHES_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day, count(DISTINCT search_term) AS terms FROM page_visits
WHERE user_id IS NOT NULL AND search_term IS NOT NULL GROUP BY 1, 2
"""
RETENTION_SQL = """
WITH a AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM page_visits WHERE user_id IS NOT NULL)
SELECT a.day, count(*) AS active, count(b.user_id) AS retained
FROM a LEFT JOIN a b ON b.user_id = a.user_id AND b.day = a.day + 1 GROUP BY a.day
"""
PAGE_RETURNS_SQL = """
WITH a AS (SELECT DISTINCT page, CAST(ts AS DATE) AS day, user_id FROM page_visits)
SELECT a.page, a.day, count(a.user_id) AS active, count(b.user_id) AS returned
FROM a LEFT JOIN a b ON b.user_id = a.user_id AND b.day = a.day + 1 AND b.page IS NOT DISTINCT FROM a.page
GROUP BY a.page, a.day
"""
ACTIVE_ALL_WEEK_SQL = """
WITH a AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM page_visits WHERE user_id IS NOT NULL),
u AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, user_id, count(*) AS days FROM a GROUP BY 1, 2)
SELECT week_start, count(*) AS active, count(*) FILTER (WHERE days = 7) AS loyal FROM u GROUP BY 1
"""
VISITOR_REPORT_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT {_ADDR}) AS ips, count(DISTINCT search_term) AS search_terms
FROM page_visits GROUP BY 1
"""
