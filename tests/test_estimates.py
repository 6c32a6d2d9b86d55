"""Estimated distinct counts stay close to the exact ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators import distinct as dc
from quarry.plans import traffic, visits
from quarry.streaming.visits import windowed_visitors
from tests.oracle import assert_same_rows, duck

CASES = [
    (visits.approx_distinct, visits.PAGE_VISITORS_SQL, 1),
    (visits.hll_sketch_merge, visits.PAGE_WEEK_VISITORS_SQL, 2),
    (visits.daily_unique_visitors, visits.DAILY_VISITORS_SQL, 1),
    (visits.daily_unique_ips, visits.DAILY_IPS_SQL, 1),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_estimate_is_close(spark, sf001, job, sql, keys):
    got = {tuple(r)[:keys]: r[keys] for r in job(spark, sf001).collect()}
    want = {r[:keys]: r[keys] for r in duck(sf001, sql)[1]}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= max(1, 0.03 * n) for k, n in want.items())


def test_page_returns_are_close(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {(r.page, r.day): (r.active, r.returned) for r in visits.page_return_estimate(spark, folder).collect()}
        want = {r[:2]: r[2:] for r in duck(folder, visits.PAGE_RETURNS_SQL)[1]}
        assert set(got) == set(want)
        assert all(abs(g - n) <= max(1, 0.03 * want[k][0]) for k in want for g, n in zip(got[k], want[k]))


def test_sketches_share_values_beyond_their_exact_size(spark):
    ids = spark.range(60_000).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("side"), "id")
    ids = ids.select("side", (F.col("id") + F.col("side") * 20_000).alias("id"))
    a, b = (r.sketch for r in dc.build_theta_sketches(ids, "id", ["side"]).orderBy("side").collect())
    row = spark.createDataFrame([(a, b, None)], "a binary, b binary, c binary").select(dc.shared_estimate("a", "b"), dc.shared_estimate("a", "c")).first()
    assert abs(row[0] - 40_000) <= 0.03 * 80_000 and row[1] == 0


def test_top_phones_match_sql(spark, sf001):
    assert_same_rows(traffic.traffic_top_phones(spark, sf001), sf001, traffic.TOP_PHONES_SQL)


def test_windows_stay_apart_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [datetime.datetime(2026, 11, 1, h, 30) for h in (5, 6)]
    rows = spark.createDataFrame([(t.isoformat(sep=" "), 1) for t in times], "t string, user_id long").select(F.col("t").cast("timestamp_ntz").alias("ts"), "user_id")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        starts = [r.window_start for r in windowed_visitors(rows, "10 minutes", []).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(starts) == times
