import datetime as dt

import pytest

from pyspark.sql import functions as F

from quarry.functions.columns import ntz_literal
from quarry.operators.traffic import traffic_totals
from quarry.plans import spend
from quarry.session import table
from quarry.sources.traffic import valid_usage
from quarry.sources.transactions import FEED_SCHEMA, valid_transactions
from quarry.streaming import landing
from quarry.streaming import spend as spend_stream
from quarry.streaming import traffic as traffic_stream
from quarry.streaming import visits as visit_stream
from tests.oracle import assert_same_rows, spark_rows


def _rows(df):
    return sorted(spark_rows(df))


def test_traffic_totals_survive_restart(spark, sf001, tmp_path):
    lines = table(spark, sf001, "usage_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, job = str(tmp_path / "landing"), str(tmp_path / "job")
    for i, name in enumerate(names):
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        if i == len(names) // 2 - 1 or i == len(names) - 1:
            got = traffic_stream.run_traffic_totals(spark, landing, job)
    # Running again with no new files changes nothing.
    again = traffic_stream.run_traffic_totals(spark, landing, job)
    expected = _rows(traffic_totals(valid_usage(lines)))
    assert _rows(got) == expected == _rows(again)


def _land_and_run(spark, feed, cuts, landing, job):
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        piece = feed
        if lo:
            piece = piece.where(F.col("arrival_time") >= ntz_literal(lo))
        if hi:
            piece = piece.where(F.col("arrival_time") < ntz_literal(hi))
        piece.write.mode("append").parquet(landing)
        report = spend_stream.run_hourly_spend(spark, landing, job)
    return report


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    """Runs a test under a session time zone, then restores UTC."""
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_spend_stream_restart_equals_one_run_and_sql(spark, odd, tmp_path, session_zone):
    feed = table(spark, odd, "txn_feed")
    one = _land_and_run(spark, feed, [], str(tmp_path / "l1"), str(tmp_path / "j1"))
    cuts = [dt.datetime(2026, 3, d) for d in (5, 8, 15, 16, 25)]
    many = _land_and_run(spark, feed, cuts, str(tmp_path / "l2"), str(tmp_path / "j2"))
    assert _rows(one) == _rows(many)
    assert_same_rows(many, odd, spend.STREAM_REPORT_SQL)


def test_spend_stream_law(spark, sf001, tmp_path):
    """Stream report plus late amounts plus open windows equals the batch."""
    feed = table(spark, sf001, "txn_feed")
    report = _land_and_run(spark, feed, [dt.datetime(2026, 3, 15)], str(tmp_path / "l"), str(tmp_path / "j"))
    txns = valid_transactions(feed)
    late = spend.late_messages(txns)
    total = txns.agg(F.sum("amount")).first()[0]
    final_wm = txns.agg(F.max("transaction_time")).first()[0] - dt.timedelta(seconds=5)
    open_sum = (
        spend.sp.hourly_spend(txns.join(late.select("msg_partition", "msg_offset"), ["msg_partition", "msg_offset"], "left_anti"))
        .where(F.col("log_ts") + F.expr("INTERVAL 1 HOUR") > ntz_literal(final_wm))
        .agg(F.sum("amount")).first()[0] or 0
    )
    reported = report.agg(F.sum("amount")).first()[0]
    late_sum = late.agg(F.sum("amount")).first()[0] or 0
    assert reported + late_sum + open_sum == total


def test_message_delivered_again_counts_once(spark, tmp_path):
    """A copy in a later batch, and one after a restart, change no total."""
    landing, job = str(tmp_path / "l"), str(tmp_path / "j")
    day = dt.datetime(2026, 3, 1)

    def land(*messages):
        rows = [("k", 0, offset, day + dt.timedelta(hours=11, seconds=at), f"7,{amount},2026-03-01 {time}") for at, offset, amount, time in messages]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    first = (0, 1, 10, "10:10:00")
    land(first)
    land((1, *first[1:]), (2, 2, 5, "10:20:00"))
    spend_stream.run_hourly_spend(spark, landing, job, files_per_batch=1)
    land((3, *first[1:]), (4, 3, 1, "12:00:00"))
    report = spend_stream.run_hourly_spend(spark, landing, job)
    assert _rows(report) == _rows(spark.createDataFrame([(7, day + dt.timedelta(hours=10), 15)], "a long, t timestamp_ntz, n long"))
    land((5, *first[1:]), (6, 4, 1, "14:00:00"))
    assert [r.amount for r in spend_stream.run_hourly_spend(spark, landing, job).orderBy("log_ts").collect()] == [15, 1]


def test_spend_stream_reads_each_message_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = dt.datetime(2026, 3, 1)
    rows = [("k", 0, k, at, payload) for k, payload in enumerate(["7,10,2026-03-01 10:10:00", "no payment", None])]
    batch = spark.createDataFrame(rows, FEED_SCHEMA).mapInArrow(counted, FEED_SCHEMA)
    spend_stream._process_batch(spark, str(tmp_path), batch, 0)
    assert read.value == 3
    bad = spark.read.parquet(str(tmp_path / "quarantine" / "batch=1"))
    assert sorted(map(str, map(tuple, bad.collect()))) == [str((0, 1, at, "no payment")), str((0, 2, at, None))]


def test_progress_names_the_first_batch_with_an_open_window(spark, tmp_path):
    """Also after batches without payments, and with late or earlier ones only."""
    batches = [[], ["10:10:00"], ["10:05:00"], ["11:00:02"], ["10:30:00"], ["10:20:00", "11:30:00"], [], ["09:00:00"], ["12:00:06"], ["14:00:00"]]
    for k, times in enumerate(batches):
        rows = [("k", 0, 10 * k + i, dt.datetime(2026, 3, 1, 15, k), f"7,1,2026-03-01 {t}") for i, t in enumerate(times)]
        spend_stream._process_batch(spark, str(tmp_path), spark.createDataFrame(rows, FEED_SCHEMA), k)
        seen, first_open = spark.read.parquet(str(tmp_path / "progress" / f"v={k + 1}")).first()
        still_open = spend_stream._counted(spark, str(tmp_path), 1, k + 1).where(spend_stream._is_open(seen)).agg(F.min("v")).first()[0]
        assert first_open == (still_open or k + 2)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "progress")).orderBy("v").select("first_open").collect()] == [(v,) for v in (2, 2, 2, 2, 2, 4, 4, 4, 9, 10)]


def test_log_file_delivered_again_counts_once(spark, tmp_path):
    landing, job = str(tmp_path / "l"), str(tmp_path / "j")

    def land(name, up):
        row = (name, 0, f"1\t13000000000\t{up}\t2\t200")  # a made-up log line
        spark.createDataFrame([row], traffic_stream.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        return [tuple(r) for r in traffic_stream.run_traffic_totals(spark, landing, job).collect()]

    assert land("a.log", 5) == [("13000000000", 5, 2, 7)]
    assert land("a.log", 5) == [("13000000000", 5, 2, 7)]
    assert land("b.log", 1) == [("13000000000", 6, 4, 10)]


def test_visits_stream_reads_a_folder_like_a_file(spark, odd, tmp_path):
    folder = str(tmp_path / "page_visits.parquet")
    table(spark, odd, "page_visits").repartition(3).write.parquet(folder)
    runs = [visit_stream.online_visitors(spark, path, str(tmp_path / f"job-{k}")) for k, path in enumerate((folder, visit_stream.visits_path(odd)))]
    one, other = map(_rows, runs)
    assert one and one == other


def test_topic_lands_every_message_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "BLOCK", 4)
    # Made-up broker records; the last delivery repeats old and new ones.
    ok, bad = "1,5,2026-03-01 10:00:00.000", "?"
    pieces = [[(0, 0, ok), (0, 1, bad), (0, 5, ok), (1, 7, ok)], [(0, 6, ok), (0, 1, bad)], [(0, 0, ok), (0, 3, ok), (0, 3, ok), (1, 9, bad)]]
    schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    for piece in pieces:
        rows = [(None, value.encode(), part, offset, dt.datetime(2026, 3, 1)) for part, offset, value in piece]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        landed = landing.land_topic(spark.readStream.schema(schema).parquet(str(tmp_path / "in")), str(tmp_path / "out"))
    assert sorted(tuple(r)[:6] for r in landing.partition_report(landed).collect()) == [(0, 5, 4, 0, 6, 2), (1, 2, 1, 7, 9, 1)]
    assert landed.where("not valid and amount is null and payload = '?'").count() == 2
    seen = spark.read.parquet(str(tmp_path / "out" / "seen" / "v=3")).collect()
    assert sorted((r.msg_partition, r.first, r.last) for r in seen) == [(0, 0, 1), (0, 3, 3), (0, 5, 6), (1, 7, 7), (1, 9, 9)]
