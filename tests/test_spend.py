import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import spend
from quarry.sources.transactions import FEED_SCHEMA, bad_messages, from_kafka, valid_transactions


def _feed(spark, payloads, start=dt.datetime(2026, 3, 1, 12)):
    rows = [("k", 0, i, start + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_decoding_rules(spark):
    # Made-up payment messages, most of them deliberately malformed.
    payloads = [
        "1,10,2026-03-01 12:00:00.123",
        "2,-5,2026-03-01 12:00:01",
        "account_id,amount,transaction_time",
        "3, 5,2026-03-01 12:00:00",
        "4,,2026-03-01 12:00:00",
        "5,5,2026-03-01T12:00:00",
        "6,5,2026-02-30 12:00:00",
        "7,5",
        "",
        "8,5,2026-03-01 12:00:00.1234",
        "9,99999999999999999999,2026-03-01 12:00:00",
        "10,7,2026-03-01 12:00:00.5",
    ]
    feed = _feed(spark, payloads)
    good = sorted((r.account_id, r.amount, r.transaction_time) for r in valid_transactions(feed).collect())
    assert good == [
        (1, 10, dt.datetime(2026, 3, 1, 12, 0, 0, 123000)),
        (2, -5, dt.datetime(2026, 3, 1, 12, 0, 1)),
        (10, 7, dt.datetime(2026, 3, 1, 12, 0, 0, 500000)),
    ]
    assert bad_messages(feed).count() == len(payloads) - 3


def test_late_messages_match_brute_force(spark):
    times = ["2026-03-01 10:30:00", "2026-03-01 11:59:58", "2026-03-01 12:00:06", "2026-03-01 11:10:00",
             "2026-03-01 11:59:59", "2026-03-01 13:00:04", "2026-03-01 12:59:59", "2026-03-01 09:00:00"]
    payloads = [f"{i},{i},{t}" for i, t in enumerate(times)]
    late = {r.msg_offset: r.watermark for r in spend.late_messages(valid_transactions(_feed(spark, payloads))).collect()}
    seen, expected = None, {}
    for i, t in enumerate(times):
        ts = dt.datetime.fromisoformat(t)
        if seen is not None:
            wm = seen - dt.timedelta(seconds=5)
            if ts.replace(minute=0, second=0) + dt.timedelta(hours=1) <= wm:
                expected[i] = wm
        seen = ts if seen is None else max(seen, ts)
    assert late == expected and expected


def test_overflowing_sum_raises(spark):
    big = 2**63 - 1
    feed = _feed(spark, [f"1,{big},2026-03-01 12:00:00", "1,1,2026-03-01 12:00:01"])
    from quarry.operators.spend import hourly_spend

    with pytest.raises(Exception):
        hourly_spend(valid_transactions(feed)).collect()


def test_kafka_columns_become_the_feed(spark):
    row = (bytearray(b"k"), bytearray(b"1,10,2026-03-01 12:00:00"), "topic", 3, 42)
    kafka = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long")
    feed = from_kafka(kafka.withColumn("timestamp", F.lit("2026-03-01 12:00:01.5+00:00").cast("timestamp")))
    assert feed.schema.simpleString() == spark.createDataFrame([], FEED_SCHEMA).schema.simpleString()
    assert [tuple(r) for r in valid_transactions(feed).collect()] == [
        (3, 42, dt.datetime(2026, 3, 1, 12, 0, 1, 500000), 1, 10, dt.datetime(2026, 3, 1, 12))
    ]
