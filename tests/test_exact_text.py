"""Validation looks at the whole text: a line break at its end counts."""

from pyspark.sql import functions as F

from quarry.plans import filler as filler_jobs
from quarry.sources import filler
from quarry.sources.traffic import parse_traffic_lines
from quarry.sources.transactions import decode_payloads


def test_traffic_line_with_break_after_tabs_is_invalid(spark):
    lines = ["1\t17000000001\t10.0.0.1\t10\t20\t200", "1\t17000000001\t10.0.0.1\t10\t20\t200\t\t\r", "1\t17000000001\t10.0.0.1\t10\n\t20\t200"]
    rows = parse_traffic_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.valid for r in rows.collect()] == [True, False, False]


def test_payload_with_break_at_the_end_is_bad(spark):
    good = "5,10,2026-03-01 10:00:00.000"
    rows = decode_payloads(spark.createDataFrame([(good + end,) for end in ("", "\n", "\r")], "payload string"))
    assert [r.valid for r in rows.collect()] == [True, False, False]


def test_word_with_carriage_return_is_no_filler(spark):
    lines = spark.createDataFrame([("real geek\r",), ("real geek",)], "line string")
    assert [r[0] for r in lines.select(filler.can_round_trip(F.col("line"))).collect()] == [True, False]


def test_names_that_look_like_null_survive(spark, tmp_path):
    rows = [(1, 1, "\\N"), (1, 2, None), (1, 3, ""), (1, None, '"'), (2, 5, " = ")]
    frame = spark.createDataFrame(rows, filler_jobs.ID_NAMES_SCHEMA)
    back = filler_jobs.store_rows(spark, frame, filler_jobs.ID_NAMES_SCHEMA, str(tmp_path / "names"))
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, rows))
