from itertools import accumulate

import pytest

from quarry.functions.columns import checked_sum
from quarry.operators.traffic import traffic_totals
from quarry.plans import traffic
from quarry.sources.traffic import invalid_lines, read_log_files, valid_usage
from tests.oracle import assert_same_rows


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(rows)], "file_name string, byte_offset bigint, line string"
    )


def test_small_log(spark):
    rows = [
        "1\t0100\thost\t10\t20\t200",
        "2\t0100\thost\tvideo\t\t1\t2\t200",
        "3\t0200\t5\t7\t200\t\t",
        "4\t0300\tx\t7\t200",
        "5\t0400\th\t+3\t4\t200\r",
        "6\t0400\th\t１\t4\t200",
        "7\t0400\th\t 3\t4\t200",
        "",
        "8\t0500",
    ]
    lines = _lines(spark, rows)
    totals = {r.phone: (r.up, r.down, r.total) for r in traffic_totals(valid_usage(lines)).collect()}
    assert totals == {"0100": (11, 22, 33), "0200": (5, 7, 12), "0400": (3, 4, 7)}
    bad = sorted(r.byte_offset for r in invalid_lines(lines).collect())
    assert bad == [3, 5, 6, 7, 8]


def test_overflow_raises(spark):
    big = str(2**63 - 1)
    lines = _lines(spark, [f"1\tp\th\t{big}\t1\t200", f"2\tp\th\t{big}\t1\t200"])
    with pytest.raises(Exception):
        traffic_totals(valid_usage(lines)).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_oracle(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(traffic.traffic_log_scan(spark, path), path, traffic.VALID_TRAFFIC_LINES_SQL)
    assert_same_rows(traffic.traffic_bad_lines(spark, path), path, traffic.INVALID_TRAFFIC_LINES_SQL)
    assert_same_rows(traffic.traffic_usage_report(spark, path), path, traffic.TRAFFIC_TOTALS_SQL)


def test_raw_log_files_are_read(spark, tmp_path):
    line = "1\t13000000000\t5\t2\t200\t\t"  # a made-up log line
    (tmp_path / "a.log").write_text(f"{line}\n{line}\n")
    (tmp_path / "b.log").write_text(f"{line}\nbroken\n")
    lines = read_log_files(spark, str(tmp_path))
    totals = traffic_totals(valid_usage(lines)).collect()
    assert [tuple(r) for r in totals] == [("13000000000", 15, 6, 21)]
    assert [r.line for r in invalid_lines(lines).collect()] == ["broken"]


def test_offsets_of_files_read_by_several_tasks(spark, tmp_path):
    # Made-up lines: empty ones, carriage returns, characters of several bytes.
    lines = [f"{k}\tphoné\th\t{k}\t2\t200" + "\r" * (k % 3) if k % 7 else "" for k in range(400)]
    (tmp_path / "in" / "a b").mkdir(parents=True)
    (tmp_path / "in" / "a b" / "x%20y.log").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "in" / "last.log").write_bytes(b"no line feed")
    (tmp_path / "in" / "none.log").write_bytes(b"")
    offsets = [0, *accumulate(len(line.encode()) + 1 for line in lines[:-1])]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_log_files(spark, str(tmp_path / "in"))
        assert found.select("file_name").distinct().count() == 2
        got = {r.byte_offset: r.line for r in found.where("file_name like '%x%'").collect()}
        report = {r.file_name: tuple(r)[1:] for r in traffic.load_log_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(zip(offsets, lines))
    good = [k for k in range(400) if k % 7]
    assert report == {"a b/x%20y.log": (400, len(good), 400 - len(good), sum(good), 2 * len(good)), "last.log": (1, 0, 1, 0, 0)}
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).where("file_name != 'last.log'").collect()
    assert {r.byte_offset for r in quarantine} == {offsets[k] for k in range(0, 400, 7)}


def test_sums_that_fit_do_not_overflow_on_the_way(spark):
    frame = spark.createDataFrame([(2**63 - 1,), (5,), (-10,), (None,)], "n bigint").coalesce(1)
    assert frame.agg(checked_sum("n")).first()[0] == 2**63 - 6
    assert frame.where("n is null").agg(checked_sum("n")).first()[0] is None
    with pytest.raises(Exception, match="overflow"):
        frame.where("n > 0").agg(checked_sum("n")).collect()
