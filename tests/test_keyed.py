"""Keyed tables change only where their updates fall."""

import os

from pyspark.sql import functions as F

from quarry.operators.keyed import upsert

SCHEMA = "name string, day string, n long"


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_other_parts_stay_and_a_replay_changes_nothing(spark, tmp_path):
    root = str(tmp_path)

    def write(rows, version):
        got = upsert(spark, root, spark.createDataFrame(rows, SCHEMA), ["name", "day"], F.col("day"), version)
        return sorted(map(tuple, got.collect()))

    write([("a", "2026-03-01", 1), ("b", "2026-03-01", 2), ("a", "2026-03-02", 3)], 1)
    before = _files(f"{root}/versions")
    second = write([("a", "2026-03-02", 30), ("c", "2026-03-02", 4)], 2)
    assert second == [("a", "2026-03-01", 1), ("a", "2026-03-02", 30), ("b", "2026-03-01", 2), ("c", "2026-03-02", 4)]
    added = _files(f"{root}/versions").items() - before.items()
    assert added and all("_part=2026-03-02" in name for name, _ in added)
    assert before.items() <= _files(f"{root}/versions").items()
    assert write([("a", "2026-03-02", 30), ("c", "2026-03-02", 4)], 2) == second
    assert write([], 3) == second
