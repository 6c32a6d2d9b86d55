import hashlib
import os

from pyspark.sql import functions as F

from quarry.plans import filler as plans
from quarry.sources import filler


def _read(spark, lines, reader):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [r[0] for r in df.select(reader(F.col("line"))).collect()]


def test_raw_reader_deletes_matches_anywhere(spark):
    long_filler = "g" + "e" * 257 + "k"
    got = _read(spark, ["ggeekeek", " a geeks b", " x " + long_filler, "Geek gek\r", ""], filler.raw_read)
    assert got == ["geek", " a s b", " x " + long_filler, "Geek gek\r", ""]


def test_clean_reader_keeps_real_words(spark):
    got = _read(spark, [" a b geek c", " geeks Geek gek", " a  geek b", " a b geek ", " x\r"], filler.clean_read)
    assert got == ["a b c", "geeks Geek gek", "a  b", "a b ", "x\r"]


def _brute_force_encode(key, line):
    # Straight from the format's description: gaps from MD5 of seed:key:j.
    tokens = line.split(" ")
    positions, pos, j = set(), 0, 0
    while True:
        h = int(hashlib.md5(f"7:{key}:{j}".encode()).hexdigest()[:8], 16)
        pos += 2 + h % 5
        j += 1
        if pos >= len(tokens):
            break
        positions.add(pos)
    out = ""
    for i, t in enumerate(tokens):
        if i in positions:
            out += " g" + "e" * min(i, 256) + "k"
        out += " " + t
    return out


def test_encoder_matches_brute_force_and_round_trips(spark):
    long_line = " ".join(f"w{i}" for i in range(600))
    docs = spark.createDataFrame(
        [("d1", "one two three four five six seven\n\nCafé  x \r"), ("d2", long_line), ("d3", None), ("d1", "one two three four five six seven\n\nCafé  x \r")],
        "doc_id string, text string",
    )
    encoded = filler.encode_document_lines(filler.document_lines(docs)).collect()
    assert len(encoded) == 4
    for r in encoded:
        source = ({"d1": "one two three four five six seven\n\nCafé  x \r", "d2": long_line}[r.doc_id]).split("\n")[r.line_no]
        assert r.value == _brute_force_encode(f"{r.doc_id}:{r.line_no}", source)
        back = _read(spark, [r.value], filler.clean_read)[0]
        assert back == source


def test_archive_rejects_filler_words(spark, tmp_path):
    lines = spark.createDataFrame(
        [("a", 0, "plain words here and more"), ("a", 1, "a geek in text"), ("b", 0, "geeks are fine"), ("b", 1, "")],
        "doc_id string, line_no int, line string",
    )
    back = sorted(r.line for r in plans.archive_lines(spark, lines, str(tmp_path / "arch")).collect())
    assert back == ["", "geeks are fine", "plain words here and more"]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "arch" / "rejected")).collect()] == ["a geek in text"]
    assert any(n.endswith(".gz") for n in os.listdir(tmp_path / "arch" / "text"))


def test_table_round_trip_keeps_nulls_and_spaces(spark, tmp_path):
    rows = [(1, 5, "name5 "), (2, None, None), (1, 7, ""), (None, 8, " Name8"), (1, 5, "name5 "), (2, 9, "a geek")]
    df = spark.createDataFrame(rows, plans.ID_NAMES_SCHEMA)
    back = plans.store_rows(spark, df, plans.ID_NAMES_SCHEMA, str(tmp_path / "t")).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, back), key=key) == sorted(rows[:5], key=key)
