"""Jobs that read and write text in the filler-word format: scanning stored
lines with either reader, encoding the corpus, a compressed archive of the
corpus that reads back exactly, and a typed table stored as filler text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path, table
from quarry.sources import filler

LINE_KEY = ["file_name", "byte_offset"]

# CSV options that keep a row's text exactly. Text is stored behind a mark, so
# that no text, the empty one included, looks like null.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TEXT_MARK = "="
ID_NAMES_SCHEMA = "list_id int, id bigint, name string"


def _stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "padded_text").dropDuplicates(LINE_KEY)


def filler_text_scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines as the format's own reader returns them."""
    lines = _stored_lines(spark, folder)
    return lines.select(*LINE_KEY, filler.raw_read(F.col("line")).alias("value"))


def filler_text_scan_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines with only whole filler words removed."""
    lines = _stored_lines(spark, folder)
    return lines.select(*LINE_KEY, filler.clean_read(F.col("line")).alias("value"))


def filler_text_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus lines in the filler format, also written as gzip text files.
    Lines are encoded once and stored with their keys."""
    out = scratch_path(spark, "corpus-filler-text")
    filler.encode_document_lines(filler.document_lines(table(spark, folder, "corpus"))).write.parquet(f"{out}/lines")
    encoded = spark.read.parquet(f"{out}/lines")
    filler.write_text(encoded.select("value"), f"{out}/text", "gzip")
    return encoded


def archive_lines(spark: SparkSession, lines: DataFrame, out: str, compression: str = "gzip") -> DataFrame:
    """Write (doc_id, line_no, line) rows as compressed filler text under
    ``out`` and read them back with the clean reader. Lines holding a word
    the clean reader would drop are written to ``out``/rejected instead."""
    ok = filler.can_round_trip(F.col("line"))
    lines.where(~ok).write.mode("errorifexists").parquet(f"{out}/rejected")
    encoded = filler.encode_document_lines(lines.where(ok))
    filler.write_text(encoded.select("value"), f"{out}/text", compression)
    return filler.read_text(spark, f"{out}/text").select(filler.clean_read(F.col("value")).alias("line"))


def filler_corpus_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus lines read back from a gzip filler-format archive."""
    lines = filler.document_lines(table(spark, folder, "corpus"))
    return archive_lines(spark, lines, scratch_path(spark, "corpus-archive"))


def store_rows(spark: SparkSession, rows: DataFrame, schema: str, out: str) -> DataFrame:
    """Store typed rows as filler-format CSV text under ``out`` and load them
    back with ``schema``. Rows holding a line break, a comma or a filler-like
    word in a text column cannot round-trip and are written to ``out``/rejected."""
    text_cols = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    bad = F.lit(False)
    for c in text_cols:
        v = F.col(c)
        bad = bad | F.coalesce(v.rlike("[\r\n,]") | ~filler.can_round_trip(v), F.lit(False))
    rows.where(bad).write.mode("errorifexists").parquet(f"{out}/rejected")
    marked = [F.concat(F.lit(TEXT_MARK), c).alias(c) if c in text_cols else F.col(c) for c in rows.columns]
    rendered = rows.where(~bad).select(F.to_csv(F.struct(*marked), CSV_OPTIONS).alias("line"))
    filler.write_text(rendered.select(filler.encode(F.col("line"), F.col("line")).alias("value")), f"{out}/text")
    back = filler.read_text(spark, f"{out}/text").select(filler.clean_read(F.col("value")).alias("line"))
    back = back.select(F.from_csv("line", schema, dict(CSV_OPTIONS, mode="FAILFAST")).alias("r")).select("r.*")
    return back.select([F.expr(f"substring(`{c}`, 2)").alias(c) if c in text_cols else F.col(c) for c in back.columns])


def filler_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The name lists stored as filler text and loaded back."""
    rows = table(spark, folder, "id_names").select("list_id", "id", "name")
    return store_rows(spark, rows, ID_NAMES_SCHEMA, scratch_path(spark, "id-names-filler"))


# Reference SQL (DuckDB) for the readers and round trips.
RAW_SCAN_SQL = """
SELECT DISTINCT file_name, byte_offset, regexp_replace(line, 'ge{2,256}k', '', 'g') AS value FROM padded_text
"""

CLEAN_SCAN_SQL = """
SELECT DISTINCT file_name, byte_offset,
       regexp_replace(regexp_replace(line, ' ge{2,256}k ', ' ', 'g'), '^ ', '') AS value
FROM padded_text
"""

ARCHIVE_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, text FROM corpus WHERE text IS NOT NULL),
l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM d)
SELECT line FROM l WHERE NOT regexp_matches(line, '(^| )ge{2,}k( |$)')
"""

TABLE_ROUNDTRIP_SQL = "SELECT list_id, id, name FROM id_names"
