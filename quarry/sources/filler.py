"""The filler-word text format.

The format's writer puts a leading space before every word and inserts a
filler word ``g`` + i×``e`` + ``k`` before word i every 2 to 6 words. Two
readers exist:

* the raw reader, which deletes every filler-shaped match anywhere in the
  text, even inside real words (``geeks`` becomes ``s``), and keeps spaces;
* the clean reader, which removes only whole filler words with their extra
  space and then one leading space, so real words survive and a line written
  by the writer reads back exactly.

Both readers are single built-in ``regexp_replace`` calls (Java regex scans
left to right without overlap and never rescans replaced text), so they run
inside whole-stage code generation. The writer's filler positions come from
a seeded MD5 of each line's key; their running sum is computed by a small
Arrow-batched helper per line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A filler word: g, 2 to 256 e, k.
FILLER = "ge{2,256}k"
# Longest run of e a filler may hold; later words get this many.
MAX_FILLER_E = 256
# Seed of the writer's filler positions.
SEED = 7
# A word the writer cannot write, because the clean reader would drop it.
FILLER_LIKE_WORD = r"(^| )ge{2,}k( |\z)"


def raw_read(line: Column) -> Column:
    """Text as the format's own reader returns it: every filler-shaped match
    deleted, spaces kept."""
    return F.regexp_replace(line, FILLER, "")


def clean_read(line: Column) -> Column:
    """Text with whole filler words (and the space before them) removed,
    then one leading space removed."""
    return F.regexp_replace(F.regexp_replace(line, f" {FILLER} ", " "), "^ ", "")


def filler_gaps(key: str, count: int, seed: int = SEED) -> Iterator[int]:
    """Gaps 2..6 between fillers, drawn from the MD5 of ``seed:key:j``."""
    for j in range(count):
        digest = hashlib.md5(f"{seed}:{key}:{j}".encode()).hexdigest()
        yield 2 + int(digest[:8], 16) % 5


def encode_line(key: str, line: str, seed: int = SEED) -> str:
    """One line in the filler format. ``key`` seeds the filler positions."""
    tokens = line.split(" ")
    out = []
    gaps = filler_gaps(key, len(tokens), seed)
    nxt = next(gaps)
    for i, tok in enumerate(tokens):
        if i == nxt:
            out.append(" g" + "e" * min(i, MAX_FILLER_E) + "k")
            nxt += next(gaps)
        out.append(" " + tok)
    return "".join(out)


@pandas_udf(StringType())
def _encode(keys: pd.Series, lines: pd.Series) -> pd.Series:
    return pd.Series([encode_line(k, s) for k, s in zip(keys, lines)], dtype=object)


def encode(key: Column, line: Column) -> Column:
    """Column of ``line`` written in the filler format, seeded by ``key``."""
    return _encode(key, line)


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line_no, line): distinct documents cut into lines at line feeds,
    numbered from 0; null text gives no lines."""
    d = docs.select(id_col, text_col).where(F.col(text_col).isNotNull()).dropDuplicates([id_col])
    return d.select(id_col, F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def encode_document_lines(lines: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, line_no, value) with each line in the filler format, its fillers
    seeded by ``id:line_no``."""
    key = F.concat_ws(":", F.col(id_col), F.col("line_no").cast("string"))
    return lines.select(id_col, "line_no", encode(key, F.col("line")).alias("value"))


def can_round_trip(line: Column) -> Column:
    """False for lines holding a word that the clean reader would drop."""
    return ~line.rlike(FILLER_LIKE_WORD)


def write_text(values: DataFrame, path: str, compression: str | None = None) -> None:
    """Write the single string column as UTF-8 text lines ending in a line
    feed, optionally compressed (``gzip``, ``bzip2``, ``zstd``, ...)."""
    w = values.write.mode("errorifexists").option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Text lines split only at line feeds, so carriage returns stay."""
    return spark.read.option("lineSep", "\n").text(path)
