"""Token ids stored for training, one compressed frame for each document.

A single short document compresses badly on its own, so all frames share a
dictionary trained on id sequences of the corpus. A frame is read alone, without
its neighbours: an index table says where each document's frame lies and how many
ids come before it. The folder holds

* ``data/part-*.ids``: eight bytes ``QTOKENS1``, the SHA-256 of the dictionary (32
  bytes), then one zstandard frame after another. A frame holds a document's ids
  as little-endian unsigned 32-bit integers.
* ``index``: a Parquet table of ``doc_id, file, at, size, n_tokens, start``.
* ``dictionary``: a Parquet table of one row, ``digest, content``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import small_side, written
from quarry.llm.token_table import BLOCK, WORD_BYTES, word_table
from quarry.llm.word_hash import blocks, find_words, text_bytes
from quarry.operators.treecopy import filesystem, qualified

MAGIC = b"QTOKENS1"
DICTIONARY_BYTES, SAMPLES, SAMPLE_IDS = 112_640, 4096, 1024
FILE_BYTES = 256 << 20
ROWS = 1000


def encode(texts: pa.Array, tokenizer: str, end_id: int) -> Iterator[bytes]:
    """The ids of every text with ``end_id`` last, as they are stored."""
    table, end = word_table(tokenizer), np.array([end_id], "<u4").tobytes()
    for _, data, at in blocks(*text_bytes(texts), BLOCK):
        words = find_words(data, at, WORD_BYTES)
        ids, first = table.joined(table.places(data, words), words.first)
        for a, b in zip(first[:-1], first[1:]):
            yield ids[a:b].tobytes() + end


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary for frames, from about ``SAMPLES`` documents chosen by a hash.

    Each gives at most ``SAMPLE_IDS`` successive ids, so the driver receives 32 MB
    at most. A corpus too small to learn from has an empty dictionary."""
    share = min(1.0, SAMPLES / max(1, documents.count()))
    chosen = documents.where(F.xxhash64("doc_id", "text") <= int((share - 0.5) * 2**64 * (1 - 2**-50)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = list(encode(batch.column("text"), tokenizer, end_id))
            begin = [4 * (int.from_bytes(hashlib.sha256(w).digest()[:8]) % max(1, len(w) // 4 - SAMPLE_IDS)) for w in whole]
            yield pa.RecordBatch.from_arrays([pa.array([w[b : b + 4 * SAMPLE_IDS] for w, b in zip(whole, begin)], pa.binary())], ["ids"])

    rows = chosen.select("text").mapInArrow(cut, "ids binary").limit(2 * SAMPLES).toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(rows), k=256, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _compress(tokenizer: str, end_id: int, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary))
        for batch in batches:
            counts, frames = [], []
            for ids in encode(batch.column("text"), tokenizer, end_id):
                counts.append(len(ids) // 4)
                frames.append(pack.compress(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "frame"])

    return run


def _save(folder: str, digest: bytes):
    """Writes the frames of one task as one file and gives their places.

    The file gets its name when it is whole, so a repeated task replaces it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(folder)
        name, partial = f"part-{TaskContext.get().partitionId():06d}.ids", f"{base}/.{uuid.uuid4().hex}"
        at, before = len(MAGIC) + len(digest), 0
        files.create_dir(base, recursive=True)
        with files.open_output_stream(partial, compression=None) as out:
            out.write(MAGIC + digest)
            for batch in batches:
                counts, frames = batch.column("n_tokens").to_numpy(), batch.column("frame").cast(pa.large_binary())
                bounds = np.frombuffer(frames.buffers()[1], np.int64)[frames.offset : frames.offset + len(frames) + 1]
                sizes = np.diff(bounds)
                out.write(frames.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0]) if sizes.any() else b"")
                places, earlier = at + np.cumsum(sizes) - sizes, before + np.cumsum(counts) - counts
                at, before = at + int(sizes.sum()), before + int(counts.sum())
                columns = [batch.column("doc_id"), pa.array([name] * len(sizes), pa.string()), *map(pa.array, (places, sizes, counts, earlier))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "at", "size", "n_tokens", "earlier"])
        files.move(partial, f"{base}/{name}")

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Store the token ids of all ``documents`` below ``path``, which must not
    exist, and return the index.

    ``tokenizer`` is the path of a file of the tokenizers library, readable by all
    executors. It must drop white space, as its tokens are found word by word.
    Names of special tokens inside texts count as these tokens. Every document
    ends with ``end_id``; a null or empty text holds nothing else. Documents stand
    in ascending order of ``doc_id``, null first, rows of one id by their frames.

    Texts are encoded where they are read; only the compressed frames are sorted."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    key = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    dictionary = train_dictionary(texts, tokenizer, end_id)
    digest = hashlib.sha256(dictionary)
    spark.createDataFrame([(digest.hexdigest(), dictionary)], "digest string, content binary").write.parquet(f"{path}/dictionary")

    frames = written(texts.mapInArrow(_compress(tokenizer, end_id, dictionary), f"{key}, n_tokens long, frame binary"), "token-frames")
    total = frames.agg(F.sum(F.octet_length("frame").cast("long"))).first()[0] or 0
    number = max(1, min(spark.sparkContext.defaultParallelism, total // (1 << 20)), total // FILE_BYTES)
    placed = frames.withColumn("tie", F.xxhash64("frame")).repartitionByRange(number, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    saved = written(placed.mapInArrow(_save(qualified(spark, f"{path}/data"), digest.digest()), f"{key}, file string, at long, size long, n_tokens long, earlier long"), "token-places")

    files = saved.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = written(files.select("file", F.coalesce(before, F.lit(0)).alias("before")), "token-starts")
    index = saved.join(small_side(files), "file").select("doc_id", "file", "at", "size", "n_tokens", (F.col("before") + F.col("earlier")).alias("start"))
    index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where the documents stored below ``path`` lie."""
    return spark.read.parquet(f"{path}/index")


def _load(folder: str, dictionary: bytes):
    digest = hashlib.sha256(dictionary).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(folder)
        unpack = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))

        def ids(places: pa.RecordBatch) -> list[bytes]:
            found, begin = [], 0
            rows = list(zip(*(places.column(c).to_pylist() for c in ("file", "at", "size"))))
            for end in range(1, len(rows) + 1):
                # Frames that follow each other are read in one go.
                if end < len(rows) and rows[end][:2] == (rows[end - 1][0], rows[end - 1][1] + rows[end - 1][2]):
                    continue
                name, at, _ = rows[begin]
                with files.open_input_file(f"{base}/{name}") as data:
                    if data.read(len(MAGIC) + len(digest)) != MAGIC + digest:
                        raise ValueError(f"{name} was written with another dictionary")
                    data.seek(at)
                    whole = memoryview(data.read(rows[end - 1][1] + rows[end - 1][2] - at))
                found += [unpack.decompress(whole[a - at : a - at + size]) for _, a, size in rows[begin:end]]
                begin = end
            return found

        for batch in batches:
            for part in (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS)):
                columns = [part.column(c) for c in ("doc_id", "start", "n_tokens")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids(part), pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return run


def read_tokens(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents stored below ``path``.

    ``index`` may be part of the index: then only these documents' frames are
    read. ``ids`` holds little-endian unsigned 32-bit integers, ``start`` is the
    number of ids of all documents before."""
    index = read_index(spark, path) if index is None else index
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    key = f"doc_id {index.schema['doc_id'].dataType.simpleString()}"
    return index.mapInArrow(_load(qualified(spark, f"{path}/data"), dictionary), f"{key}, start long, n_tokens long, ids binary")
