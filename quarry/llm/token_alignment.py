"""Aligning the tokens of two tokenizers over the same bytes.

Wherever a token of A and one of B end at the same byte, both texts are cut; the
tokens between two cuts are a group that spells the same bytes in both. All texts
of a batch are merged in lockstep: one vector holds a pointer into A's and into
B's tokens for every text, each step moves whichever token ends first, and texts
that are done leave the vector.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.llm.token_table import BLOCK, TokenTable, load_tokenizer, spaced_pieces
from quarry.llm.word_hash import blocks, text_bytes

# Pieces of a text that one pair of pointers walks through. Longer texts are
# walked by several pairs, as every piece ends in both.
STRETCH = 256

# Little-endian unsigned 32-bit integers: all ids, and how many each group has.
SIDES = ["a", "b", "a_sizes", "b_sizes"]


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself
    if it is printable in Latin-1, else the next free one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(rest)}


@functools.cache
def _byte_tokens(path: str) -> list[bytes]:
    known, tokenizer = byte_characters(), load_tokenizer(path, plain=True)
    entries = (tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size()))
    return [bytes(known[c] for c in t) if all(c in known for c in t) else t.encode() for t in entries]


@functools.cache
def _piece_model(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    content = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
    whole = any(b" " in t.lstrip(b" \n") or b"\n" in t.lstrip(b" \n") for t in content)
    return model, content, model.piece_to_id("▁"), whole


def _piece_ids(model, blank: int, texts: list[str]) -> list[list[int]]:
    """Ids of texts that begin with a space or a line break.

    The model puts a space before every text: it stands for the text's own, and
    before a line break, with which no piece joins it, it is taken off again."""
    found = model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
    return [ids[1:] if t[0] != " " else ids or [blank] for t, ids in zip(texts, found)]


@functools.cache
def _pair_table(a_path: str, b_path: str) -> TokenTable:
    """Ids of A and B for pieces of text; none where A or B changes the text."""
    tokenizer, a_bytes = load_tokenizer(a_path, plain=True), _byte_tokens(a_path)
    model, b_bytes, blank, _ = _piece_model(b_path)

    def describe(pieces: list[str]) -> list[list[list[int]]]:
        a = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        b = _piece_ids(model, blank, pieces)
        for k, piece in enumerate(pieces):
            data = piece.encode()
            if b"".join([a_bytes[i] for i in a[k]]) != data or b"".join([b_bytes[i] for i in b[k]]) != data:
                a[k] = b[k] = []
        return [a, b]

    return TokenTable(describe, sides=2)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of A and of B that end at the same byte, in order.

    Text ``k`` has A's tokens from ``a_first[k]`` to before ``a_first[k + 1]``."""
    i, j, i_stop, j_stop = a_first[:-1], b_first[:-1], a_first[1:], b_first[1:]
    cuts_a, cuts_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        going = (i < i_stop) & (j < j_stop)
        if not going.all():
            i, j, i_stop, j_stop = i[going], j[going], i_stop[going], j_stop[going]
        if not len(i):
            break
        x, y = a_ends[i], b_ends[j]
        same = x == y
        cuts_a.append(i[same])
        cuts_b.append(j[same])
        i, j = i + (x <= y), j + (y <= x)
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def align_texts(texts: pa.Array, a_path: str, b_path: str) -> Iterator[list[pa.Array]]:
    """The columns ``SIDES`` of all texts, block by block."""
    a_lengths = np.array([len(t) for t in _byte_tokens(a_path)])
    _, content, _, whole = _piece_model(b_path)
    b_lengths, table = np.array([len(t) for t in content]), _pair_table(a_path, b_path)
    texts = texts.cast(pa.large_string())
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.if_else(pc.equal(texts, ""), None, texts), pa.scalar("", pa.large_string()))
    for _, data, at in blocks(*text_bytes(spaced), BLOCK):
        pieces = spaced_pieces(data, at, whole)
        places = table.places(data, pieces)
        changed = np.append(0, np.cumsum(np.diff(table.ends[0])[places] == 0))[pieces.first]
        kept = np.repeat(np.diff(changed) == 0, np.diff(pieces.first))
        first = np.append(0, np.cumsum(kept))[pieces.first]
        places = places[kept]
        starts = np.unique(np.concatenate([first, np.arange(0, len(places), STRETCH)]))
        texts_at = np.searchsorted(starts, first)
        a, a_first = table.joined(places, starts, 0)
        b, b_first = table.joined(places, starts, 1)
        cut_a, cut_b = shared_ends(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]), a_first, b_first)
        groups = np.searchsorted(cut_a, a_first[texts_at])
        sizes = [np.diff(cut, prepend=-1) for cut in (cut_a, cut_b)]
        yield [_packed(v, first) for v, first in ((a, a_first[texts_at]), (b, b_first[texts_at]), (sizes[0], groups), (sizes[1], groups))]


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((4 * first).astype("i4")), pa.py_buffer(values.astype("<u4"))])


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed integers, and where each row's begin and
    the last one's end."""
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", "<u4", int(at[-1] - at[0]) // 4, int(at[0])), (at - at[0]) // 4


def _key(frame: DataFrame) -> str:
    return f"doc_id {frame.schema['doc_id'].dataType.simpleString()}"


def align(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How two tokenizers write the same bytes: ``doc_id, a, b, a_sizes, b_sizes``
    for every document.

    ``a`` and ``b`` hold all ids, ``a_sizes`` and ``b_sizes`` how many of them each
    group has, as little-endian unsigned 32-bit integers (see :func:`unpacked`).
    The tokens of a group spell the same bytes, and groups are as short as they can
    be. A is a byte-level tokenizer of the tokenizers library, B a sentencepiece
    model that puts a space before texts; A gets the same space. Names of special
    tokens are ordinary text. A text that is null or empty, or that either tokenizer
    changes, has no tokens. Both files must be readable by all executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for columns in align_texts(batch.column("text"), a_path, b_path):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(columns[0])), *columns], ["doc_id", *SIDES])
                at += len(columns[0])

    return documents.select("doc_id", "text").mapInArrow(run, f"{_key(documents)}, {', '.join(f'{c} binary' for c in SIDES)}")


def _parts(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` ids of A, or of one longer document."""
    at = unpacked(batch.column("a"))[1]
    bounds = np.unique(np.concatenate([[0], np.searchsorted(at[:-1], np.arange(size, at[-1], size)), [len(batch)]]))
    yield from (batch.slice(x, y - x) for x, y in zip(bounds[:-1], bounds[1:]))


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The two tokens that end each group, A's id in the upper and B's in the lower
    half of an integer, and where each document's groups begin and the last one's
    end."""
    (a, _), (b, _), (a_sizes, first), (b_sizes, _) = (unpacked(batch.column(c)) for c in SIDES)
    return (a[np.cumsum(a_sizes) - 1].astype("i8") << 32) | b[np.cumsum(b_sizes) - 1], first


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of tokens ends a group in all documents: its
    ``count``, and whether it is ``best``, the highest of its B token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(_pairs(part)[0], return_counts=True)], ["pair", "times"])

    counts = aligned.mapInArrow(run, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("count"))
    counts, token = written(counts, "token-pairs"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(token.alias("token")).agg(F.max("count").alias("most"))
    return counts.join(most, token == F.col("token")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _score(held: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = held.value
        for batch in batches:
            for part in _parts(batch):
                pairs, first = _pairs(part)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                here = known[at] == pairs
                sums = [np.append(0, np.cumsum(np.where(here, c[at], 0)))[first] for c in (best, count)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(np.diff(s)) for s in sums)], ["doc_id", "n_best", "count_sum"])

    return run


def score_documents(aligned: DataFrame, block_pairs: int = 2_000_000) -> DataFrame:
    """``doc_id, n_best, count_sum`` of all documents: how many of their pairs are
    their B token's most frequent ones, and the sum of the counts. Rows of one
    ``doc_id`` count together.

    The counts are sent to the tasks in blocks of about ``block_pairs`` pairs, 34 MB
    each; documents are read once for each block, and the blocks' sums added up."""
    known, scores = written(count_pairs(aligned), "token-pair-ranks"), None
    number = 1 + known.count() // block_pairs
    for block in range(number):
        rows = known.where(F.pmod(F.xxhash64("pair"), F.lit(number)) == block).toArrow().sort_by("pair")
        columns = [rows[c].to_numpy().astype(t) for c, t in (("pair", "i8"), ("count", "i8"), ("best", "i1"))]
        if len(rows):
            found = aligned.mapInArrow(_score(aligned.sparkSession.sparkContext.broadcast(columns)), f"{_key(aligned)}, n_best long, count_sum long")
            scores = found if scores is None else scores.unionByName(found)
    if scores is None:
        scores = aligned.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")))
    return scores.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))


def group_digests(*columns: pa.Array) -> pa.Array:
    """SHA-256 of every document's groups, written as ``a,a|b;a|b,b`` with decimal
    ids, in lower-case hexadecimal; empty without groups. Takes ``SIDES``."""
    parts = [_digests(*(unpacked(part.column(c)) for c in SIDES)) for part in _parts(pa.RecordBatch.from_arrays(list(columns), SIDES))]
    return pa.array([digest for part in parts for digest in part], pa.string())


@functools.cache
def _marked(mark: str, bits: int) -> np.ndarray:
    """Every number of so many bits as text with a mark behind it."""
    return np.array([f"{k}{mark}".encode() for k in range(1 << bits)], object)


def _written(ids: np.ndarray, last: np.ndarray, mark: str) -> np.ndarray:
    """Ids as text with a comma behind them, or ``mark`` behind the ``last`` ones."""
    bits = int(ids.max(initial=0)).bit_length()
    text = _marked(",", bits)[ids]
    text[last] = _marked(mark, bits)[ids[last]]
    return text


def _digests(a_side, b_side, a_groups, b_groups) -> list[str]:
    (a, a_first), (b, b_first), (a_sizes, _), (b_sizes, _) = a_side, b_side, a_groups, b_groups
    a_ends, b_ends = np.cumsum(a_sizes, dtype="i8"), np.cumsum(b_sizes, dtype="i8")
    rows = np.empty(len(a) + len(b), object)
    rows[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = _written(a, a_ends - 1, "|")
    rows[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = _written(b, b_ends - 1, ";")
    first = a_first + b_first
    return [hashlib.sha256(b"".join(rows[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(first[:-1], first[1:])]
