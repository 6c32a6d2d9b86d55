"""Removing passages that an earlier document already holds.

Every string of 50 bytes is marked by the smallest hash of the short strings in
it, so equal strings have equal marks wherever they stand. Only text whose mark
stands in several documents is sent on, to one task for each mark. There, texts are
sorted in shards, and the shards' Burrows-Wheeler transforms are merged by
refining their interleaving: each round sorts all suffixes by one more byte, and
the intervals that stay together after 50 rounds are the repeated strings. No
suffix is sorted anew for the merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.decontamination import sliding
from quarry.llm.word_hash import blocks, gram_hashes, mixed, span_hashes, text_bytes

LENGTH, SEED = 50, 16
FRAGMENT_BYTES = 32_000_000
SHARD, MERGE = 1 << 14, 1 << 16

# All bytes count, and upper case is not lower case.
BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bytes of all spans, one after another."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def passages(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with the same smallest hash: that hash, where
    the run's text starts, and its length in bytes."""
    least = sliding(gram_hashes(BYTES[data], SEED), LENGTH - SEED + 1, np.minimum)
    fits = np.zeros(len(least) + 1, np.int8)
    long = np.diff(at) >= LENGTH
    np.add.at(fits, at[:-1][long], 1)
    np.add.at(fits, at[1:][long] - LENGTH + 1, -1)
    fits = np.cumsum(fits[:-1]) > 0
    new = fits.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~fits[:-1]
    new[at[:-1][long]] = True
    starts = np.flatnonzero(new)
    last = np.flatnonzero(fits & np.append(new[1:] | ~fits[1:], True))
    return mixed(least[starts]), starts, last - starts + LENGTH


# Runs of one block that go to one fragment, packed column by column.
RUNS = "fragment long, docs binary, starts binary, sizes binary, marks binary"
MARK_BITS = 24


def _packed(values: np.ndarray) -> bytes:
    """Numbers as zstandard data, their first bytes together, then their second ones."""
    planes = np.ascontiguousarray(values.view("u1").reshape(len(values), -1).T)
    return planes.nbytes.to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(planes.tobytes(), asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    parts, width = (b.as_py() for b in column), np.dtype(kind).itemsize
    planes = (np.frombuffer(pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True), "u1") for p in parts)
    return [np.ascontiguousarray(p.reshape(width, -1).T).view(kind).ravel() for p in planes]


def _by_fragment(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, marks: np.ndarray, text: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """A row ``RUNS`` for every fragment, with the runs' text if ``text`` gives a
    block's bytes and where each run's document begins in them.

    The upper bits of a mark say which fragment it belongs to. Documents and
    starts are written as steps from the run before."""
    fragment = marks >> MARK_BITS
    order = np.argsort(fragment, kind="stable")
    docs, starts, sizes, marks, fragment = (c[order] for c in (docs, starts, sizes, marks, fragment))
    edges = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1], [True]])) if len(fragment) else fragment
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        columns = [np.diff(docs[a:b], prepend=0), np.diff(starts[a:b], prepend=0), sizes[a:b].astype("u4"), (marks[a:b] & ((1 << MARK_BITS) - 1)).astype("u4")]
        columns += [] if text is None else [_gathered(text[0], starts[a:b] + text[1][order[a:b]], sizes[a:b])]
        rows.append((int(fragment[a]), *map(_packed, columns)))
    if rows:
        names = [c.split()[0] for c in RUNS.split(", ")] + ["text"] * (text is not None)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _runs(part: pa.Table) -> list[np.ndarray]:
    """Documents, starts, sizes and marks of all runs of a fragment."""
    steps = [np.concatenate([np.cumsum(c) for c in _unpacked(part[name], "i8")]) for name in ("docs", "starts")]
    return steps + [np.concatenate(_unpacked(part[name], "u4")).astype("i8") for name in ("sizes", "marks")]


def _mark(fragments: int):
    """Deals the runs of all documents to fragments by their marks, without text."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for number, data, at in blocks(*text_bytes(batch.column(1))):
                if len(data) >= LENGTH:
                    marks, starts, sizes = passages(data, at)
                    fragment = ((marks >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                    marks = (fragment << np.uint64(MARK_BITS)) | (marks & np.uint64((1 << MARK_BITS) - 1))
                    doc = np.searchsorted(at, starts, "right") - 1
                    yield from _by_fragment(ids[number + doc], starts - at[doc], sizes, marks.astype("i8"))

    return mark


def _shared(part: pa.Table) -> pa.Table:
    """The runs of a fragment whose mark stands in several documents."""
    docs, starts, sizes, marks = _runs(part)
    order = np.argsort(marks, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(marks[order]) != 0))
    several = np.minimum.reduceat(docs[order], heads) < np.maximum.reduceat(docs[order], heads)
    rows = np.sort(order[np.repeat(several, np.diff(np.append(heads, len(order))))])
    marks += part["fragment"][0].as_py() << MARK_BITS
    return pa.table({"doc_id": docs[rows], "start": starts[rows], "size": sizes[rows], "mark": marks[rows]})


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends the text of the runs listed for each document to their fragments."""
    for batch in batches:
        ids, runs = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
        for number, data, at in blocks(*text_bytes(batch.column(1)), 1 << 24):
            listed = runs.slice(number, len(at) - 1)
            sizes = listed.value_lengths().fill_null(0).to_numpy()
            doc, flat = np.repeat(np.arange(len(sizes)), sizes), listed.flatten()
            start, size, mark = (flat.field(c).to_numpy() for c in ("start", "size", "mark"))
            yield from _by_fragment(ids[number + doc].astype("i8"), start, size, mark, (data, at[doc]))


def _words(symbols: np.ndarray, moves: np.ndarray, last: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of 2, 4 and 8 symbols as numbers, read along ``moves`` from each place,
    and where each word leads. The ``last`` symbol read may count most, or the first."""
    words = symbols.astype(np.uint64)
    for bits in np.array([8, 16, 32], np.uint64):
        words = (words[moves] << bits) | words if last else (words << bits) | words[moves]
        moves = moves[moves]
        yield words, moves


def sorted_suffixes(text: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Places of a shard sorted by at least 50 symbols from there on, where
    ``following`` says which place comes next (from a text's end, its start)."""
    *_, (rank, following) = _words(text, following)
    for _ in range(3):
        _, rank = np.unique(rank, return_inverse=True)
        rank, following = rank * len(text) + rank[following], following[following]
    return np.argsort(rank, kind="stable")


def merged_intervals(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge Burrows-Wheeler transforms by refining their interleaving.

    Gives the merged order, as places in the joined transforms, and for each
    place in that order the number of the interval of suffixes with which it
    shares 50 symbols. A round reads the word of k symbols before each suffix in
    the present order and deals the suffixes out by it, each shard's in its own
    order: so suffixes sorted by n symbols become sorted by n + k. One round of
    two symbols and six of eight make 50."""
    begin, moves = 0, []
    for t in transforms:
        move = np.empty(len(t), np.int32)
        move[np.argsort(t, kind="stable")] = np.arange(begin, begin + len(t), dtype=np.int32)
        begin += len(t)
        moves.append(move)
    (two, move_two), _, (eight, move_eight) = _words(np.concatenate(transforms), np.concatenate(moves), last=True)
    known, eight = np.unique(eight, return_inverse=True)
    # NumPy sorts numbers of 16 bits in linear time.
    rounds = [(two.astype(np.uint16), move_two)] + [(eight.astype(np.uint16 if len(known) <= 1 << 16 else np.int32), move_eight)] * 6
    interval, source = np.zeros(begin, np.int32), np.arange(begin, dtype=np.int32)
    for words, moves in rounds:
        value = words[source]
        order = np.argsort(value, kind="stable")
        value, before, source = value[order], interval[order], moves[source[order]]
        cuts = (value[1:] != value[:-1]) | (before[1:] != before[:-1])
        interval = np.append(np.int32(0), np.cumsum(cuts, dtype=np.int32))
    return source, interval


def first_holders(text: np.ndarray, sizes: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For every byte of the texts, the smallest holder of any text in which
    the 50 bytes from there stand too; the largest number where fewer are left."""
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    body = np.ones(ends[-1], bool)
    body[ends - 1] = False
    symbols = np.zeros(len(body), np.uint8)
    symbols[body] = text + 1  # UTF-8 has no byte 255, so 0 is free for ends
    following = np.arange(1, len(body) + 1)
    following[ends - 1] = starts
    preceding = np.empty_like(following)
    preceding[following] = np.arange(len(body))
    cuts = np.searchsorted(ends, np.arange(SHARD, ends[-1] + SHARD, SHARD), "right")
    cuts = np.unique(np.concatenate([[0], cuts, [len(ends)]]))
    transforms, places = [], []
    for a, b in zip(starts[cuts[:-1]], ends[cuts[1:] - 1]):
        places.append(a + sorted_suffixes(symbols[a:b], following[a:b] - a))
        transforms.append(symbols[preceding[places[-1]]])
    source, interval = merged_intervals(transforms)
    place = np.concatenate(places)[source]
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[place]
    left = ends[owner] - 1 - place
    holder = np.where(left >= LENGTH, holders[owner], np.iinfo(np.int64).max)
    begin = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
    least = np.empty(len(body), np.int64)
    least[place] = np.where(left >= LENGTH, np.minimum.reduceat(holder, begin)[interval], np.iinfo(np.int64).max)
    return least[body]


def _batches(texts: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> Iterator[np.ndarray]:
    """Texts in batches of about ``MERGE`` bytes, none of which cuts a mark."""
    batch = np.cumsum(sizes) // MERGE
    heads = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])) if len(marks) else marks
    batch = np.repeat(batch[heads], np.diff(np.append(heads, len(marks))))
    yield from (np.split(texts, np.flatnonzero(np.diff(batch)) + 1) if len(texts) else [])


def _repeats(part: pa.Table) -> pa.Table:
    """Byte ranges of documents that stand in a document of smaller id.

    Equal runs are one text with the smallest id that holds it. Only where runs
    of one mark differ are their suffixes compared."""
    (docs, starts, sizes, marks), text = _runs(part), np.concatenate(_unpacked(part["text"], "u1"))
    ends = np.cumsum(sizes)
    _, mark = np.unique(marks, return_inverse=True)
    least, most = np.full(mark.max() + 1, np.iinfo(np.int64).max), np.full(mark.max() + 1, np.iinfo(np.int64).min)
    np.minimum.at(least, mark, docs)
    np.maximum.at(most, mark, docs)
    _, first, same = np.unique(span_hashes(text, ends - sizes, ends, BYTES), return_index=True, return_inverse=True)
    holder = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(holder, same, docs)
    forms = np.bincount(mark[first], minlength=len(least))
    whole = (forms[mark] == 1) & (docs > holder[same])
    found = [(docs[whole], starts[whole], starts[whole] + sizes[whole])]

    several = np.flatnonzero((forms[mark[first]] > 1) & (least[mark[first]] < most[mark[first]]))
    several = several[np.argsort(mark[first[several]], kind="stable")]
    for several in _batches(several, sizes[first[several]], mark[first[several]]):
        size = sizes[first[several]]
        holders = first_holders(_gathered(text, ends[first[several]] - size, size), size, holder[several])
        place = np.full(len(first), -1)
        place[several] = np.cumsum(size) - size
        rows = np.flatnonzero(place[same] >= 0)
        windows = sizes[rows] - LENGTH + 1
        row = np.repeat(rows, windows)
        step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        gone = holders[place[same[row]] + step] < docs[row]
        begin = np.flatnonzero(gone & ((step == 0) | ~np.append(False, gone[:-1])))
        end = np.flatnonzero(gone & (np.append(step[1:] == 0, True) | ~np.append(gone[1:], False)))
        found.append((docs[row[begin]], starts[row[begin]] + step[begin], starts[row[end]] + step[end] + LENGTH))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["doc_id", "start", "end"])


def _cut_out(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    data, at = text_bytes(texts)
    kept, removed = [], []
    for a, b, spans in zip(at[:-1], at[1:], ranges):
        gone = np.zeros(b - a + 1, np.int64)
        if spans.is_valid and len(spans.values):
            np.add.at(gone, spans.values.field("start").to_numpy(), 1)
            np.add.at(gone, spans.values.field("end").to_numpy(), -1)
        gone = np.cumsum(gone[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        kept.append(data[a:b][~gone].tobytes())
        removed.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kinds)], ["kept", "removed"])


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, the remaining bytes ``kept`` and the ``removed`` byte ranges
    of every row of ``documents``.

    A byte of the UTF-8 text goes when it lies in 50 successive bytes that also
    stand in a document with a smaller ``doc_id``; texts are compared as they
    came, not as they are left. Matches never cross documents. Null text is
    empty. Rows without ``doc_id`` stay whole and remove nothing."""
    texts = documents.select("doc_id", "text")
    known = texts.where("doc_id is not null and text is not null")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 + 4 * total // FRAGMENT_BYTES
    shared = known.mapInArrow(_mark(fragments), RUNS).groupBy("fragment").applyInArrow(_shared, "doc_id long, start long, size long, mark long")
    dealt = _with_lists(texts, shared).mapInArrow(_deal, f"{RUNS}, text binary")
    ranges = dealt.groupBy("fragment").applyInArrow(_repeats, "doc_id long, start long, end long")
    cut = F.arrow_udf(_cut_out, "struct<kept:binary,removed:array<struct<start:long,end:long>>>")
    return _with_lists(texts, ranges).select("doc_id", cut("text", "found").alias("cut")).select("doc_id", "cut.*")


def _with_lists(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """All texts, each with the list ``found`` of the rows of its ``doc_id``.

    Both uses join the same way, so that Spark shuffles the texts only once."""
    lists = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*rows.columns[1:])).alias("found"))
    return texts.join(lists, "doc_id", "left")
