"""Finding passages of evaluation benchmarks in training documents.

Both sides are winnowed: of the hashes of k successive words, the smallest in
every sliding window is kept as a fingerprint. A shared passage of 13 words
always keeps a fingerprint in common, so documents are matched on few hashes,
and only around a match are whole 13-word windows compared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.llm.word_hash import blocks, byte_values, gram_hashes, text_bytes, word_hashes

# Words are made of letters, digits and everything beyond ASCII.
WORD_BYTES = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))

WINDOW, GRAM = 13, 5
FOUND = "struct<n_words:long,hits:array<struct<start:long,end:long>>,items:array<long>>"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the hashes that are smallest in some window of ``width``."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    low = np.pad(sliding(grams, width, np.minimum), width - 1)
    return np.flatnonzero(sliding(low, width, np.maximum) == grams)


@dataclass
class Index:
    """Window hashes of benchmark items, by length in words, with their items.

    ``marks`` are the fingerprints of the full windows."""

    marks: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def build(cls, ids: np.ndarray, texts: pa.Array) -> Index:
        data, at = text_bytes(texts)
        words, first = word_hashes(data, at, WORD_BYTES)
        marks, found = [np.empty(0, np.uint64)], {}
        for item, a, b in zip(ids, first[:-1], first[1:]):
            if a == b:
                continue
            size = min(WINDOW, int(b - a))
            if size == WINDOW:
                grams = gram_hashes(words[a:b], GRAM)
                marks.append(grams[fingerprints(grams, WINDOW - GRAM + 1)])
            hashes = gram_hashes(words[a:b], size)
            found.setdefault(size, []).append((hashes, np.full(len(hashes), item, np.int64)))
        windows = {}
        for size, parts in found.items():
            pairs = np.unique(np.rec.fromarrays([np.concatenate(c) for c in zip(*parts)]))
            hashes, begin = np.unique(pairs["f0"], return_index=True)
            windows[size] = (np.ascontiguousarray(hashes), np.append(begin, len(pairs)), np.ascontiguousarray(pairs["f1"]))
        return cls(np.unique(np.concatenate(marks)), windows)


def _known(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted ones, and where these stand there."""
    at = np.searchsorted(sorted_hashes, hashes)
    at[at == len(sorted_hashes)] = 0
    same = np.flatnonzero(sorted_hashes[at] == hashes) if len(sorted_hashes) else np.empty(0, np.int64)
    return same, at[same]


def _occurrences(words: np.ndarray, index: Index) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Window length, starts and places in the index of all windows that occur."""
    found = []
    for size, (hashes, _, _) in index.windows.items():
        grams = gram_hashes(words, size if size < WINDOW else GRAM)
        if size < WINDOW:
            starts, at = _known(hashes, grams)
        else:
            kept = fingerprints(grams, WINDOW - GRAM + 1)
            seeds = kept[_known(index.marks, grams[kept])[0]]
            near = np.unique((seeds[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
            near = near[(near >= 0) & (near + WINDOW <= len(words))]
            # Extend: compare whole windows around the shared fingerprints.
            runs = np.split(near, np.flatnonzero(np.diff(near) > 1) + 1) if len(near) else []
            grams = [gram_hashes(words[r[0] : r[-1] + WINDOW], WINDOW) for r in runs]
            same, at = _known(hashes, np.concatenate(grams)) if grams else (near, near)
            starts = near[same]
        found.append((size, starts, at))
    return found


def find_windows(texts: pa.Array, index: Index) -> pa.Array:
    """For every text its number of words, the runs of words inside any window
    of the index, and the items of these windows."""
    data, at = text_bytes(texts)
    counts, rows = [], {"start": [], "end": [], "hits": [], "item": [], "items": []}
    for number, part, bounds in blocks(data, at):
        words, first = word_hashes(part, bounds, WORD_BYTES)
        counts.append(np.diff(first))
        cover, pairs = np.zeros(len(words) + 1, np.int64), [np.empty((0, 2), np.int64)]
        for size, starts, place in _occurrences(words, index):
            text = np.searchsorted(first, starts, "right") - 1
            inside = starts + size <= first[text + 1]
            starts, place, text = starts[inside], place[inside], text[inside]
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + size, -1)
            _, begin, items = index.windows[size]
            many = begin[place + 1] - begin[place]
            steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            pairs.append(np.unique(np.column_stack([np.repeat(text, many), items[np.repeat(begin[place], many) + steps]]), axis=0))
        hit = np.cumsum(cover[:-1]) > 0
        edge = np.zeros(len(words) + 1, bool)
        edge[first] = True
        start = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
        end = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
        text = np.searchsorted(first, start, "right") - 1
        pairs = np.unique(np.concatenate(pairs), axis=0)
        for name, values in (("start", start - first[text]), ("end", end - first[text]), ("hits", text + number), ("item", pairs[:, 1]), ("items", pairs[:, 0] + number)):
            rows[name].append(values)
    flat = {k: np.concatenate(v) if v else np.empty(0, np.int64) for k, v in rows.items()}
    places = np.arange(len(texts) + 1)
    spans = pa.StructArray.from_arrays([pa.array(flat["start"], pa.int64()), pa.array(flat["end"], pa.int64())], ["start", "end"])
    hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(flat["hits"], places), pa.int32()), spans)
    items = pa.ListArray.from_arrays(pa.array(np.searchsorted(flat["items"], places), pa.int32()), pa.array(flat["item"], pa.int64()))
    words = pa.array(np.concatenate(counts) if counts else [], pa.int64())
    return pa.StructArray.from_arrays([words, hits, items], ["n_words", "hits", "items"])


def _finder(held: Broadcast):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return find_windows(texts, held.value)

    return find


def mark_benchmark_text(documents: DataFrame, benchmark: DataFrame, name: str = "found", block_bytes: int = 1 << 26) -> DataFrame:
    """``documents`` with a column ``name`` of ``n_words``, ``hits`` (runs of
    words, end exclusive) and ``items``.

    A word is hit when it lies in 13 successive words that also stand in an
    item of ``benchmark`` (``item_id``, ``text``); a shorter item counts as one
    window. Upper and lower case A-Z are the same. Null text has no words, and
    items without id, text or words match nothing. All rows and other columns
    stay as they are.

    The benchmark is read in blocks of about ``block_bytes`` of text, each of
    which every task can hold; documents are marked block by block."""
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").dropna()
    number = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    marked = documents.drop(name)
    for block in range(number):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == block).toArrow()
        index = Index.build(rows["item_id"].to_numpy(), rows["text"].combine_chunks())
        find = _finder(spark.sparkContext.broadcast(index))
        if not block:
            marked = marked.withColumn(name, find("text"))
        else:
            marked = written(marked, "benchmark-block").withColumn("_more", find("text"))
            marked = marked.withColumn(name, _merged(F.col(name), F.col("_more"))).drop("_more")
    return marked


def _merged(a: Column, b: Column) -> Column:
    """Both findings in one, with overlapping runs joined."""
    spans = F.array_sort(F.concat(a["hits"], b["hits"]))

    def add(runs: Column, s: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        joined = F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(longer))
        return F.when(last["end"] >= s["start"], joined).otherwise(F.concat(runs, F.array(s)))

    hits = F.aggregate(spans, F.array().cast("array<struct<start:long,end:long>>"), add)
    return F.struct(a["n_words"].alias("n_words"), hits.alias("hits"), F.array_union(a["items"], b["items"]).alias("items")).cast(FOUND)


def words_hit(found: Column) -> Column:
    """Number of words inside benchmark windows."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of the words, and any at all, are hit."""
    return (words_hit(found) > 0) & (20 * words_hit(found) >= found["n_words"])
