"""Similarity join of documents by the Jaccard index of their word n-grams.

The order of all n-grams is cut vertically into fragments, and every document's
set into one piece per fragment. A fragment is worked on alone: it counts in how
many sets each n-gram stands, and how much of each set other sets share. Summed
over the fragments this tells which documents can have a partner at all. Only
these are paired, on their rarest n-grams, and the overlap of a pair is again
counted piece by piece and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import small_side, written
from quarry.llm.word_hash import blocks, byte_values, gram_hashes, mixed, text_bytes, word_hashes

# Words are split at ASCII white space alone.
WORD_BYTES = byte_values(b" \t\n\v\f\r")

FRAGMENT_GRAMS = 4_000_000
SLABS = 4


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of every text, sorted. A text of fewer words
    has its whole sequence as one n-gram, and a text without words has none."""
    for _, data, at in blocks(*text_bytes(texts)):
        words, first = word_hashes(data, at, WORD_BYTES)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(gram_hashes(words[a:b], n) if b - a >= n else gram_hashes(words[a:b], max(1, b - a)))


def set_id(grams: np.ndarray) -> int:
    """One number for equal sets; 0 for the empty set."""
    return int((mixed(grams + np.uint64(len(grams))).sum()).view(np.int64)) if len(grams) else 0


def _signatures(n: int):
    @F.arrow_udf("struct<n_shingles:long,set_id:long>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = [(len(g), set_id(g)) for g in gram_sets(texts, n)]
        sizes, ids = (pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1))
        return pa.StructArray.from_arrays([sizes, ids], ["n_shingles", "set_id"])

    return sign


def _packed(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in column])


PIECES = "fragment long, sets binary, sizes binary, grams binary"


def _cut(n: int, fragments: int):
    """Deals the pieces of all sets to their fragments. Equal sets of one batch
    are dealt once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(g): g for g in gram_sets(batch.column(0), n) if len(g)}
            if not sets:
                continue
            grams = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(sets)), [len(g) for g in sets.values()])
            part = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            ids, grams, owner = np.array(list(sets), np.int64), grams[order], owner[order]
            ends = np.searchsorted(part[order], np.arange(fragments + 1))
            rows = []
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if a < b:
                    own, sizes = np.unique(owner[a:b], return_counts=True)
                    rows.append((k, ids[own].tobytes(), _packed(sizes, "u4"), _packed(grams[a:b], "u4")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["fragment", "sets", "sizes", "grams"])

    return cut


SHARED = "bucket long, fragment long, sets binary, sizes binary, shared binary, grams binary, seen binary"


def _count(fragments: int):
    """In one fragment: the n-grams that more than one set holds, with the
    number of these sets, and the size and shared part of every piece."""

    def count(piece: pa.Table) -> pa.Table:
        ids, sizes, grams = _joined(piece["sets"], "i8"), _joined(piece["sizes"], "u4"), _joined(piece["grams"], "u4")
        ids, first, own = np.unique(ids, return_index=True, return_inverse=True)
        once = np.zeros(len(own), bool)
        once[first] = True
        grams, own = grams[np.repeat(once, sizes)], np.repeat(own[once], sizes[once]).astype("u4")
        sizes = np.bincount(own, minlength=len(ids))
        order = np.argsort(grams)
        grams, own = grams[order], own[order]
        begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        seen = np.repeat(*[np.diff(np.append(begin, len(grams)))] * 2)
        more = seen > 1
        grams, own, seen = grams[more], own[more], np.minimum(seen[more], 65535)
        bucket = ids.view("u8") % np.uint64(fragments)
        place = np.argsort(bucket, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[place] = np.arange(len(ids))
        order = np.argsort(rank[own], kind="stable")
        grams, own, seen = grams[order], rank[own][order], seen[order]
        ids, sizes, bucket = ids[place], sizes[place], bucket[place]
        shared = np.bincount(own, minlength=len(ids))
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        number, rows = piece["fragment"][0].as_py(), []
        for a, b in zip(cuts, np.append(cuts[1:], len(ids))):
            x, y = np.searchsorted(own, (a, b))
            rows.append((int(bucket[a]), number, ids[a:b].tobytes(), _packed(sizes[a:b], "u4"), _packed(shared[a:b], "u4"), _packed(grams[x:y], "u4"), _packed(seen[x:y], "u2")))
        return pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in SHARED.split(", ")])

    return count


CANDIDATES = "set_id long, n long, slabs array<array<long>>, rare array<struct<gram:long,rank:long>>"


def _choose(fragments: int, percent: int):
    """Of one bucket of sets, those of which enough is shared to have a partner,
    with the rarest n-grams on which any partner must meet them.

    All sets are ordered from rare n-grams to common ones; the rank of an n-gram
    in its set counts the set's unshared ones, which come first."""

    def choose(bucket: pa.Table) -> pa.Table:
        sizes, shared = _joined(bucket["sizes"], "u4"), _joined(bucket["shared"], "u4")
        ids, own = np.unique(_joined(bucket["sets"], "i8"), return_inverse=True)
        n, common = (np.bincount(own, c, len(ids)).astype("i8") for c in (sizes, shared))
        need = -(-percent * n // 100)
        counts = [len(g.as_buffer()) // 4 for g in bucket["grams"]]
        gram = np.repeat(bucket["fragment"].to_numpy(), counts) << 32 | _joined(bucket["grams"], "u4")
        own, seen = np.repeat(own, shared), _joined(bucket["seen"], "u2")
        kept = common >= need
        keep = kept[own]
        ids, n, common, need, own = ids[kept], n[kept], common[kept], need[kept], (np.cumsum(kept) - 1)[own[keep]]
        gram, seen = gram[keep], seen[keep]

        order = np.lexsort((gram, seen, own))
        by, owner = gram[order], own[order]
        rank = (n - common)[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
        rare = rank <= (n - need)[owner]
        pairs = pa.StructArray.from_arrays([pa.array(by[rare]), pa.array(rank[rare])], ["gram", "rank"])
        rares = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[rare], np.arange(len(ids) + 1)), pa.int32()), pairs)

        place = own * SLABS + (gram >> 32) * SLABS // fragments
        order = np.lexsort((gram, place))
        cuts = np.searchsorted(place[order], np.arange(len(ids) * SLABS + 1))
        slabs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(gram[order]))
        slabs = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * SLABS, pa.int32()), slabs)
        return pa.Table.from_arrays([pa.array(ids), pa.array(n), slabs, rares], ["set_id", "n", "slabs", "rare"])

    return choose


def _least_overlap(n_a: Column, n_b: Column, percent: int) -> Column:
    """Shared n-grams that two sets of these sizes need to be similar."""
    return F.ceil(percent * (n_a + n_b) / (100 + percent))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity. Each slab of a pair
    is counted alone, and the counts are summed."""
    left, right = (sets.select(F.col("set_id").alias(c), F.col("n").alias("n_" + c), F.col("slabs").alias("slabs_" + c)) for c in "ab")
    counts = F.zip_with("slabs_a", "slabs_b", lambda x, y: F.size(F.array_intersect(x, y)))
    both = F.aggregate(counts, F.lit(0), lambda total, x: total + x)
    enough = 100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for all sets linked with others, over any number of steps.

    Each set is first compared with one of those it meets, the one with the
    fewest n-grams of its own. What then still meets a set of another component
    is compared pair by pair, so no link is lost and groups of near copies
    don't cost all their pairs."""
    meets = written(sets.select("set_id", "n", F.explode("rare").alias("r")).select("set_id", "n", "r.*"), "join-meets")
    own = written(sets.select("set_id", (F.col("rare")[0]["rank"]).alias("own")), "join-own")
    hub = F.struct("own", F.col("set_id").alias("b"))
    hubs = meets.join(own, "set_id").groupBy("gram").agg(F.min(hub).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    hubs = written(hubs.select("gram", "hub"), "join-hubs")
    pairs = meets.join(hubs, "gram").where("set_id != hub.b").groupBy(F.col("set_id").alias("a")).agg(F.min("hub")["b"].alias("b"))
    links = written(_similar(pairs, sets, percent), "join-links")
    groups = connected_components(links)

    root = F.coalesce("root", "set_id").alias("root")
    placed = written(meets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("gram", "rank", "set_id", "n", root), "join-placed")
    open_ = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    rest = written(placed.join(open_, "gram", "left_semi"), "join-open")
    other = rest.select("gram", *(F.col(c).alias(c + "_b") for c in ("rank", "set_id", "n", "root")))
    least = _least_overlap(F.col("n"), F.col("n_b"), percent)
    near = (F.col("root") < F.col("root_b")) & (F.col("rank") <= F.col("n") - least) & (F.col("rank_b") <= F.col("n_b") - least)
    pairs = rest.join(other, "gram").where(near).select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b")).distinct()
    pairs = written(pairs, "join-pairs")
    more = _similar(pairs, sets, percent)
    return connected_components(written(links.unionByName(more), "join-links"))


def group_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents are linked when the Jaccard index of their sets of
    ``words``-word shingles reaches ``percent``; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the row's own included. Upper and
    lower case A-Z are the same. Equal sets are one set throughout, whatever
    their number. Null text and text without words have an empty set, linked
    with nothing."""
    signed = documents.select("doc_id", _signatures(words)("text").alias("s")).select("doc_id", "s.*")
    signed = written(signed, "join-documents")
    total = signed.dropDuplicates(["set_id"]).agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(SLABS, -(-total // FRAGMENT_GRAMS))
    pieces = documents.select("text").mapInArrow(_cut(words, fragments), PIECES)
    shared = pieces.groupBy("fragment").applyInArrow(_count(fragments), SHARED)
    sets = written(shared.groupBy("bucket").applyInArrow(_choose(fragments, percent), CANDIDATES), "join-sets")
    groups = _linked_sets(sets, percent).withColumnRenamed("node", "set_id")

    placed = written(signed.join(groups, "set_id", "left").withColumn("root", _root()), "join-placed")
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("rows"))
    lowest = written(lowest.where("rows > 1").drop("rows"), "join-lowest")
    return placed.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def _root() -> Column:
    return F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))


def drop_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of linked ones: that with the
    smallest ``doc_id``. Of repeated rows one stays. Rows without text or
    without ``doc_id`` stay, as they are linked with nothing or can't be named."""
    groups = group_similar(documents.select("doc_id", "text"), words, percent).where("doc_id is not null")
    marks = groups.groupBy("doc_id").agg((F.min("component_id") < F.col("doc_id")).alias("gone"), F.count("*").alias("rows"))
    marks = written(marks.where("gone or rows > 1").select("doc_id", "gone"), "join-marks")
    repeated = documents.join(small_side(marks.where("not gone").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return documents.join(small_side(marks.select("doc_id")), "doc_id", "left_anti").unionByName(repeated).select(documents.columns)
