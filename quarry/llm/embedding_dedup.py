"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; the axis
that it then lies closest to, with its direction, is its hash. Three such hashes
name a bucket, several tables of buckets are kept, and besides its own bucket a
vector also looks into those that it missed most narrowly. Vectors that meet are
compared exactly, in blocks, so that a huge bucket is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import written
from quarry.llm.word_hash import mixed

TABLES, HASHES, PROBES, BLOCK = 6, 3, 3, 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows; their length is a power of two."""
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def buckets(x: np.ndarray, seed: int = 3) -> np.ndarray:
    """Bucket numbers by vector, table and probe; the first probe is the
    vector's own bucket. Vectors of different lengths share none."""
    length, width = x.shape[1], 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, rows = np.random.default_rng(seed), np.arange(len(x))
    found = np.empty((len(x), TABLES, PROBES), np.uint64)
    for t in range(TABLES):
        own, gaps, others = [], [], []
        for _ in range(HASHES):
            y = x
            for _ in range(3):
                y = hadamard(y * rng.choice([-1.0, 1.0], width))
            size = np.abs(y)
            first = size.argmax(1)
            top = size[rows, first]
            size[rows, first] = -1
            second = size.argmax(1)
            gaps.append(top - size[rows, second])
            own.append(2 * first + (y[rows, first] > 0))
            others.append(2 * second + (y[rows, second] > 0))
        own, others, order = np.stack(own, 1), np.stack(others, 1), np.argsort(np.stack(gaps, 1), axis=1)
        for p in range(PROBES):
            codes = own.copy()
            if p:
                codes[rows, order[:, p - 1]] = others[rows, order[:, p - 1]]
            key = np.full(len(x), length * TABLES + t, np.uint64)
            for h in range(HASHES):
                key = mixed(key * np.uint64(2 * width) + codes[:, h].astype(np.uint64))
            found[:, t, p] = key
    return found


def _hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["unit"].map(len)):
            keys = buckets(np.stack(part["unit"].to_numpy())).reshape(len(part), -1).view(np.int64)
            yield part.assign(keys=list(keys))


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bucket to which a pair belongs: the smallest of all in which it meets,
    whether these are own buckets or further probes."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for t, p in np.ndindex(a.shape[1:]):
        shared = (a[:, t, p, None] == b[:, t]).any(1)
        first = np.where(shared, np.minimum(first, a[:, t, p]), first)
    return first


def _linked(x: np.ndarray, keys: np.ndarray, block: np.ndarray, low: int, high: int, key: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between the blocks ``low`` and ``high`` of a bucket that are alike
    enough and belong to this bucket."""
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    i, j = np.nonzero(x[left] @ x[right].T >= least)
    i, j = left[i], right[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    if len(i):
        once = _first_meeting(keys[i], keys[j]) == key
        i, j = i[once], j[once]
    return i, j


def _compare(least: float):
    """Of many buckets: the number of vectors that each vector is linked with,
    and the smallest one that it reaches. Every link counts in one bucket."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "low", "high"], kind="stable")
        units, keys = rows["unit"].to_numpy(), np.stack(rows["keys"].to_numpy()).reshape(len(rows), TABLES, PROBES)
        key, low, high, block, ids, copies = (rows[c].to_numpy() for c in ("key", "low", "high", "block", "vec_id", "copies"))
        new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
        found = [(np.empty(0, np.int64),) * 2]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                i, j = _linked(np.stack(units[a:b]), keys[a:b], block[a:b], low[a], high[a], key[a], least)
                found.append((i + a, j + a))
        i, j = (np.concatenate(c) for c in zip(*found))
        names, place = np.unique(ids, return_inverse=True)
        links, root = np.zeros(len(names), np.int64), np.arange(len(names))
        np.add.at(links, place[i], copies[j])
        np.add.at(links, place[j], copies[i])
        before = None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, place[i], before[place[j]])
            np.minimum.at(root, place[j], before[place[i]])
        linked = links > 0
        return pd.DataFrame({"vec_id": names[linked], "links": links[linked], "reached": names[root[linked]]})

    return compare


def _is_usable(vector: Column) -> Column:
    """Whether all components are finite numbers, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_similar(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id, embedding``).

    Vectors are linked when they meet in a bucket and their cosine is at least
    ``least``; equal vectors always are, and are hashed once. Only vectors of
    one length are compared. ``component_id`` is the smallest ``vec_id``
    reachable over links, and only that vector is ``kept``. Vectors that are
    null, zero or hold null or non-finite components are linked with nothing.
    A repeated row is the same vector, not another."""
    values = F.col("embedding").cast("array<double>")
    same = F.when(_is_usable(values), F.struct(F.xxhash64(values).alias("a"), F.xxhash64(values, F.lit(1)).alias("b")))
    rows = written(vectors.select("vec_id", same.alias("same"), values.alias("values")), "embedding-rows")
    scale = F.aggregate("values", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    usable = rows.where("same is not null and vec_id is not null")
    groups = usable.groupBy("same").agg(F.min("vec_id").alias("first"), F.countDistinct("vec_id").alias("copies"), F.first("values").alias("values"))
    small = F.transform("values", lambda x: x / F.col("scale"))
    length = F.sqrt(F.aggregate("small", F.lit(0.0), lambda total, x: total + x * x))
    units = groups.withColumn("scale", scale).withColumn("small", small).withColumn("length", length)
    units = units.select(F.col("first").alias("vec_id"), "copies", F.transform("small", lambda x: x / F.col("length")).alias("unit"))
    hashed = written(units.mapInPandas(_hash_rows, "vec_id long, copies long, unit array<double>, keys array<long>"), "embedding-buckets")

    meets = hashed.select("vec_id", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = written(meets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "embedding-sizes")
    meets = written(meets.join(sizes, "key"), "embedding-meets")
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), blocks)
    dealt = meets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).join(hashed, "vec_id")
    rows_per_call = 4000
    calls = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // rows_per_call
    call = F.pmod(F.xxhash64("key", "low", "high"), F.lit(calls))
    found = dealt.withColumn("call", call).groupBy("call").applyInPandas(_compare(least), "vec_id long, links long, reached long")
    found = written(found, "embedding-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    roots = connected_components(found.select("vec_id", "reached")).withColumnRenamed("node", "first")
    classes = written(groups.select("same", "first", "copies").join(links, "first", "left").join(roots, "first", "left"), "embedding-classes")
    component = F.coalesce("root", "first", "vec_id")
    count = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))
    result = rows.select("vec_id", "same").join(classes, "same", "left")
    return result.select("vec_id", count.cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
