"""URL filtering with a cascade of Bloom filters.

A block list is compiled into alternating Bloom filters over the hosts of one
corpus: level 1 holds the listed hosts, level 2 the unlisted hosts that level 1
wrongly accepts, level 3 the listed hosts that level 2 wrongly accepts, and so
on until a level makes no mistake. For every host of that corpus the cascade is
exact, takes a few bits per listed host, and is looked up without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words of host names and paths that mark link farms and drug or gambling shops.
SPAM_WORDS = ("bets", "casino", "pills", "viagra", "poker", "porn", "spam", "xxx")


@dataclass(frozen=True)
class Rule:
    """An override: ``host`` and its subdomains, for paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64-bit words, and the number of bits set per key."""

    bits: np.ndarray
    hashes: int


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Text of the longest rule that fits, else null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.text))
        for r in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def spam_hosts(urls: DataFrame, share: float = 0.5) -> DataFrame:
    """Hosts of which at least ``share`` of the pages carry a spam word in
    their address: one column ``host``."""
    word = r"(^|[^a-z])(" + "|".join(SPAM_WORDS) + r")([^a-z]|$)"
    marked = F.concat(F.col("host"), F.translate("path", UPPER, LOWER)).rlike(word)
    pages = urls.groupBy("host").agg(F.avg(marked.cast("int")).alias("marked"))
    return pages.where((F.col("marked") >= share) & (F.col("host") != "")).select("host")


def _positions(first: np.ndarray, second: np.ndarray, level: int, hashes: int, size: int) -> Iterator[np.ndarray]:
    start = first * np.uint64(2 * level + 1) + np.uint64(level)
    start ^= start >> np.uint64(31)
    step = second | np.uint64(1)
    for j in range(hashes):
        yield (start + np.uint64(j) * step) % np.uint64(size)


def _contains(level: Level, at: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    found = np.ones(len(first), bool)
    for p in _positions(first, second, at, level.hashes, 64 * len(level.bits)):
        found &= (level.bits[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) == 1
    return found


def in_cascade(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key, given by two 64-bit hashes, is listed. The first level
    without the key decides: misses at even places mean listed."""
    listed, open_ = np.zeros(len(first), bool), np.arange(len(first))
    for at, level in enumerate(levels):
        inside = _contains(level, at, first[open_], second[open_])
        listed[open_[~inside]] = at % 2 == 1
        open_ = open_[inside]
    listed[open_] = len(levels) % 2 == 1
    return listed


def _hashes(frame: DataFrame, key: str) -> DataFrame:
    return frame.select(F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit("step")).alias("second"))


def build_cascade(listed: DataFrame, universe: DataFrame, key: str, bits_per_key: int = 10, max_bits: int = 1 << 31) -> list[Level]:
    """The cascade for ``listed`` over all keys of ``universe``.

    Bits are set in the tasks and combined there with ``bit_or``; only the
    finished filter reaches the driver. A filter beyond ``max_bits`` (256 MB)
    raises ``ValueError``, for which :func:`mark_listed` has another way."""
    spark = listed.sparkSession
    inside = written(_hashes(listed.select(key).distinct(), key), "cascade-listed")
    outside = written(_hashes(universe.select(key).distinct().join(listed.select(key), key, "left_anti"), key), "cascade-rest")
    levels: list[Level] = []
    hashes = max(1, round(bits_per_key * 0.69))
    while keys := inside.count():
        words = -(-keys * bits_per_key // 64)
        if 64 * words > max_bits:
            raise ValueError(f"{keys} keys need more than {max_bits} filter bits")
        at = len(levels)

        def set_bits(batches: Iterator[pd.DataFrame], at: int = at, words: int = words) -> Iterator[pd.DataFrame]:
            for b in batches:
                p = np.concatenate(list(_positions(b["first"].to_numpy().view("u8"), b["second"].to_numpy().view("u8"), at, hashes, 64 * words)))
                yield pd.DataFrame({"word": (p >> np.uint64(6)).astype("i8"), "bit": (np.uint64(1) << (p & np.uint64(63))).view("i8")})

        rows = inside.mapInPandas(set_bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
        bits = np.zeros(words, "u8")
        bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype("i8").view("u8")
        levels.append(Level(bits, hashes))
        held = spark.sparkContext.broadcast(levels[-1])
        wrong = F.pandas_udf(lambda a, b, held=held, at=at: pd.Series(_contains(held.value, at, a.to_numpy().view("u8"), b.to_numpy().view("u8"))), "boolean")
        inside, outside = written(outside.where(wrong("first", "second")), "cascade-level"), inside
    return levels


def mark_listed(frame: DataFrame, key: str, listed: DataFrame, name: str = "listed", max_bits: int = 1 << 31) -> DataFrame:
    """``frame`` with a boolean column ``name``: whether ``key`` is in ``listed``.

    A list too large to send to every task is joined instead. Null keys are
    not listed."""
    try:
        levels = build_cascade(listed, frame, key, max_bits=max_bits)
    except ValueError:
        marks = listed.select(key).distinct().withColumn(name, F.lit(True))
        return frame.join(marks, key, "left").withColumn(name, F.coalesce(name, F.lit(False))).select(*frame.columns, name)
    held = frame.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def found(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(in_cascade(held.value, first.to_numpy().view("u8"), second.to_numpy().view("u8")))

    return frame.withColumn(name, F.col(key).isNotNull() & found(F.xxhash64(key), F.xxhash64(key, F.lit("step"))))


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame | None = None) -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides. Where none fits, hosts in ``listed`` (a
    column ``host``; by default :func:`spam_hosts` of the pages) are blocked.
    Null and malformed addresses have an empty host, fit no rule and are
    allowed. Repeated rows stay."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    marked = mark_listed(urls, "host", spam_hosts(urls) if listed is None else listed)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocking = [r.text for r in rules if r.action == "block"]
    verdict = F.when(F.when(F.col("rule").isNull(), F.col("listed")).otherwise(F.col("rule").isin(blocking)), "block").otherwise("allow")
    return marked.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
