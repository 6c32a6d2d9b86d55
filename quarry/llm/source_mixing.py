"""Mixing the sources of a corpus to target weights.

Each source gets a share of the wanted words in proportion to its weight, but
never more than a number of passes over its own text; what a full source cannot
take is dealt to the others by weight until nothing is above its limit. A
source's target is then met by whole passes and one partial pass over its
documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written

BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` (one row per source) with a column ``weight`` that repeats
    ``weights`` over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def fill_to_limits(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """Targets for sources of ``source, source_size, weight``.

    Finds the level at which min(limit, level x weight) adds up to ``words``:
    each step fixes the sources that the present level fills, and shares the
    rest by weight. Only sums reach the driver. When all limits together are
    below ``words``, every source stands at its limit."""
    limit = max_epochs * F.col("source_size")
    level, filled = 0.0, -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum(full.cast("int")).alias("filled"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        if not row["open"] or row["filled"] == filled:
            break
        filled, level = row["filled"], (words - row["fixed"]) / row["open"]
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")) if row["open"] else limit)


def mix(documents: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` (both of the source) and
    ``taken``: how many of its words, repeats counted, the mix takes.

    Needs the columns ``doc_id``, ``source`` and ``size`` (words). ``share`` is
    the size of the mix as a part of all words. A document is taken whole as
    often as its source is passed whole; the partial pass takes documents in
    the order of a seeded hash and cuts the last, so that a source meets its
    target but for rounding. Null is a source of its own, and an empty table
    gives no rows. Repeated rows count separately. Older columns of the three
    names are replaced."""
    added = ("source_size", "target", "taken")
    spin = F.xxhash64("doc_id", F.lit(seed))
    rows = documents.drop(*added).select(F.struct("*").alias("row"), "doc_id", "source", "size", spin.alias("spin"), F.pmod(spin, F.lit(BINS)).cast("int").alias("bin"))
    bins = written(rows.groupBy("source", "bin").agg(F.sum("size").alias("words")), "mix-bins")
    totals = written(repeating_weights(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights), "mix-sources")
    words = share * (totals.agg(F.sum("source_size")).first()[0] or 0)

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = fill_to_limits(totals, words, max_epochs).withColumn("whole", whole)
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    # The bin in which the partial pass ends: the words of the bins before it still fit.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words")
    ends = bins.withColumn("before", before).join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
    last = ends.where(F.col("before") <= F.col("rest")).groupBy("s").agg(F.max(F.struct("bin", "before")).alias("end"))
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = written(plan.select(F.col("source").alias("s"), "source_size", "target", "whole", "rest", "end"), "mix-plan")

    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("s")))
    order = Window.partitionBy("source").orderBy("spin", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("end.before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    outer = placed.where(F.col("bin") != F.col("end.bin")).withColumn("part", F.when(F.col("bin") < F.col("end.bin"), F.col("size")).otherwise(0))
    inner = placed.where(F.col("bin") == F.col("end.bin")).withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    taken = (F.col("whole") * F.col("size") + F.col("part")).cast("long")
    return outer.unionByName(inner).select("row.*", "source_size", "target", taken.alias("taken"))
