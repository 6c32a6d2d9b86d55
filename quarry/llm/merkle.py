"""Merkle manifests: digests that prove what a dataset holds.

Every record is a leaf. The leaves of one group (say, a source) form a tree whose
every node is the digest of up to ``arity`` successive nodes below it, and the
groups' subroots form one more tree, so a single root stands for all records. A
record, its path of sibling digests and the root are enough to show that the
record is unchanged, without the rest of the data.

Each level finds siblings by joining its nodes with themselves on the computed
place of the sibling; then the first node of every run emits the parent. No task
holds a whole group, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import small_side, written

PATH = "array<struct<before:binary,after:binary>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record's fields as bytes.

    A field counts as its length in UTF-8 bytes, a colon and its text, and null
    as a hyphen, so no two different records are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def hex_text(digests: Column) -> Column:
    """One or more digests in lower-case hexadecimal, as nodes hash them."""
    return F.lower(F.hex(digests))


def _joint_digest(digests: Column) -> Column:
    return F.unhex(F.sha2(hex_text(digests), 256))


def _placed(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with the ``place`` of each in its group, the group's ``size``
    and a number ``tree`` that ascends with the group.

    Rows are sorted over all tasks. Only counts by group and task are added up
    in windows, so a group may be larger than any task."""
    ranked = written(rows.orderBy(*group, *order).withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ranked = ranked.withColumn("task", F.shiftright("at", 33))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranked.groupBy(*group, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    counts = counts.select(
        *(F.col(g).alias(f"{g} counted") for g in group),
        F.col("task").alias("task counted"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
        F.min("first").over(whole).alias("tree"),
    )
    same = F.col("task") == F.col("task counted")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g} counted"))
    return ranked.join(small_side(written(counts, "manifest-counts")), same).select(*rows.columns, "tree", "size", (F.col("at") + F.col("shift")).alias("place"))


def sibling(place: Column, shift: int, arity: int) -> Column:
    """The place of the sibling ``shift`` slots further, around the run's end."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1).cast("long"))
    slot = place % arity
    return place - slot + (slot + shift) % arity


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of their siblings ``before`` and ``after`` them."""
    found = nodes
    for shift in range(1, arity):
        others = nodes.select("tree", F.col("place").alias("wanted"), F.col("digest").alias(f"sibling {shift}"))
        found = found.withColumn("wanted", sibling(F.col("place"), shift, arity)).join(others, ["tree", "wanted"], "left").drop("wanted")
    slot = F.col("place") % arity
    none = F.lit(b"")
    digests = [F.coalesce(f"sibling {shift}", none) for shift in range(1, arity)]
    before = F.concat(*(F.when(slot + shift >= arity, d).otherwise(none) for shift, d in enumerate(digests, 1)))
    after = F.concat(*(F.when(slot + shift < arity, d).otherwise(none) for shift, d in enumerate(digests, 1)))
    return found.select(*nodes.columns, before.alias("before"), after.alias("after"))


def _climb(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """The nodes of every level with their siblings, leaves first. A tree's last
    node has a ``size`` of 1 and goes no further."""
    most, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        levels.append(written(_with_siblings(nodes, arity), "manifest-level"))
        if most <= 1:
            return levels
        most = -(-most // arity)
        first = levels[-1].where((F.col("size") > 1) & (F.col("place") % arity == 0))
        nodes = first.select(
            "tree",
            F.ceil(F.col("size") / arity).alias("size"),
            F.floor(F.col("place") / arity).alias("place"),
            _joint_digest(F.concat("digest", "after")).alias("digest"),
        )


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest, level`` of every tree's last node."""
    tops = [nodes.where("size = 1").select("tree", "digest", F.lit(k).alias("level")) for k, nodes in enumerate(levels)]
    whole = tops[0]
    for more in tops[1:]:
        whole = whole.unionByName(more)
    return whole


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with their ``path`` to the top and their tree's ``subroot``.

    ``tops`` has ``tree, level, path, subroot`` for every tree. A node's path is
    its own siblings and then its parent's path."""
    above = None
    for k, nodes in reversed(list(enumerate(levels))):
        ended = tops.where(F.col("level") == k).select("tree", F.lit(-1).cast("long").alias("parent"), "path", "subroot")
        above = ended if above is None else above.unionByName(ended)
        own = F.array(F.struct("before", "after")).cast(PATH)
        parent = F.when(F.col("size") == 1, -1).otherwise(F.floor(F.col("place") / arity))
        found = nodes.withColumn("parent", parent).join(above, ["tree", "parent"])
        found = found.withColumn("path", F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(own, "path")))
        above = found.select("tree", F.col("place").alias("parent"), "path", "subroot")
    return found


def manifest(records: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = 3) -> DataFrame:
    """``records`` with the ``subroot`` of their group, the ``root`` of all and
    the ``path`` that leads from the record to the root.

    ``leaf`` holds each record's digest (see :func:`record_digest`). Leaves stand
    by ``order``, those of one key by digest; groups stand by name, null first.
    Every ``arity`` successive nodes become their joint digest, a shorter last run
    too, until one is left; a lone leaf is its own subroot. ``path`` lists, level
    by level, the digests ``before`` and ``after`` the node on its way up.

    All columns come back, older ones named ``subroot``, ``root`` or ``path``
    replaced; they are shuffled, so leave out long texts. Repeated rows are leaves
    of their own. An empty table gives no rows."""
    rows = written(records.select(F.struct("*").alias("record"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest")), "manifest-leaves")
    levels = _climb(_placed(rows, ["group"], ["order", "digest"]).drop("group", "order"), arity)
    subroots = _tops(levels).withColumnRenamed("tree", "member").withColumnRenamed("level", "ended")
    crown = _climb(_placed(subroots, [], ["member"]), arity)
    top = written(_tops(crown), "manifest-root")
    root = top.first()
    ends = top.select("tree", "level", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"))
    tops = _descend(crown, ends, arity).select(F.col("member").alias("tree"), F.col("ended").alias("level"), "path", F.col("digest").alias("subroot"))
    found = _descend(levels, written(tops, "manifest-subroots"), arity)
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("subroot", "root", "path")]
    return found.select(*kept, "subroot", F.lit(bytes(root["digest"]) if root else None).cast("binary").alias("root"), "path")


def path_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, in lower-case hexadecimal."""
    return F.sha2(F.array_join(F.transform(path, lambda s: hex_text(F.concat(s["before"], s["after"]))), ""), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a record's digest and its path lead to. It is the
    manifest's root only if the record is unchanged."""
    return F.aggregate(path, digest, lambda d, s: _joint_digest(F.concat(s["before"], d, s["after"])))
