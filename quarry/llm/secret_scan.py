"""Scanning text for credentials, with built-in expressions only.

Three patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal strings. Beyond these, every long run of key-like characters
is judged by the Shannon entropy of a window that slides over it: random keys
keep many different characters in every window, words and numbers do not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in their order of report; the last is found by entropy.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = (
    r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
    r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

# Window entropy in bits that about 99.5 % of random strings reach, by character
# class; a string belongs to the first that fits. Strings of other form, such as
# paths, need more, as words between separators vary almost as much as keys.
LIMITS = (
    (r"^[0-9a-fA-F]+$", 2.8),
    (r"^([a-z2-7]+|[A-Z2-7]+)=*$", 3.25),
    (r"^([a-z0-9]+|[A-Z0-9]+)=*$", 3.3),
    (r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]*([+/_-][A-Za-z0-9]*){0,3}=*$", 3.55),
    (r"^[A-Za-z0-9+/_=-]+$", 3.9),
)

# Long strings that are no secrets: identifiers in UUID form, runs without both
# digits and letters, and paths of plain words.
ALLOWED = (
    r"^[/_=-]*[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}[/_=-]*$",
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^/?(?:[A-Za-z]++[/_-])++[A-Za-z]*+[0-9]{0,4}$",
)

# What stands between separators and names itself a placeholder, and the key that
# cloud manuals print as an example, which holds separators itself.
PLACEHOLDER = r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|(?i)(?<![A-Za-z0-9+])[A-Za-z0-9+]*(?:example|sample|placeholder|changeme|xxxx)[A-Za-z0-9+]*"
SEPARATOR = r"[/_=-]"

# Matches whose spans are gathered at a time.
BLOCK = 256

_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of the matches of ``pattern`` as code points, end exclusive.

    The pieces between the matches and the matches themselves add up to the
    text, so their lengths give the positions. ``keep`` says which matches
    count, given the match."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))).cast(_SPAN)
        counts = part["hit"].isNotNull() if keep is None else part["hit"].isNotNull() & keep(part["hit"])
        return F.struct(end.alias("at"), F.when(counts, F.concat(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    def block(acc: Column, number: Column) -> Column:
        # A one-element array binds the spans of the block to a name.
        inner = F.aggregate(F.slice(parts, number * BLOCK + 1, BLOCK), F.struct(acc["at"].alias("at"), start["found"].alias("found")), step)
        return F.element_at(F.transform(F.array(inner), lambda b: F.struct(b["at"].alias("at"), F.concat(acc["found"], F.array(b["found"])).alias("found"))), 1)

    # Arrays are copied when they grow, so spans are gathered in blocks.
    blocks = F.sequence(F.lit(0), F.floor(F.size(parts) / BLOCK).cast("int"))
    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found")), block, lambda acc: F.flatten(acc["found"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def peak_entropy(text: Column, window: int = 20) -> Column:
    """Largest Shannon entropy in bits of any ``window`` successive characters;
    0 for shorter text.

    Moving the window by one character changes two counts, so the sum of
    c x log2(c) is updated, not computed anew."""
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))

    def term(count: Column) -> Column:
        return F.element_at(terms, count + 1)

    def count(inside: Column, char: Column) -> Column:
        return F.char_length(inside) - F.char_length(F.replace(inside, char, F.lit("")))

    def leave(acc: Column) -> Column:
        first = F.substring(acc["inside"], 1, 1)
        seen = count(acc["inside"], first)
        full = F.char_length(acc["inside"]) == window
        return F.struct(
            F.when(full, F.substring(acc["inside"], 2, window)).otherwise(acc["inside"]).alias("inside"),
            F.when(full, acc["sum"] - term(seen) + term(seen - 1)).otherwise(acc["sum"]).alias("sum"),
            acc["best"].alias("best"),
        )

    def enter(acc: Column, char: Column) -> Column:
        seen = count(acc["inside"], char)
        total = acc["sum"] + term(seen + 1) - term(seen)
        here = F.when(F.char_length(acc["inside"]) == window - 1, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(F.concat(acc["inside"], char).alias("inside"), total.alias("sum"), F.greatest(acc["best"], here).alias("best"))

    def step(acc: Column, char: Column) -> Column:
        # A one-element array binds the state after leaving to a name.
        return F.element_at(F.transform(F.array(leave(acc)), lambda left: enter(left, char)), 1)

    zero = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(text, ""), zero, step, lambda acc: acc["best"])


def looks_random(text: Column) -> Column:
    """Whether any of a candidate looks random once its placeholders are gone.

    What stands between placeholders is judged as it is, since keys may hold
    separators, and also part by part, since keys may be joined to words."""
    rest = F.split(text, PLACEHOLDER, -1)
    parts = F.flatten(F.transform(rest, lambda r: F.split(r, SEPARATOR, -1)))
    pieces = F.filter(F.array_distinct(F.concat(rest, parts)), lambda p: F.char_length(p) >= 20)
    return F.exists(pieces, _is_random)


def _is_random(text: Column) -> Column:
    """Whether a string is not allowed and reaches its class's entropy."""
    limit = F.lit(99.0)
    for pattern, bits in reversed(LIMITS):
        limit = F.when(text.rlike(pattern), bits).otherwise(limit)
    known = F.lit(False)
    for pattern in ALLOWED:
        known = known | text.rlike(pattern)
    return F.when(known, False).otherwise(peak_entropy(text) >= limit)


def find_secrets(documents: DataFrame, name: str = "secrets") -> DataFrame:
    """``documents`` with a column ``name``: spans of ``start, kind, end`` in
    code points, ordered by start and then kind, where ``kind`` is a place in
    :data:`KINDS`.

    An assigned value counts from 8 characters, an access key from 16 and a
    hexadecimal string from 32. Strings found by entropy are reported only
    where no other kind overlaps them. Null and empty text have none. All rows
    and columns stay; an older column ``name`` is replaced."""
    text = F.coalesce("text", F.lit(""))
    base_name, more_name = f"{name} by pattern", f"{name} by entropy"

    def long_enough(hit: Column) -> Column:
        return F.char_length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 8

    base = documents.drop(name).select(
        "*",
        F.concat(_spans(text, ASSIGNMENT, "assign", long_enough), _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_KEY, "hex")).alias(base_name),
        _spans(text, CANDIDATE, "entropy", looks_random).alias(more_name),
    )
    apart = F.filter(more_name, lambda m: ~F.exists(base_name, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return base.withColumn(name, F.array_sort(F.concat(base_name, apart))).drop(base_name, more_name)


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark`` and
    ``n_chars`` counted again where it changed. Clean rows stay as they are."""
    name, text = "secrets to redact", "redacted text"
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring("text", acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(name, zero, step, lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.char_length("text"))))
    changed = F.size(name) > 0
    found = find_secrets(documents, name).withColumn(text, F.when(changed, clean).otherwise(F.col("text")))
    chars = F.when(changed, F.char_length(text).cast("long")).otherwise(F.col("n_chars"))
    return found.select([{"text": F.col(text).alias("text"), "n_chars": chars.alias("n_chars")}.get(c, F.col(c)) for c in documents.columns])
