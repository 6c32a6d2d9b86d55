"""Language identification word by word, with a linear-chain random field.

Every word is scored for every language by its affixes, its inner n-grams and
its place in a lexicon of frequent words; learned transitions say how often text
switches language from one word to the next. Forward-backward over the whole
text gives each word's language in context, so mixed text is labelled in runs.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.word_hash import WordTable, blocks, byte_values, find_words, text_bytes

UNKNOWN = "und"

# Words are runs of letters; bytes beyond ASCII belong to words.
WORD_BYTES = byte_values(bytes(b for b in range(128) if not chr(b).isalpha()))

_BUCKETS = 1 << 16
_GAP = ord("\n")


@dataclass
class Model:
    """Weights by feature and language, and log weights of switching."""

    languages: list[str]
    weights: np.ndarray
    switches: np.ndarray
    lexicon: dict[str, int]


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and the word that each belongs to.

    N-grams of two to four characters run over the word between ``<`` and
    ``>``, so those at its borders are its prefixes and suffixes. Words of the
    lexicon have a feature of their own."""
    words = [w.lower() for w in words]
    codes = np.frombuffer("".join(f"<{w}>\n" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.cumsum(codes == _GAP) - (codes == _GAP)
    ids, owners, gram, whole = [], [], codes, codes != _GAP
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint64(1000003) + codes[n - 1 :]
        whole = whole[:-1] & (codes[n - 1 :] != _GAP)
        mixed = gram[whole] * np.uint64(0x9E3779B97F4A7C15)
        ids.append((mixed >> np.uint64(48)).astype(np.int64) % _BUCKETS)
        owners.append(owner[: len(whole)][whole])
    known = np.array([lexicon.get(w, -1) for w in words], np.int64)
    ids.append(_BUCKETS + known[known >= 0])
    owners.append(np.flatnonzero(known >= 0))
    return np.concatenate(ids), np.concatenate(owners)


def _summed(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(keys, column, size).astype(float) for column in values.T], axis=1)


def marginals(scores: np.ndarray, switch: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for every word, given exp(score) by word
    and exp(weight) of each switch, and the expected number of switches.

    ``first`` holds where each text's words begin. All texts move on together,
    one word at a time, the longest first in line."""
    order = np.argsort(-np.diff(first), kind="stable")
    start, length = first[:-1][order], np.diff(first)[order]
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
    ahead = np.empty_like(scores)
    state = np.ones((len(order), scores.shape[1]), scores.dtype)
    for t, n in enumerate(active):
        state = (state[:n] @ switch if t else state[:n]) * scores[start[:n] + t]
        state /= state.sum(1, keepdims=True)
        ahead[start[:n] + t] = state
    back, seen = np.ones((len(order), scores.shape[1]), scores.dtype), np.zeros_like(switch)
    for t in range(len(active) - 1, -1, -1):
        here = start[: active[t]] + t
        both = ahead[here] * back[: active[t]]
        if t:
            ahead_before, later = ahead[here - 1], scores[here] * back[: active[t]]
            norm = np.einsum("ni,ij,nj->n", ahead_before, switch, later, optimize=True)
            seen += switch * ((ahead_before / norm[:, None]).T @ later)
            later = later @ switch.T
            back[: active[t]] = later / later.sum(1, keepdims=True)
        ahead[here] = both / both.sum(1, keepdims=True)
    return ahead, seen


def fit(texts: list[str], labels: list[str], lexicon_size: int = 300, words: int = 150_000, steps: int = 40, seed: int = 5) -> Model:
    """Learn from texts in one language each.

    Stretches of different texts are spliced into sequences, so that the field
    also sees changes of language. At most about ``words`` words are used."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    split = [[w for w in "".join(c if c.isalpha() else " " for c in t.lower()).split()] for t in texts]
    counts = {k: Counter() for k in languages}
    stretches = []
    for tokens, label in zip(split, labels):
        counts[label].update(tokens)
        at = 0
        while at < len(tokens):
            size = int(rng.integers(5, 60))
            stretches.append((tokens[at : at + size], languages.index(label)))
            at += size
    lexicon = {w: k for k, w in enumerate(sorted({w for c in counts.values() for w, _ in c.most_common(lexicon_size)}))}
    tokens, targets = [], []
    for k in rng.permutation(len(stretches)):
        if len(tokens) < words:
            tokens += stretches[k][0]
            targets += [stretches[k][1]] * len(stretches[k][0])
    types, place = np.unique(np.array(tokens, dtype=object), return_inverse=True)
    ids, owners = word_features(list(types), lexicon)
    target = np.eye(len(languages))[targets]
    first = np.append(np.arange(0, len(tokens), 100), len(tokens))
    inner = np.setdiff1d(np.arange(1, len(tokens)), first)
    true_switches = target[inner - 1].T @ target[inner]

    weights = np.zeros((_BUCKETS + len(lexicon), len(languages)))
    switches = np.zeros((len(languages),) * 2)
    sums = [np.full_like(weights, 1e-6), np.full_like(switches, 1e-6)]
    for _ in range(steps):
        scores = _summed(owners, weights[ids], len(types))
        found, seen = marginals(np.exp(scores - scores.max(1, keepdims=True))[place], np.exp(switches), first)
        wrong = _summed(place, target - found, len(types))
        slopes = (_summed(ids, wrong[owners], len(weights)) - 0.01 * weights, true_switches - seen - switches)
        for value, slope, total in zip((weights, switches), slopes, sums):
            total += slope**2
            value += 0.2 * slope / np.sqrt(total)
    return Model(languages, weights.astype("f4"), switches.astype("f4"), lexicon)


def label_texts(texts: pa.Array, model: Model, table: WordTable) -> pa.Array:
    """Language, score and clarity of every text."""
    switch, names = np.exp(model.switches), np.array(model.languages, dtype=object)
    languages, scores, clarity = [], [], []
    for _, data, at in blocks(*text_bytes(texts), 1 << 24):
        parts = [(find_words(d, a, WORD_BYTES), d) for _, d, a in blocks(data, at)]
        rows = np.concatenate([table(d, w) for w, d in parts])
        first = np.append(0, np.cumsum(np.concatenate([np.diff(w.first) for w, _ in parts])))
        real, rows = rows[:, -1], np.ascontiguousarray(rows[:, :-1])
        found = marginals(rows, switch, first)[0] * real[:, None]
        sums = np.diff(np.concatenate([np.zeros((1, len(names))), np.cumsum(found, 0, "f8")])[first], axis=0)
        clear = np.diff(np.append(0, np.cumsum(found.max(1), dtype="f8"))[first])
        letters = np.diff(np.append(0, np.cumsum(real, dtype="f8"))[first])
        best = sums.argmax(1)
        languages.append(np.where(letters > 0, names[best], UNKNOWN))
        scores.append(np.clip(sums[np.arange(len(best)), best] / np.maximum(letters, 1), 0, 1))
        clarity.append(np.clip(clear / np.maximum(letters, 1), 0, 1))
    if not languages:
        return pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("clarity", pa.float64())]))
    columns = [pa.array(np.concatenate(languages), pa.string()), pa.array(np.concatenate(scores), pa.float64()), pa.array(np.concatenate(clarity), pa.float64())]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "clarity"])


def word_scores(model: Model):
    """Describes words by exp(score) per language, and by whether they hold a
    letter at all; words without one say nothing."""

    def describe(words: list[str]) -> np.ndarray:
        ids, owners = word_features(words, model.lexicon)
        scores = _summed(owners, model.weights[ids], len(words))
        real = np.array([any(map(str.isalpha, w)) for w in words], bool)
        scores = np.where(real[:, None], np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30)), 1.0)
        return np.column_stack([scores, real]).astype("f4")

    return describe


def training_sample(documents: DataFrame, per_language: int, max_chars: int, seed: int) -> DataFrame:
    """About ``per_language`` different texts of each ``lang``, none above
    ``max_chars`` characters.

    Texts are drawn by their hash and copies count once, so a text that fills a
    third of the corpus is one row of the sample."""
    usable = documents.where(F.col("lang").isNotNull() & (F.char_length("text") <= max_chars)).select("text", "lang")
    counts = {r["lang"]: r["texts"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return usable
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    return usable.where(place < F.element_at(share, F.col("lang"))).dropDuplicates()


def train(documents: DataFrame, per_language: int = 300, max_chars: int = 20_000, seed: int = 5) -> Model:
    """A model from a :func:`training_sample` of the labelled rows. Without any,
    it knows only the language ``und``."""
    rows = training_sample(documents, per_language, max_chars, seed).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    if not len(rows):
        rows = documents.where(F.col("lang").isNotNull() & (F.char_length("text") <= max_chars)).select("text", "lang").limit(per_language).toArrow()
    if not len(rows):
        return Model([UNKNOWN], np.zeros((_BUCKETS, 1), "f4"), np.zeros((1, 1), "f4"), {})
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist(), seed=seed)


def identifier(documents: DataFrame, model: Model):
    """A function of a text column to a struct of ``lang``, ``score`` and
    ``clarity``.

    ``lang`` is the language with most of the text, summed over its words, and
    ``score`` its mean probability. ``clarity`` is the mean probability of each
    word's own likeliest language, which mixed text does not lower. Null text
    and text without letters give ``und`` and 0."""
    held = documents.sparkSession.sparkContext.broadcast(model)
    tables: dict[str, WordTable] = {}

    @F.arrow_udf("struct<lang:string,score:double,clarity:double>")
    def identify(texts: pa.Array) -> pa.Array:
        if "words" not in tables:
            tables["words"] = WordTable(word_scores(held.value))
        return label_texts(texts, held.value, tables["words"])

    return identify


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
