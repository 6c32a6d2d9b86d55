"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike when they share many subsequences of three letters, with
gaps weighing less; so inserted, dropped or spaced-out letters change little. A
text is compared with a few landmark words, each with the word of the text that
is most like it. The Nystroem map turns these values into features on which a
linear machine equals one that uses the kernel itself.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.word_hash import Words, WordTable, blocks, byte_values, find_words, text_bytes

# Words are split at ASCII white space; other signs inside them are passed over.
WORD_BYTES = byte_values(b" \t\n\v\f\r")

DECAY, SPAN, FLOOR = 0.6, 5, 0.45
_SHAPES = [(0, *inner, last) for last in range(2, SPAN) for inner in combinations(range(1, last), 1)]


def _spelled(word: str) -> str:
    """The letters of a word, without other signs."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _codes(text: str) -> np.ndarray:
    """1 to 26 for a-z, 31 for the start of a word, four codes for other letters,
    and 0 for a line break."""
    points = np.array(list(map(ord, text)), np.int64)
    plain = (points >= ord("a")) & (points <= ord("z"))
    return np.select([plain, points == ord("^"), points == ord("\n")], [points - 96, 31, 0], 27 + points % 4)


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every subsequence of three letters within five wherever it occurs, as a
    number, with the place of its word and its weight."""
    letters = ["^" + _spelled(w.lower()) for w in words]
    codes = _codes("".join(w + "\n" * SPAN for w in letters))
    sizes = np.array([len(w) + SPAN for w in letters], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    keys, owners, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for _, middle, last in _SHAPES:
        if len(codes) <= last:
            break
        n = len(codes) - last
        a, b, c = codes[:n], codes[middle : middle + n], codes[last:]
        good = (a > 0) & (b > 0) & (c > 0) & (owner[:n] == owner[last:])
        keys.append((a[good] << 10) | (b[good] << 5) | c[good])
        owners.append(owner[:n][good])
        weights.append(np.full(good.sum(), DECAY ** (last + 1)))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(weights)


def _merged(keys: np.ndarray, owner: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each subsequence of a word once, by word. Weights of one word have length 1."""
    both, place = np.unique((owner << 15) | keys, return_inverse=True)
    weights = np.bincount(place, weights, len(both)).astype(float)
    owner = both >> 15
    length = np.sqrt(np.bincount(owner, weights**2).astype(float))
    return both & 0x7FFF, owner, weights / length[owner]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every subsequence of three letters within five, as a number, with the
    place of its word and its weight. Weights of one word have length 1."""
    return _merged(*_triples(words))


class Landmarks(NamedTuple):
    """Weight of each subsequence in each landmark, and its highest in any."""

    weights: np.ndarray
    highest: np.ndarray


def landmark_table(landmarks: list[str]) -> Landmarks:
    table = np.zeros((1 << 15, len(landmarks)), "f4")
    keys, owner, weights = subsequences(landmarks)
    table[keys, owner] = weights
    return Landmarks(table, table.max(1, initial=0))


def word_likeness(words: list[str], table: Landmarks) -> np.ndarray:
    """Kernel of each word with each landmark, from 0 to 1; 0 below a floor.

    Most words are like no landmark. They are left out early: no kernel is above
    the sum of a word's weights times the highest of any landmark, and merging
    repeated subsequences only makes the word's length greater."""
    keys, owner, weights = _triples(words)
    most = np.bincount(owner, weights * table.highest[keys], len(words))
    length = np.sqrt(np.bincount(owner, weights**2, len(words)))
    near = (most >= (FLOOR - 0.001) * length)[owner]  # a little lower, for rounding
    keys, owner, weights = _merged(keys[near], owner[near], weights[near])
    found = np.zeros((len(words), table.weights.shape[1]), "f4")
    if len(keys):
        begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        found[owner[begin]] = np.add.reduceat(table.weights[keys] * weights[:, None].astype("f4"), begin, axis=0)
    return np.where(found >= FLOOR, found, 0)


@dataclass
class Model:
    """Landmarks, the Nystroem map with the machine's weights in one, and the
    curve from distance to probability."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float
    slope: float
    shift: float


class Likeness:
    """Features of texts: for each landmark the likeness of the best word."""

    def __init__(self, landmarks: list[str]):
        self.table = landmark_table(landmarks)
        self._forget()

    def _forget(self) -> None:
        self.kept = np.zeros((1, self.table.weights.shape[1]), "f4")
        self.words = WordTable(self._describe)

    def _describe(self, words: list[str]) -> np.ndarray:
        """Place among the kept likenesses; 0 for words like no landmark."""
        places = np.zeros(len(words), np.int32)
        for a in range(0, len(words), 1024):
            found = word_likeness(words[a : a + 1024], self.table)
            like = np.flatnonzero(found.any(1))
            places[a + like] = len(self.kept) + np.arange(len(like))
            self.kept = np.concatenate([self.kept, found[like]])
        return places

    def __call__(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros((0, self.kept.shape[1]), "f4")]
        for _, data, at in blocks(*text_bytes(texts)):
            words = find_words(data, at, WORD_BYTES)
            places = self.words(data, words)
            best = np.zeros((len(at) - 1, self.kept.shape[1]), "f4")
            for where, like in ((np.flatnonzero(places), self.kept[places[places > 0]]), self._spaced(data, words)):
                text = np.searchsorted(words.first, where, "right") - 1
                begin = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else text
                if len(begin):
                    best[text[begin]] = np.maximum(best[text[begin]], np.maximum.reduceat(like, begin, axis=0))
            parts.append(best)
            if len(self.kept) > 100_000:
                self._forget()
        return np.concatenate(parts)

    def _spaced(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Runs of at least four single letters in one text, each read as one word."""
        single = np.concatenate([[False], words.ends - words.starts == 1, [False]])
        cut = np.zeros(len(single) - 1, bool)
        cut[words.first] = True
        begin = np.flatnonzero(single[1:] & (cut | ~single[:-1]))
        end = np.flatnonzero(single[:-1] & (cut | ~single[1:]))
        runs = [(a, b) for a, b in zip(begin, end) if b - a >= 4]
        spelled = [data[words.starts[a:b]].tobytes().decode("ascii", "ignore") for a, b in runs]
        return np.array([a for a, _ in runs], np.int64), word_likeness(spelled, self.table)


def choose_landmarks(texts: list[str], toxic: np.ndarray, number: int) -> list[str]:
    """Words that mark toxic texts most clearly, none much like another."""
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic):
        words = {_spelled(w) for w in text.lower().split()} - {""}
        seen.update(words)
        if label:
            bad.update(words)
    share = toxic.mean()
    gain = {w: (n - seen[w] * share) / np.sqrt(seen[w] * share * (1 - share) + 1) for w, n in bad.items() if len(w) > 2 and n > 0.7 * (seen[w] + 1)}
    ranked = sorted(gain, key=lambda w: (-gain[w], w))[: 20 * number]
    if not ranked:
        return []
    keys, owner, weights = subsequences(ranked)
    chosen, table = [], np.zeros((1 << 15, number), "f4")
    for k, word in enumerate(ranked):
        a, b = np.searchsorted(owner, (k, k + 1))
        if len(chosen) < number and not (weights[a:b] @ table[keys[a:b]] > 0.8).any():
            table[keys[a:b], len(chosen)] = weights[a:b]
            chosen.append(word)
    return chosen


def parts_with(text: str, marks: set[str] | None, size: int = 12, most: int = 4) -> list[str]:
    """Up to ``most`` parts of ``size`` words of a text: those in which one of
    ``marks`` stands, or any parts without ``marks``."""
    words, found = text.lower().split(), []
    for a in range(0, len(words), size):
        part = words[a : a + size]
        if len(found) < most and (marks is None or any(_spelled(w) in marks for w in part)):
            found.append(" ".join(part))
    return found


def fit(texts: list[str], labels: list[int], landmarks: int = 96, cost: float = 10.0) -> Model:
    """Train on labelled texts. With one class only, every text scores that class.

    Toxic texts also lend the parts in which a landmark stands, and clean texts
    a few parts, so that one insult in an otherwise clean text weighs enough."""
    toxic = np.array(labels) > 0
    chosen = choose_landmarks(texts, toxic, landmarks) if toxic.any() and not toxic.all() else []
    if not chosen:
        return Model(["none"], np.zeros(1), 0.0, 0.0, 20.0 if len(toxic) and toxic.all() else -20.0)
    parts = [(p, bad) for t, bad in zip(texts, toxic) for p in parts_with(t, set(chosen) if bad else None)]
    texts, toxic = texts + [p for p, _ in parts], np.append(toxic, [bad for _, bad in parts])
    features = Likeness(chosen)(pa.array(texts, pa.string())).astype(float)
    kernel = word_likeness(chosen, landmark_table(chosen)).astype(float)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    nystroem = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    x, y = np.column_stack([features @ nystroem, np.ones(len(texts))]), np.where(toxic, 1.0, -1.0)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):  # squared hinge loss: solve for the texts inside the margin
        inside = y * (x @ w) < 1
        new = np.linalg.solve(ridge / cost + x[inside].T @ x[inside], x[inside].T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    margin, curve = np.column_stack([x @ w, np.ones(len(y))]), np.array([1.0, 0.0])
    for _ in range(50):  # logistic curve through the margins
        p = 1 / (1 + np.exp(-margin @ curve))
        slope = margin.T @ (toxic - p) - 0.1 * curve
        curve = curve + np.linalg.solve((margin * (p * (1 - p))[:, None]).T @ margin + 0.1 * np.eye(2), slope).clip(-1, 1)
    return Model(chosen, nystroem @ w[:-1], float(w[-1]), float(curve[0]), float(curve[1]))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000, seed: int = 11) -> Model:
    """A model from a bounded sample: about ``per_class`` labelled texts with
    ``toxic`` 1 and 0 each, none above ``max_chars`` characters."""
    labels = labels.select("doc_id", "toxic").dropna()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, per_class / n).otherwise(share)
    sample = F.broadcast(labels.where(place < share))  # about 2 x per_class rows
    texts = documents.select("doc_id", "text").where(F.char_length("text") <= max_chars)
    rows = texts.join(sample, "doc_id").select("text", "toxic").toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])
    return fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def scorer(documents: DataFrame, model: Model):
    """A function of a text column to a score from 0 to 1, higher for toxic
    text. Null and empty text score as text without any landmark."""
    held = documents.sparkSession.sparkContext.broadcast(model)
    kept: dict[str, Likeness] = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = held.value
        if "words" not in kept:
            kept["words"] = Likeness(m.landmarks)
        margin = kept["words"](texts) @ m.weights + m.offset
        return pa.array(1 / (1 + np.exp(-(m.slope * margin + m.shift))), pa.float64())

    return score
