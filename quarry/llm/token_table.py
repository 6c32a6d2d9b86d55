"""Token ids of whole texts, found piece by piece.

Tokenizers cut texts at white space before they merge anything, so a text's ids
are those of its pieces, one after another. Every task keeps a table of the
pieces that it met and asks the tokenizer for new ones only; a corpus repeats
most of its words, which saves most of the work.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from itertools import chain

import numpy as np

from quarry.llm.word_hash import Words, find_words, span_hashes

# A random value for each byte; white space ends words.
ALL_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
WORD_BYTES = ALL_BYTES.copy()
WORD_BYTES[list(b" \t\n\x0b\x0c\r")] = 0
LINE_BYTES = ALL_BYTES.copy()
LINE_BYTES[list(b" \n")] = 0


# Pieces that a table holds before it starts anew, and bytes of text looked up at once.
PIECES, BLOCK = 1 << 20, 1 << 20


@functools.cache
def load_tokenizer(path: str, plain: bool = False):
    """The tokenizer stored at ``path``, loaded once by each process.

    With ``plain``, names of special tokens inside texts are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def spaced_pieces(data: np.ndarray, at: np.ndarray, whole: bool = False) -> Words:
    """Texts cut before the spaces and line breaks that follow a word, or not at
    all if they are to stay ``whole``.

    Together the pieces are the whole text. There is no cut after characters
    that are, or may be, white space of another kind, since tokenizers read
    white space of all kinds as one."""
    ends = find_words(data, at, LINE_BYTES).ends
    last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    blank = (last <= 32) | ((second == 0xC2) & (last < 0xA1))
    blank |= (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    cuts = np.unique(at if whole else np.concatenate([at, ends[~blank]]))
    starts, ends = cuts[:-1], cuts[1:]
    return Words(span_hashes(data, starts, ends, ALL_BYTES), starts, ends, np.searchsorted(starts, at))


class TokenTable:
    """The ids of pieces of text, kept so that each is asked for once.

    ``describe`` gives, for each of ``sides`` tokenizers, the ids of every piece.
    Beyond ``PIECES`` pieces the table starts anew."""

    def __init__(self, describe: Callable[[list[str]], list[list[list[int]]]], sides: int = 1):
        self.describe, self.sides = describe, sides
        self.ids, self.ends = [np.empty(0, "<u4")] * sides, [np.zeros(1, np.int64)] * sides
        self.keys, self.held = np.empty(0, np.uint64), np.empty(0, np.int64)

    def _add(self, pieces: list[str]) -> np.ndarray:
        known = len(self.ends[0]) - 1
        for side, rows in enumerate(self.describe(pieces)):
            ends = self.ends[side][-1] + np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
            self.ends[side] = np.append(self.ends[side], ends)
            self.ids[side] = np.append(self.ids[side], np.fromiter(chain.from_iterable(rows), "<u4"))
        return np.arange(known, known + len(pieces))

    def places(self, data: np.ndarray, pieces: Words) -> np.ndarray:
        """Where the table holds each piece of a block."""
        if len(self.keys) > PIECES:
            self.__init__(self.describe, self.sides)
        keys, first, places = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new[at == len(self.keys)] = True
        if new.any():
            held = self._add([data[pieces.starts[k] : pieces.ends[k]].tobytes().decode() for k in first[new]])
            self.keys, self.held = np.insert(self.keys, at[new], keys[new]), np.insert(self.held, at[new], held)
            at = np.searchsorted(self.keys, keys)
        return self.held[at[places]]

    def joined(self, places: np.ndarray, first: np.ndarray, side: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of successive pieces, and where those of each text begin and
        the last one's end, if texts begin at the pieces ``first``."""
        starts, sizes = self.ends[side][places], np.diff(self.ends[side])[places]
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[side][np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends[first]


@functools.cache
def word_table(path: str) -> TokenTable:
    """The ids of words, for tokenizers that drop white space. One table serves
    all tasks of a process."""
    tokenizer = load_tokenizer(path)
    return TokenTable(lambda words: [[e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]])
