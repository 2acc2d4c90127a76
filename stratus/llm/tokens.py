"""Token ids of whole texts, word by word.

A byte-level tokenizer first cuts a text into pieces and never merges across
them, so each distinct piece needs encoding once. Pieces are found for a slice
of documents at once, by character class, and named by hash; an encoder sees
only pieces that its task has not met.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd

from stratus.llm.textbatch import sums_by_power

#: The split pattern whose pieces ``piece_starts`` finds; tests compare the two.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, SPACE, OTHER, EDGE = range(5)
#: Unicode's White_Space characters.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: A task forgets its pieces when it has met so many; that bounds its memory, not its results.
KNOWN_PIECES = 400_000
SLICE_CHARACTERS = 1 << 19


@cache
def _classes() -> np.ndarray:
    """The class of every code point; one more entry stands for a document's edge."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)] + [EDGE], np.uint8)
    table[SPACES] = SPACE
    return table


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` where a piece begins; documents stand between code 0x110000."""
    kind = _classes()[codes]
    run = np.r_[True, kind[1:] != kind[:-1]] | (kind == EDGE)
    begins = run.copy()
    # The last white space before a word is cut off the others, and a plain space joins the word.
    word = np.flatnonzero(run & (kind < EDGE) & (kind != SPACE))
    word = word[word > 0]
    word = word[kind[word - 1] == SPACE]
    begins[word - 1] = True
    begins[word] = codes[word - 1] != 0x20
    # An apostrophe that begins a piece takes a contraction's ending with it.
    mark = np.flatnonzero((codes[:-2] == 0x27) & begins[:-2])
    if len(mark):
        one, two = codes[mark + 1], codes[mark + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        for size, marks in ((1, mark[short]), (2, mark[long])):
            begins[marks + 1] = False
            begins[marks + size + 1] = True
    return np.flatnonzero(begins)


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i]:starts[i] + lengths[i]]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class Encoder:
    """Ids of whole texts, from a function that gives distinct pieces their ids as 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known = encode, {}

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; slices of texts are handled together."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= SLICE_CHARACTERS:
                yield from self._slice(held)
                held, size = [], 0
        if held:
            yield from self._slice(held)

    def _slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        edge = np.array([0x110000], np.uint32)
        parts = [p for t in texts for p in (np.frombuffer(t.encode("utf-32-le"), np.uint32), edge)]
        codes = np.concatenate([*parts, edge, edge])
        starts = piece_starts(codes)
        names = sums_by_power(codes.astype(np.uint64) + np.uint64(0x5851F42D), starts)
        edges = codes[starts] == 0x110000
        number, distinct = pd.factorize(names)
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        names_list = distinct.tolist()
        new = [i for i, name in enumerate(names_list) if name not in self.known]
        if new:
            example = np.zeros(len(distinct), np.int64)
            example[number] = np.arange(len(starts))
            ends = np.r_[starts[1:], len(codes)]
            joined = codes.copy()
            joined[joined == 0x110000] = 0
            whole = joined.tobytes().decode("utf-32-le")
            place = example[new]
            pieces = ["" if e else whole[a:b] for a, b, e in zip(starts[place].tolist(), ends[place].tolist(), edges[place].tolist(), strict=True)]
            for i, ids in zip(new, self.encode(pieces), strict=True):
                self.known[names_list[i]] = ids
        found = [self.known[name] for name in names_list]
        lengths = np.array([len(f) for f in found], np.int64) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        ids = gathered(flat, (np.cumsum(lengths) - lengths)[number], lengths[number])
        stops = np.cumsum(lengths[number])[edges][: len(texts)]
        yield from np.split(ids[: stops[-1]], stops[:-1])
