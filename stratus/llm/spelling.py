"""Spelling variants: rare words one letter away from a far more common word.

Words are compared by how often they have each group of letters. One letter
inserted, deleted or replaced raises at most one of these counts and lowers at
most one, each by one. So the words form a trie, one level a count, and a
depth-first search for a word's neighbours may go one count too high once and
one too low once. What it finds at the leaves is checked letter by letter.

The trie's upper levels are dealt over tasks: a task has the words below one
upper node, and the searches that reach it with what is left to spend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace, joined_batches

#: The letters of each level, those that tell most words apart first; any other letter counts for the last level.
LEVELS = ["eé", "ns", "tr", "ai", "oh", "ld", "uc", "mg", "pb", "wf", "yv", "kx", "jqz", "àâäáã", "èêëíì", "öôóòõ", "üûúùñç", ""]
_LEVEL = np.full(256, len(LEVELS) - 1)
for _i, _letters in enumerate(LEVELS):
    _LEVEL[list(_letters.encode("latin-1"))] = _i

RUNS = "a-zÀ-ÿ"
#: A task hands its counts on when it holds so many words; below one upper node lie at most so many.
HELD_WORDS, NODE_WORDS = 500_000, 8_000
#: Ranges of the trie so short are compared at once; pairs and letters compared at once.
LEAF_WORDS, HELD_PAIRS, COMPARED_BYTES = 8, 1 << 20, 1 << 25

_PAIRS = "word string, near string, near_n long"


def _counted(least: int):
    pattern = re.compile(f"[{RUNS}]{{{least},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A-Z alone.
                counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return run


def word_counts(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z lower-cased, that are long and frequent enough."""
    counted = documents.select("text").mapInArrow(_counted(min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has the letters of each level."""
    lengths = np.array([len(w) for w in words], np.int64)
    level = _LEVEL[np.frombuffer(b"".join(words), np.uint8)]
    cell = np.repeat(np.arange(len(words)), lengths) * len(LEVELS) + level
    return np.bincount(cell, minlength=len(words) * len(LEVELS)).reshape(-1, len(LEVELS)).astype(np.int32)


def _latin(column: pa.Array) -> list[bytes]:
    return [w.encode("latin-1") for w in column.to_pylist()]


def _upper_nodes(depth: int, searches: bool):
    """Each word with its upper node; or with every node that a search for its neighbours reaches, and what that spent."""
    plain = [(None, None)]
    spent = plain + [(i, None) for i in range(depth)] + [(None, i) for i in range(depth)] + list(permutations(range(depth), 2))

    def run(batches):
        for batch in batches:
            counts = letter_counts(_latin(batch.column("word")))[:, :depth]
            for more, fewer in spent if searches else plain:
                node = counts.copy()
                if more is not None:
                    node[:, more] += 1
                if fewer is not None:
                    node[:, fewer] -= 1
                real = np.flatnonzero((node >= 0).all(axis=1))
                keys = [k.tobytes() for k in node[real]]
                flags = [pa.array(np.full(len(real), x is not None)) for x in (more, fewer)]
                part = batch.take(pa.array(real))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *part.columns, *flags], ["node", *part.schema.names, "more", "fewer"])

    return joined_batches(run)


def _by_depth(batches):
    """Each word's node on every level."""
    for batch in batches:
        counts = letter_counts(_latin(batch.column("word")))
        for depth in range(1, len(LEVELS) + 1):
            keys = [k.tobytes() for k in counts[:, :depth]]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), depth, np.int32)), pa.array(keys, pa.binary())], ["depth", "node"])


class Spellings:
    """Words of a task, for comparing many pairs by letter."""

    def __init__(self, words: list[bytes], end: int):
        self.words = words
        self.size = np.array([len(w) for w in words], np.int64)
        # The first and last few letters as numbers.
        self.head, self.tail = (np.frombuffer(b"".join(w.ljust(8) for w in part), np.uint64) for part in ([w[:end] for w in words], [w[len(w) - end :] for w in words]))

    def letters(self, places: np.ndarray, width: int) -> np.ndarray:
        used, back = np.unique(places, return_inverse=True)
        return np.array([self.words[i] for i in used.tolist()], f"S{width}").view(np.uint8).reshape(-1, width)[back]


def one_letter_apart(shorter: Spellings, a: np.ndarray, longer: Spellings, b: np.ndarray) -> np.ndarray:
    """The pairs of word ``a[i]`` and ``b[i]``, as long or with one letter more, that differ in one letter; as places in ``a``.

    Both sides' ends must have at most half the letters of any word: one change leaves one end as it was.
    """
    open_ = np.flatnonzero((shorter.head[a] == longer.head[b]) | (shorter.tail[a] == longer.tail[b]))
    widths = 1 << np.ceil(np.log2(longer.size[b[open_]] + 1)).astype(np.int64)
    found = []
    for width in np.unique(widths).tolist():
        alike, step = open_[widths == width], max(1, COMPARED_BYTES // width)
        for first in range(0, len(alike), step):
            rows = alike[first : first + step]
            one, two = shorter.letters(a[rows], width), longer.letters(b[rows], width)
            differ = one != two
            begin = differ.argmax(axis=1)[:, None]
            shifted = (one[:, :-1] != two[:, 1:]) & (np.arange(width - 1) >= begin)
            same_length = shorter.size[a[rows]] == longer.size[b[rows]]
            found.append(rows[np.where(same_length, differ.sum(axis=1) == 1, ~shifted.any(axis=1))])
    return np.concatenate(found) if found else open_


def _candidates(words: np.ndarray, order: np.ndarray, asked: np.ndarray, more: np.ndarray, fewer: np.ndarray, depth: int):
    """Search ``words``, letter counts in the given ``order``, for all of ``asked`` at once; yields words and searches that may be near."""
    stack = [(depth, 0, len(order), np.arange(len(asked)), more.astype(np.int32), fewer.astype(np.int32))]
    while stack:
        level, low, high, alive, more, fewer = stack.pop()
        if high - low <= LEAF_WORDS or level == words.shape[1]:
            for i in order[low:high]:
                over = words[i, level:] - asked[alive, level:]
                up = more + np.maximum(over, 0).sum(axis=1)
                down = fewer + np.maximum(-over, 0).sum(axis=1)
                hits = alive[(up <= 1) & (down <= up)]
                yield np.full(len(hits), i), hits
            continue
        column = words[order[low:high], level]
        edges = low + np.flatnonzero(np.r_[True, column[1:] != column[:-1], True])
        wanted = asked[alive, level]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            over = column[a - low] - wanted
            up, down = more + np.maximum(over, 0), fewer + np.maximum(-over, 0)
            left = np.flatnonzero((up <= 1) & (down <= 1))
            if len(left):
                stack.append((level + 1, a, b, alive[left], up[left], down[left]))


def _near_words(depth: int):
    """Near words below one upper node, both ways round."""

    def run(below: pa.Table, searches: pa.Table) -> pa.Table:
        names, asked = _latin(below["word"]), _latin(searches["word"])
        found = []
        if names and asked:
            counts = letter_counts(names)
            more, fewer = (searches[c].to_numpy() for c in ("more", "fewer"))
            ids, asked_ids = below["id"].to_numpy(), searches["id"].to_numpy()
            end = min(8, min(map(len, names)) // 2, min(map(len, asked)) // 2)
            names, asked = Spellings(names, end), Spellings(asked, end)
            held, pairs = 0, []

            def settle():
                i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
                # Of two words of one length, one search is enough.
                once = (names.size[i] > asked.size[j]) | (ids[i] > asked_ids[j])
                i, j = i[once], j[once]
                near = one_letter_apart(asked, j, names, i)
                found.append((i[near], j[near]))

            for pair in _candidates(counts, np.lexsort(counts.T[::-1]), letter_counts(asked.words), more, fewer, depth):
                pairs.append(pair)
                held += len(pair[0])
                if held > HELD_PAIRS:
                    settle()
                    held, pairs = 0, []
            if pairs:
                settle()
        i, j = (pa.array(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64)) for k in (0, 1))
        a, b = below.select(["word", "n"]).take(i), searches.select(["word", "n"]).take(j)
        columns = [pa.chunked_array([*x.chunks, *y.chunks], x.type) for x, y in ((a["word"], b["word"]), (b["word"], a["word"]), (b["n"], a["n"]))]
        return pa.table(columns, names=["word", "near", "near_n"])

    return run


def near_words(work: Workspace, words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words(word, n)`` one letter apart, both ways round."""
    words = work.store(words.select("word", "n", F.xxhash64("word").alias("id")))
    kinds = "node binary, word string, n long, id long, more boolean, fewer boolean"
    # As many levels are dealt over tasks as it takes for every task's part to be small.
    nodes = words.mapInArrow(_by_depth, "depth int, node binary").groupBy("depth", "node").count()
    largest = {r.depth: r.most for r in nodes.groupBy("depth").agg(F.max("count").alias("most")).collect()}
    depth = next((d for d in sorted(largest) if largest[d] <= NODE_WORDS), len(LEVELS))
    below = words.mapInArrow(_upper_nodes(depth, searches=False), kinds)
    searches = words.mapInArrow(_upper_nodes(depth, searches=True), kinds)
    # Words with equal counts on all levels can still be too many for one task: they go in parts, and searches to each part.
    parts = below.groupBy("node").agg(F.ceil(F.count("*") / NODE_WORDS).cast("int").alias("parts"))
    below = work.store(below.join(parts, "node").select("node", "word", "n", "id", F.pmod("id", F.col("parts")).cast("int").alias("part")))
    searches = searches.join(parts, "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return below.groupBy("node", "part").cogroup(searches.groupBy("node", "part")).applyInArrow(_near_words(depth), _PAIRS)


def _roots(work: Workspace, forms: DataFrame, steps: int) -> DataFrame:
    """Where following the forms ends; every step doubles the way covered."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = work.store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(spark: SparkSession, documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words of all texts, with the common word that each is probably a misspelling of.

    Words are runs of the letters a-z and U+00C0 to U+00FF, A-Z lower-cased,
    with ``min_length`` letters and ``min_count`` occurrences or more. Two are
    near if one letter inserted, deleted or replaced turns one into the other.
    A word's ``form`` is its most frequent near word (of several, the first in
    code-point order), if that is at least ``ratio`` times (2 or more) as
    frequent. Returns ``word, form, root, n, n_near, form_n``: ``root`` is where
    following the forms ends, the word itself if it has none; ``n_near`` counts
    near words. Null and empty texts have no words; repeated rows count again.
    """
    work = Workspace(spark, "spelling")
    words = work.store(word_counts(documents, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(work, words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    found = work.store(found)
    # Each form is ``ratio`` times as frequent as the one before, which bounds how many can follow each other.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(work, found.where("form is not null"), math.ceil(math.log2(math.log(most, ratio) + 1)))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
