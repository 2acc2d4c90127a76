"""Passages that several documents share: the document with the smallest id keeps them.

A passage counts from ``words`` consecutive words on, wherever it stands in a
text. Looking every window of that length up would shuffle one row a word.
Instead only shorter windows at chosen places are compared first: places whose
number modulo a period lies in a difference cover. Two places of a cover can
have any distance modulo the period, so wherever an equal passage begins in two
texts, some place less than a period further on is chosen in both. The short
window there, the anchor, is part of the passage. Only around anchors that
several texts have are the full windows then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace, bit_filter, joined_batches, may_hold
from stratus.llm.textbatch import Words, slices, utf8, windows

#: Difference covers by their period: all distances below the period occur between two places.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}


def cover_for(words: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves an anchor at least as long, and which places it takes."""
    period = max(p for p in COVERS if 2 * p <= words + 1)
    taken = np.zeros(period, bool)
    taken[COVERS[period]] = True
    return period, taken


class _Slice:
    """Word hashes of some whole texts, with each word's text and its place there."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = Words(data, offsets)
        self.hashes, self.first = words.hashes(), words.first
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.place = np.arange(len(self.hashes)) - self.first[self.text]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words begin that lie in one text, and the hashes from every place."""
        found = windows(self.hashes, size)
        return np.flatnonzero(self.text[: len(found)] == self.text[size - 1 :]), found

    def anchors(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        period, taken = cover_for(words)
        begins, found = self.windows(words - period + 1)
        return begins[taken[self.place[begins] % period]], found


def _sliced(batch: pa.RecordBatch) -> Iterator[tuple[int, int, _Slice]]:
    data, offsets = utf8(batch.column("text"))
    for a, b in slices(offsets):
        yield a, b, _Slice(data, offsets[a : b + 1])


def _longs(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns.values()], list(columns))


def _anchors(words: int, wanted=None):
    """``anchor, text_key`` of every text, once a task for equal texts; with a filter, of anchors that pass it."""

    def run(batches):
        seen = set()
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            new = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                if key not in seen:
                    seen.add(key)
                    new[i] = True
            batch, keys = batch.filter(pa.array(new)), keys[new]
            for a, _, part in _sliced(batch):
                begins, found = part.anchors(words)
                if wanted:
                    begins = begins[may_hold(wanted.value, found[begins])]
                yield _longs(anchor=found[begins], text_key=keys[a + part.text[begins]])

    return joined_batches(run)


def _texts_with(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` joined with the rows for them in ``keys``; a filter keeps most other texts out of the shuffle."""
    wanted = texts.sparkSession.sparkContext.broadcast(bit_filter(keys, "text_key"))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column("text_key").to_numpy().view(np.uint64))))

    return texts.mapInArrow(run, texts.schema).join(keys, ["doc_id", "text_key"])


def _per_text(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, _Slice, int, np.ndarray, np.ndarray]]:
    """For each text: its row, its slice, its first word there, its words' count and its list in ``column``."""
    lists = batch.column(column)
    for a, b, part in _sliced(batch):
        for i in range(b - a):
            known = lists[a + i].values.to_numpy(zero_copy_only=False).view(np.uint64)
            yield a + i, part, int(part.first[i]), int(part.first[i + 1]), known


def _windows_at_anchors(words: int):
    """``window, doc_id, text_key`` of the full windows around each text's shared anchors."""
    period, taken = cover_for(words)
    short = words - period + 1

    def run(batches):
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            for row, part, first, last, shared in _per_text(batch, "anchors"):
                hashes = part.hashes[first:last]
                begins = np.flatnonzero(taken[np.arange(max(0, len(hashes) - short + 1)) % period])
                hits = begins[np.isin(windows(hashes, short)[begins], shared)]
                full = windows(hashes, words)
                near = np.unique(np.subtract.outer(hits, np.arange(period)))
                found = np.unique(full[near[(near >= 0) & (near < len(full))]])
                yield _longs(window=found, doc_id=np.full(len(found), ids[row]), text_key=np.full(len(found), keys[row]))

    return joined_batches(run)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _whole(batches):
    """``n_words`` and the digest of every whole text."""
    for batch in batches:
        # bytes.split takes the same six characters as white space as the word hashes do.
        split = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array([len(w) for w in split], pa.int64()), pa.array(map(_digest, split), pa.string())],
            ["doc_id", "text_key", "n_words", "digest"],
        )


def _cut(words: int):
    """What is left of each text without the words of the windows in its list."""

    def run(batches):
        for batch in batches:
            rows = []
            for row, part, first, last, gone in _per_text(batch, "gone"):
                begins = np.flatnonzero(np.isin(windows(part.hashes[first:last], words), gone))
                edge = np.zeros(last - first + 1, np.int64)
                edge[begins] += 1
                edge[begins + words] -= 1
                stays = np.cumsum(edge[:-1]) == 0
                split = batch.column("text")[row].as_py().encode().split()
                left = b" ".join(compress(split, stays.tolist()))
                rows.append((last - first, last - first - int(stays.sum()), left.decode(), hashlib.sha256(left).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    return run


def _in_several(rows: DataFrame, key: str, owner: str) -> DataFrame:
    """Keys that several owners have, with the smallest owner as ``first``."""
    spread = rows.groupBy(key).agg(F.min(owner).alias("first"), F.max(owner).alias("last"))
    return spread.where("first < last").select(key, "first")


def without_shared_passages(spark: SparkSession, documents: DataFrame, words: int = 50) -> DataFrame:
    """Every document's text without passages that a document with a smaller id has too.

    Words are what white space (space, tab, line ends) parts, taken as they are.
    A word goes if it lies in ``words`` consecutive ones that also stand in a
    document with a smaller ``doc_id``, as given, not as cut. Returns ``doc_id,
    n_words, n_removed, kept, kept_sha256``; ``kept`` is null where nothing goes
    and the text stays as it was, else the words left, joined by one space. The
    digest is that of the words left, joined so.

    A null text has no words. A row without ``doc_id`` keeps its text and takes
    nothing from others. Rows that share an id don't cut each other. Other
    columns of ``documents`` are ignored. Windows are compared by 64-bit hashes.
    """
    work = Workspace(spark, "shared-passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    whole = work.store(texts.mapInArrow(_whole, "doc_id long, text_key long, n_words long, digest string"))
    # A whole copy of an earlier text goes as a whole; its anchors need no look.
    long_ones = whole.where(F.col("n_words") >= words)
    copied = _in_several(long_ones, "digest", "doc_id")
    owner = long_ones.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))

    known = texts.where("doc_id is not null")
    anchors = known.mapInArrow(_anchors(words), "anchor long, text_key long")
    common = work.store(_in_several(anchors, "anchor", "text_key").select("anchor"))
    wanted = spark.sparkContext.broadcast(bit_filter(common, "anchor"))
    common = known.mapInArrow(_anchors(words, wanted), "anchor long, text_key long").join(common, "anchor")
    common = work.store(common.groupBy("text_key").agg(F.collect_set("anchor").alias("anchors")).join(owner, "text_key"))
    around = _texts_with(texts, common).mapInArrow(_windows_at_anchors(words), "window long, doc_id long, text_key long")
    around = work.store(around)

    later = around.join(_in_several(around, "window", "doc_id"), "window").where("doc_id > first")
    later = work.store(later.groupBy("doc_id", "text_key").agg(F.collect_set("window").alias("gone")))
    cut = _texts_with(texts, later).mapInArrow(
        _cut(words), "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    )

    rest = whole.join(later, ["doc_id", "text_key"], "left_anti").join(copied, "digest", "left")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return cut.unionByName(rest.select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(copy, "").alias("kept"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.col("digest")).alias("kept_sha256"),
    ))
