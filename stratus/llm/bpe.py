"""Byte-level byte-pair encoding and decoding over numpy matrices.

Pieces of similar length share a padded matrix of token ids, one row each. In
every round each row merges its leftmost pair of lowest rank and closes the gap,
so the matrix loses a column; rows without a pair left are done and leave it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from stratus.llm.tokens import Encoder, gathered

NONE = np.int32(2**31 - 1)
#: Longer pieces are merged one at a time by a heap, whose cost does not grow with the square of the length.
LONGEST_ROW = 256


class Merges:
    """Vocabulary of a rank file: ids are ranks, and any two neighbours whose bytes form a token can merge."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        numbers = [b"%d " % i for i in range(len(tokens))]
        self.digits = np.frombuffer(b"".join(numbers), np.uint8)
        self.digit_lengths = np.array([len(n) for n in numbers], np.int64)
        self.digit_starts = np.cumsum(self.digit_lengths) - self.digit_lengths
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self._index(*np.array(pairs, np.uint64).T)

    def _index(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """An open hash table of pairs; a full slot sends a pair to the next one."""
        self.bits = np.uint64(int(len(keys) * 4).bit_length())
        size = 1 << int(self.bits)
        self.keys, self.found = np.full(size, 2**64 - 1, np.uint64), np.full(size, NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == np.uint64(2**64 - 1)
            _, first = np.unique(np.where(free, slot, size + np.arange(len(slot))), return_index=True)
            first = first[free[first]]
            self.keys[slot[first]], self.found[slot[first]] = keys[first], ranks[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, ranks, slot = keys[left], ranks[left], (slot[left] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> (np.uint64(64) - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE; a negative id is padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(2**32 - 1))
        slot = self._slot(keys)
        at = self.keys[slot]
        found = np.where(at == keys, self.found[slot], NONE)
        open_ = np.flatnonzero((at != keys) & (at != np.uint64(2**64 - 1)))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            at = self.keys[slot[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.found[slot[open_[hit]]]
            open_ = open_[~hit & (at != np.uint64(2**64 - 1))]
        return found

    def _matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        ids = np.full((len(pieces), width), -1, np.int32)
        lengths = np.array([len(p) for p in pieces])
        ids[np.arange(width) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        out = [b""] * len(pieces)
        row = np.arange(len(pieces))
        ranks = self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        while len(row):
            place = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(row)), place]
            done = merged == NONE
            lines, step = ids[done].tobytes(), 4 * ids.shape[1]
            for i, (r, length) in enumerate(zip(row[done].tolist(), lengths[done].tolist(), strict=True)):
                out[r] = lines[i * step : i * step + 4 * length]
            row, ids, ranks, place, merged = (x[~done] for x in (row, ids, ranks, place, merged))
            lengths = lengths[~done] - 1
            if not len(row):
                break
            at = np.arange(len(row))
            ids[at, place] = merged
            keep = np.ones(ids.shape, bool)
            keep[at, place + 1] = False
            ids = ids[keep].reshape(len(row), -1)
            keep = np.ones(ranks.shape, bool)
            keep[at, place] = False
            ranks = ranks[keep].reshape(len(row), -1)
            if not ranks.shape[1]:
                ranks = np.full((len(row), 1), NONE, np.int32)
                continue
            before, after = place > 0, place < ranks.shape[1]
            ranks[at[before], place[before] - 1] = self.rank(ids[at[before], place[before] - 1], merged[before])
            ranks[at[after], place[after]] = self.rank(merged[after], ids[at[after], place[after] + 1])
        return out

    def _long(self, piece: bytes) -> bytes:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        token = [piece[i : i + 1] for i in range(len(ids))]
        heap = [(r, i, 2) for i in range(len(ids) - 1) if (r := self.ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, length = heapq.heappop(heap)
            j = after[i]
            if token[i] is None or j < 0 or self.ranks.get(token[i] + token[j]) != rank or len(token[i]) + len(token[j]) != length:
                continue
            token[i], token[j], ids[i], after[i] = token[i] + token[j], None, rank, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.ranks.get(token[a] + token[b])) is not None:
                    heapq.heappush(heap, (r, a, len(token[a]) + len(token[b])))
        return np.array([x for x, t in zip(ids, token, strict=True) if t is not None], np.int32).tobytes()

    def encode(self, pieces: list[str]) -> list[bytes]:
        """32-bit ids of distinct pieces: a piece that is a token is that token, others are merged."""
        raw = [p.encode() for p in pieces]
        ranks = np.array([self.ranks.get(p, -1) for p in raw], np.int32)
        whole = ranks.tobytes()
        out = [whole[4 * i : 4 * i + 4] if r >= 0 else b"" for i, r in enumerate(ranks.tolist())]
        buckets: dict[int, list[int]] = {}
        for i, p in enumerate(raw):
            if len(p) > LONGEST_ROW:
                out[i] = self._long(p)
            elif p and not out[i]:
                buckets.setdefault(4 * -(-len(p) // 4) if len(p) <= 32 else 1 << (len(p) - 1).bit_length(), []).append(i)
        for width, members in buckets.items():
            for a in range(0, len(members), 1 << 14):
                part = members[a : a + (1 << 14)]
                for i, ids in zip(part, self._matrix([raw[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()

    def decimals(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers, joined by single spaces."""
        return gathered(self.digits, self.digit_starts[ids], self.digit_lengths[ids]).tobytes()[:-1]


@cache
def merges(path: str) -> Merges:
    """The vocabulary in a rank file on a path that every worker sees; read once a worker."""
    source, inner = pyarrow.fs.FileSystem.from_uri(path)
    with source.open_input_stream(inner) as file:
        return Merges(file.read())


def _round_trip(path: str):
    def run(batches):
        encoder = Encoder(merges(path).encode)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for ids in encoder([t or "" for t in batch.column("text").to_pylist()]):
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(merges(path).decimals(ids)).hexdigest())
                text_hash.append(hashlib.sha256(merges(path).decode(ids)).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def round_trips(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: of the decimal ids
    joined by single spaces, and of the decoded bytes. A null text counts as
    empty. Other columns are ignored.
    """
    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(_round_trip(rank_file), schema)


def _encoded(path: str, keep: list[str]):
    def run(batches):
        encoder = Encoder(merges(path).encode)
        for batch in batches:
            ids = [i.astype(np.int32) for i in encoder([t or "" for t in batch.column("text").to_pylist()])]
            columns = [*(batch.column(c) for c in keep), pa.array(ids, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "token_ids"])

    return run


def encoded(documents: DataFrame, rank_file: str) -> DataFrame:
    """The documents with ``token_ids`` in place of any column of that name."""
    rows = documents.drop("token_ids")
    keep = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(_encoded(rank_file, rows.columns), f"{keep}, token_ids array<int>")
