"""A store of token ids: raw binary shards with a minimal perfect hash index by document key.

Shards hold nothing but ids, little-endian and in ascending key order, so a
trainer can map them into memory. The index finds any document in constant time:
a key's hash names a bucket, a minimal perfect hash gives the key a slot there,
and the slot holds the document's shard, offset and length beside a fingerprint
that tells stored keys from others. A key stored several times has one slot with
all its places.

Workers write shards straight to the shared folder. A retried task writes a new
file; only files named in the entries table, which Spark commits as a whole,
belong to the store.
"""

from __future__ import annotations

import uuid
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace
from stratus.llm.textbatch import mixed
from stratus.llm.tokens import Encoder
from stratus.runtime import partitions_for

#: Keys in one bucket of the index, and bytes read from a shard at a time.
BUCKET_KEYS = 20_000
READ_BYTES = 4 << 20
SHARD_BYTES = 128 << 20

ENTRIES = "doc_id long, shard int, offset long, n_tokens long, file string"
PLACES = "doc_id long, shard int, offset long, n_tokens long"
INDEX = "bucket int, sizes array<long>, bits binary, fingerprints binary, ends binary, shards binary, offsets binary, lengths binary"


class LevelHash:
    """A minimal perfect hash: ``n`` keys to the slots 0 to ``n - 1``.

    Each level is a bit array in which keys that land alone set their bit; the
    others try the next level. A key's slot is the number of set bits before its
    own. Costs about four bits a key.
    """

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys ^ np.uint64(level * 0x5851F42D4C957F2D % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> LevelHash:
        """For distinct 64-bit keys."""
        sizes, levels = [], []
        while len(keys):
            size = 64 * (len(keys) * 3 // 128 + 1)
            place = cls._place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that were never stored."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = self._place(keys[left], level, size) + start
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) != 0
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            found[left[hit]] = (self.before[place >> 6] + lower)[hit]
            left, start = left[~hit], start + size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


@cache
def _pieces_encoder(path: str) -> Encoder:
    import tokenizers

    source, inner = pyarrow.fs.FileSystem.from_uri(path)
    with source.open_input_stream(inner) as file:
        tokenizer = tokenizers.Tokenizer.from_str(file.read().decode())
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(f.ids, np.uint32).tobytes() for f in found]

    return Encoder(encode)


def _write_shards(folder: str, tokenizer: str, end_id: int, width: int):
    def run(batches):
        target, inner = pyarrow.fs.FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        encoder, offset, file = _pieces_encoder(tokenizer), 0, None
        end = np.array([end_id], np.uint32)
        for batch in batches:
            if file is None:
                target.create_dir(inner, recursive=True)
                file = target.open_output_stream(f"{inner}/{name}")
            counts = []
            for ids in encoder([t or "" for t in batch.column("text").to_pylist()]):
                file.write(np.concatenate([ids, end]).astype(f"<u{width}").tobytes())
                counts.append(len(ids) + 1)
            counts = np.array(counts, np.int64)
            offsets = offset + np.cumsum(counts) - counts
            offset += int(counts.sum())
            columns = [batch.column("doc_id"), pa.array(np.full(len(counts), shard, np.int32)), pa.array(offsets), pa.array(counts)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([name] * len(counts))], ["doc_id", "shard", "offset", "n_tokens", "file"])
        if file is not None:
            file.close()

    return run


def _index_bucket(group: pa.Table) -> pa.Table:
    keys, which = np.unique(group["key"].to_numpy().view(np.uint64), return_inverse=True)
    hashed = LevelHash.of(keys)
    slots = hashed.slots(keys)
    order = np.lexsort((group["offset"].to_numpy(), group["shard"].to_numpy(), slots[which]))
    ends = np.cumsum(np.bincount(slots[which], minlength=len(keys)))
    column = lambda name, kind: group[name].to_numpy()[order].astype(kind).tobytes()
    values = [group["bucket"][0].as_py(), hashed.sizes, hashed.words.tobytes(), _fingerprints(keys[np.argsort(slots)]).tobytes()]
    values += [ends.astype("<i8").tobytes(), column("shard", "<i4"), column("offset", "<i8"), column("n_tokens", "<i8")]
    names = ["bucket", "sizes", "bits", "fingerprints", "ends", "shards", "offsets", "lengths"]
    kinds = [pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 6]
    return pa.table({n: pa.array([v], k) for n, v, k in zip(names, values, kinds, strict=True)})


def _find(wanted: pa.Table, index: pa.Table) -> pa.Table:
    if not len(index) or not len(wanted):
        return pa.table({"doc_id": pa.array([], pa.int64()), "shard": pa.array([], pa.int32()), "offset": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
    row = index.to_pylist()[0]
    keys, asked = np.unique(wanted["key"].to_numpy().view(np.uint64), return_index=True)
    slots = LevelHash(row["sizes"], np.frombuffer(row["bits"], np.uint64)).slots(keys)
    stored = (slots >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[slots] == _fingerprints(keys))
    slots, asked = slots[stored], asked[stored]
    ends = np.r_[0, np.frombuffer(row["ends"], "<i8")]
    count = ends[slots + 1] - ends[slots]
    places = np.arange(count.sum()) + np.repeat(ends[slots] - (np.cumsum(count) - count), count)
    return pa.table({
        "doc_id": wanted["doc_id"].take(pa.array(np.repeat(asked, count))),
        "shard": np.frombuffer(row["shards"], "<i4")[places],
        "offset": np.frombuffer(row["offsets"], "<i8")[places],
        "n_tokens": np.frombuffer(row["lengths"], "<i8")[places],
    })


def _read_ids(folder: str, width: int):
    def run(batches):
        source, inner = pyarrow.fs.FileSystem.from_uri(folder)
        name, file, held, first = None, None, b"", 0
        for batch in batches:
            sums = []
            for path, offset, count in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens")), strict=True):
                if path != name:
                    name, file, held, first = path, source.open_input_file(f"{inner}/{path}"), b"", 0
                start, size = offset * width, count * width
                if not first <= start <= start + size <= first + len(held):
                    file.seek(start)
                    held, first = file.read(max(size, READ_BYTES)), start
                ids = np.frombuffer(held, f"<u{width}", count, start - first)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            columns = [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


class TokenStore:
    """Documents' token ids under one folder, found by document key."""

    def __init__(self, spark: SparkSession, folder: str, entries: DataFrame, index: DataFrame, buckets: int, width: int):
        self.spark, self.folder, self.entries, self.index, self.buckets, self.width = spark, folder, entries, index, buckets, width

    @classmethod
    def write(cls, spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int = 0, width: int = 2) -> TokenStore:
        """Encode every text, end it with ``end_id``, and store the ids in ascending ``doc_id`` order.

        ``width`` is the bytes of an id: 2 hold a vocabulary of up to 65,536. A
        null text counts as empty and has the end id alone. Every row is stored:
        rows may share a ``doc_id``, and those without one share the null key.
        """
        work = Workspace(spark, "token-store")
        folder = f"{work.folder}/shards"
        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        texts = texts.repartitionByRange(partitions_for(texts, SHARD_BYTES), "doc_id").sortWithinPartitions("doc_id", "text")
        entries = work.store(texts.mapInArrow(_write_shards(folder, tokenizer, end_id, width), ENTRIES))
        buckets = entries.count() // BUCKET_KEYS + 1
        keyed = cls._keyed(entries, buckets).select("bucket", "key", "shard", "offset", "n_tokens")
        index = work.store(keyed.groupBy("bucket").applyInArrow(_index_bucket, INDEX))
        return cls(spark, folder, entries, index, buckets, width)

    @staticmethod
    def _keyed(rows: DataFrame, buckets: int) -> DataFrame:
        key = F.xxhash64("doc_id")
        return rows.withColumns({"key": key, "bucket": F.pmod(key, F.lit(buckets)).cast("int")})

    def find(self, keys: DataFrame) -> DataFrame:
        """``doc_id, shard, offset, n_tokens`` of every stored row whose key is among ``keys``; null finds rows without a key."""
        wanted = self._keyed(keys.select(F.col("doc_id").cast("long").alias("doc_id")), self.buckets)
        return wanted.groupBy("bucket").cogroup(self.index.groupBy("bucket")).applyInArrow(_find, PLACES)

    def read(self, keys: DataFrame) -> DataFrame:
        """``doc_id, start, n_tokens, ids_crc32`` of stored documents, from their shards.

        ``start`` counts the ids of all documents before this one; the checksum
        is over its ids as 32-bit little-endian integers.
        """
        shards = self.entries.groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"))
        earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        shards = shards.select("shard", "file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
        places = self.find(keys).join(shards, "shard").withColumn("start", F.col("before") + F.col("offset"))
        places = places.repartitionByRange("start").sortWithinPartitions("start")
        return places.mapInArrow(_read_ids(self.folder, self.width), "doc_id long, start long, n_tokens long, ids_crc32 long")
