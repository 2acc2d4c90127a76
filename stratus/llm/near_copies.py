"""Near copies: documents whose word shingles overlap by a given Jaccard similarity.

The join is exact. A document's shingles are dealt by hash into parts, and each
part keeps the XOR of its shingles, its parity. One differing shingle changes
one part, so the number of differing parities never exceeds the symmetric
difference of the sets. Two similar sets can differ in at most ``k`` shingles,
so among more than ``k`` parts at least one parity is equal: documents that
share no parity cannot be similar, and the others meet by an equality join.

Sets are compared within size bands, each with a ``k`` of its own. Groups that
share a parity are settled in two steps: every member is first checked against
the group's most central one; only other members that are still in different
components are then compared with each other. Both steps compare small bit
sketches, and only pairs that their Hamming distance can't rule out are checked
on the sets, which are taken from the texts again and never all stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace, bit_filter, components, joined_batches, may_hold
from stratus.llm.textbatch import Words, mixed, shingles, slices, utf8

#: Rows of one group that a task compares at once; a larger group is compared block by block.
BLOCK_ROWS = 8192


@lru_cache(maxsize=8)
def size_bands(num: int, den: int, largest: int = 1 << 31) -> np.ndarray:
    """Lower ends of the bands: partners of a set lie in its own band or the next one."""
    ends = [1, 2]
    while ends[-1] < largest:
        ends.append(max((ends[-1] - 1) * den // num, ends[-1]) + 1)
    return np.array(ends)


def parities(shingle_set: np.ndarray, num: int, den: int) -> np.ndarray:
    """The parities under which a sorted set of shingle hashes has to meet every similar set.

    A band's table holds ``k + 1`` parts and a few more. As ``k`` parts may
    differ, each surplus part can be left out; the emptiest go, by an order that
    depends on the part alone, so two sets leave out an equal part together.
    """
    bands = size_bands(num, den)
    band = int(np.searchsorted(bands, len(shingle_set), "right")) - 1
    found = []
    for table in {max(band - 1, 0), band}:
        most = (den - num) * 2 * (int(bands[table + 2]) - 1) // (den + num)
        parts = most + 1 + (most + 5) // 6
        part = ((shingle_set >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        filled = part[first].astype(np.int64)
        count = np.zeros(parts, np.int64)
        count[filled] = np.diff(np.r_[first, len(part)])
        parity = np.zeros(parts, np.uint64)
        parity[filled] = np.bitwise_xor.reduceat(shingle_set, first)
        order = count * parts + np.arange(parts)
        keep = np.argpartition(order, parts - most - 1)[parts - most - 1 :] if most + 1 < parts else np.arange(parts)
        found.append(mixed(parity[keep] ^ mixed((keep + (table << 32)).astype(np.uint64))))
    return np.concatenate(found)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = utf8(batch.column("text"))
    for a, b in slices(offsets):
        words = Words(data, offsets[a : b + 1])
        hashes = words.hashes(lower=True)
        for i in range(b - a):
            yield a + i, shingles(hashes[words.first[i] : words.first[i + 1]], size)


def _set_key(shingle_set: np.ndarray) -> int:
    return int(mixed(np.add.reduce(mixed(shingle_set), keepdims=True)).view(np.int64)[0])


def _set_keys(size: int):
    def run(batches):
        for batch in batches:
            rows = [(len(s), _set_key(s) if len(s) else None) for _, s in _sets(batch, size)]
            count, key = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(key, pa.int64())],
                ["doc_id", "n_shingles", "set_key"],
            )

    return run


def _set_parities(size: int, num: int, den: int):
    def run(batches):
        for batch in batches:
            seen = set()
            for _, s in _sets(batch, size):
                if len(s) and (key := _set_key(s)) not in seen:
                    seen.add(key)
                    # 48 bits tell parities apart and shuffle a sixth less; equal ones are only candidates.
                    found = parities(s, num, den) >> np.uint64(16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(len(found), key))], ["parity", "set_key"]
                    )

    return joined_batches(run)


def _wanted_sets(size: int, wanted):
    def run(batches):
        for batch in batches:
            hashes = batch.column("hash").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(may_hold(wanted.value, hashes.view(np.uint64))))
            found = [s.view(np.int64) for _, s in _sets(batch, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"]
            )

    return run


SETS = "node long, shingles array<long>"


def _asked_sets(texts: DataFrame, nodes: DataFrame, words: int, then=iter, schema: str = SETS) -> DataFrame:
    """``node, shingles`` of the texts that ``nodes`` names, or what ``then`` makes of them. A few others may come along.

    Ids are hashed for the filter, as row numbers of different partitions have equal low bits.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(bit_filter(nodes.select(F.xxhash64("node").alias("hash")), "hash"))
    hashed = texts.where("doc_id is not null").withColumn("hash", F.xxhash64("doc_id"))
    taken = _wanted_sets(words, wanted)
    return hashed.mapInArrow(lambda batches: then(taken(batches)), schema)


def _similar(work: Workspace, texts: DataFrame, pairs: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by exact intersection."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    sets = work.store(_asked_sets(texts, nodes, words))
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    sized = pairs.join(b, "b").join(a, "a").select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b")).alias("all"))
    return sized.where(F.col("both") * den >= (F.col("all") - F.col("both")) * num).select("a", "b")


def _sketches(num: int, den: int):
    """Bit sketches of each set: every shingle flips one bit. Similar sets share a width."""

    def run(batches):
        for batch in batches:
            rows = []
            for node, s in zip(batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
                s = s.values.to_numpy().view(np.uint64)
                # A larger partner may need the next width: a set close to the limit has both.
                for bits in {64 << (most // 48).bit_length() for most in (len(s), len(s) * den // num)}:
                    flips = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                    rows.append((node, len(s), bits, np.packbits(flips.astype(np.uint8)).tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "size", "width", "sketch"])

    return run


def _may_be_similar(sketches: DataFrame, pairs: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs ``a, b`` that sizes and sketches can't rule out."""

    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "size_b", "of_a", "of_b")), strict=True)
            apart = [
                (den + num) * int(np.bitwise_count(np.frombuffer(x, np.uint64) ^ np.frombuffer(y, np.uint64)).sum(dtype=np.int64))
                <= (den - num) * (m + n)
                for m, n, x, y in rows
            ]
            yield batch.select(["a", "b"]).filter(pa.array(apart, pa.bool_()))

    a = sketches.select(F.col("node").alias("a"), "width", F.col("size").alias("size_a"), F.col("sketch").alias("of_a"))
    b = sketches.select(F.col("node").alias("b"), "width", F.col("size").alias("size_b"), F.col("sketch").alias("of_b"))
    both = pairs.join(b, "b").join(a, ["a", "width"])
    both = both.where((F.col("size_a") * den >= F.col("size_b") * num) & (F.col("size_b") * den >= F.col("size_a") * num))
    return both.select("a", "b", "size_a", "size_b", "of_a", "of_b").mapInArrow(run, "a long, b long").distinct()


def _close_pairs(num: int, den: int):
    """Pairs of a block pair that lie in different components and that their sketches can't tell apart."""

    def run(group):
        group = group.to_pandas()
        left, right = group[group.side == 0], group[group.side == 1]
        if not len(left) or not len(right):
            left = right = group
        sketch = np.stack([np.frombuffer(x, np.uint64) for x in right.sketch])
        node, size, component = (right[c].to_numpy() for c in ("node", "size", "component"))
        found = []
        for a, n, c, bits in zip(left.node, left["size"], left.component, left.sketch, strict=True):
            other = np.flatnonzero((component != c) & ((node > a) | (left is not right)) & (size * den >= n * num) & (n * den >= size * num))
            apart = np.bitwise_count(sketch[other] ^ np.frombuffer(bits, np.uint64)).sum(axis=1, dtype=np.int64)
            near = other[apart * (den + num) <= (den - num) * (size[other] + n)]
            found += [(max(a, b), min(a, b)) for b in node[near].tolist()]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _distinct_groups(shared: DataFrame) -> DataFrame:
    """``parity, node, members`` of groups of two or more; of groups with the same members one is enough."""
    groups = shared.groupBy("parity").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"))
    groups = groups.where("members > 1").groupBy("members", "who").agg(F.min("parity").alias("parity"))
    return shared.select("parity", "node").join(groups.select("parity", "members"), "parity")


def _unsettled(work: Workspace, shared: DataFrame, sketches: DataFrame, linked: DataFrame, num: int, den: int) -> DataFrame:
    """Candidate pairs between different components of the groups that share a parity."""
    named = shared.join(components(work, linked), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = work.store(named)
    mixed_groups = named.groupBy("parity").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    open_rows = named.join(mixed_groups.where("x != y").drop("x", "y"), "parity")
    rows = open_rows.join(sketches, "node")
    # A group of several blocks meets itself block by block: block i goes to every pair of blocks that has i.
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn("block", block)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(
        "parity", "width", "node", "size", "component", "sketch",
        F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
    )
    return rows.groupBy("parity", "width", "lower", "upper").applyInArrow(_close_pairs(num, den), "a long, b long").distinct()


def near_copy_groups(
    spark: SparkSession, documents: DataFrame, words: int = 5, num: int = 80, den: int = 100
) -> DataFrame:
    """Group documents linked by similar sets of ``words``-word shingles.

    Two documents link when ``den * |intersection| >= num * |union|``. A-Z are
    lower-cased; a text with fewer words is one shingle; an empty or null text
    has none and links with nothing. Returns ``doc_id, n_shingles,
    component_id``: the smallest doc_id reachable by links, itself included.
    Other columns of ``documents`` are ignored. Ids must be unique.
    """
    work = Workspace(spark, "near-copies")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = work.store(texts.mapInArrow(_set_keys(words), "doc_id long, n_shingles long, set_key long"))
    firsts = keys.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))

    rows = texts.mapInArrow(_set_parities(words, num, den), "parity long, set_key long")
    by_parity = Window.partitionBy("parity").orderBy("set_key")
    near = rows.withColumns({"before": F.lag("set_key").over(by_parity), "after": F.lead("set_key").over(by_parity)})
    near = near.where("before != set_key or after != set_key")
    shared = work.store(near.select("parity", "set_key").distinct().join(firsts, "set_key").select("parity", "node"))

    shared = work.store(_distinct_groups(shared))
    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    centres = shared.join(weight, "node").groupBy("parity").agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
    others = work.store(shared.join(centres, "parity").where("node != centre"))
    stars = others.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    stars = work.store(stars.distinct())

    kinds = "node long, size long, width long, sketch binary"
    sketches = work.store(_asked_sets(texts, weight, words, _sketches(num, den), kinds))
    stars = work.store(_may_be_similar(sketches, stars, num, den))
    linked = work.store(_similar(work, texts, stars, words, num, den))
    rest = work.store(_unsettled(work, _distinct_groups(others), sketches, linked, num, den))
    links = linked.union(_similar(work, texts, rest, words, num, den))
    named = work.store(components(work, links))

    # Only sets with copies or links need a name other than their own document's.
    names = firsts.join(named, "node", "left").where("copies > 1 or component is not null")
    names = names.select("set_key", F.coalesce("component", "node").alias("component"))
    return keys.join(names, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_copies(spark: SparkSession, documents: DataFrame, words: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Ids may repeat or be missing: of rows with the same id one stays, and a row
    without an id stays only if its group has none with one.
    """
    work = Workspace(spark, "copies")
    # Stored, as a row's number may change when its plan runs again.
    rows = work.store(documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document")))
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    groups = near_copy_groups(spark, texts, words, num, den).select(F.col("doc_id").alias("row"), "component_id")
    groups = work.store(groups.join(rows.select("row", "document.doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    copies = work.store(groups.select("row").join(kept, "row", "left_anti"))
    # Most documents are none of the copies: the filter spares them the shuffle of the join.
    wanted = spark.sparkContext.broadcast(bit_filter(copies.select(F.xxhash64("row").alias("hash")), "hash"))

    @F.arrow_udf("boolean")
    def asked(hashes: pa.Array) -> pa.Array:
        return pa.array(may_hold(wanted.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    rows = rows.withColumn("asked", asked(F.xxhash64("row")))
    kept = rows.where("asked").join(copies, "row", "left_anti")
    return rows.where("not asked").unionByName(kept).select("document.*")
