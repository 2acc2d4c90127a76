"""A Merkle manifest of a dataset: one digest names its whole content, document by document.

Every document is a leaf. The leaves of a group (a language) form a binary tree
in the order of their ids, and the trees' tops form one more tree, whose top is
the root. Whoever trusts the root can check a single document with one digest a
level, its proof.

Proofs are made for many documents at once. Neighbouring leaves share most of
their proofs: a block of them first works out which nodes it can't derive from
its own leaves, each named once, fetches those in one join, derives all nodes
between, and then reads every document's proof off.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace
from stratus.operators.ids import consecutive_ids

#: Columns that a leaf is made of, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels that one task builds at once; a block has at most two to this power leaves.
BLOCK_LEVELS = 12
#: The tree over the groups' trees; those are named by the place of their first leaf.
TOP = -1

NODES = "tree long, level int, place long, size long, node string"
PLACE = ["tree", "place", "size", "rank"]
PROOFS = "tree long, place long, received string, subroot string, root string, proof_sha256 string, folded_root string, siblings array<string>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest() -> Column:
    """A document's digest; each value has its length before it, so that values can't run into each other."""
    values = [F.col(c).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})


def _interior(block_levels: int):
    """All nodes above the neighbouring nodes of one block, as far as these reach."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        tree, level, place, size = (group[c][0].as_py() for c in ("tree", "level", "place", "size"))
        nodes, found = group["node"].to_pylist(), []
        for _ in range(block_levels):
            if size == 1:
                break
            nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
            level, place, size = level + 1, place // 2, (size + 1) // 2
            found += [(tree, level, place + i, size, node) for i, node in enumerate(nodes)]
        return _table(found, {"tree": pa.int64(), "level": pa.int32(), "place": pa.int64(), "size": pa.int64(), "node": pa.string()})

    return run


def _grown(work: Workspace, leaves: DataFrame, block_levels: int) -> DataFrame:
    """The given leaves of one or more trees and all nodes above them; a tree's top has size 1."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    layers, level = [leaves], 0
    while largest > 1:
        blocks = layers[-1].where((F.col("level") == level) & (F.col("size") > 1))
        blocks = blocks.groupBy("tree", F.shiftright("place", block_levels))
        layers.append(work.store(blocks.applyInArrow(_interior(block_levels), NODES)))
        level += block_levels
        largest = -(-largest // (1 << block_levels))
    return reduce(DataFrame.unionByName, layers)


def _missing(trees: int):
    """Nodes that a block of leaves needs for its proofs and can't derive, each once."""

    def run(group: pa.Table) -> pa.Table:
        tree, block, size, rank = (group[c][0].as_py() for c in ("tree", "block", "size", "rank"))
        found = []
        for home, known, count in ((tree, set(group["place"].to_pylist()), size), (TOP, {rank}, trees)):
            level = 0
            while count > 1:
                found += [(tree, block, home, level, p) for p in {p ^ 1 for p in known} - known if p < count]
                known, level, count = {p >> 1 for p in known}, level + 1, (count + 1) // 2
        return _table(found, {"tree": pa.int64(), "block": pa.int64(), "home": pa.int64(), "level": pa.int32(), "place": pa.int64()})

    return run


def _expanded(trees: int, with_siblings: bool):
    """Each leaf's proof, from the block's leaves and the nodes fetched for it."""

    def run(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        rows = leaves.to_pylist()
        tree, size, rank = rows[0]["tree"], rows[0]["size"], rows[0]["rank"]
        nodes = {(r["home"], r["level"], r["place"]): r["node"] for r in fetched.to_pylist()}
        nodes |= {(tree, 0, r["place"]): r["leaf"] for r in rows}

        def climb(home: int, places: set[int], count: int) -> str:
            level = 0
            while count > 1:
                places = {p >> 1 for p in places}
                for p in places:
                    nodes[home, level + 1, p] = digest(nodes[home, level, 2 * p], nodes.get((home, level, 2 * p + 1), ""))
                level, count = level + 1, (count + 1) // 2
            return nodes[home, level, 0]

        subroot = climb(tree, {r["place"] for r in rows}, size)
        nodes[TOP, 0, rank] = subroot
        root = climb(TOP, {rank}, trees)

        found = []
        for row in rows:
            folded, siblings = row["received"], []
            for home, place, count in ((tree, row["place"], size), (TOP, rank, trees)):
                level = 0
                while count > 1:
                    other = nodes[home, level, place ^ 1] if place ^ 1 < count else ""
                    siblings += [other] if other else []
                    folded = digest(other, folded) if place & 1 else digest(folded, other)
                    place, level, count = place >> 1, level + 1, (count + 1) // 2
            found.append((tree, row["place"], row["received"], subroot, root, digest(*siblings), folded, siblings if with_siblings else None))
        texts = dict.fromkeys(["received", "subroot", "root", "proof_sha256", "folded_root"], pa.string())
        return _table(found, {"tree": pa.int64(), "place": pa.int64(), **texts, "siblings": pa.list_(pa.string())})

    return run


class Manifest:
    """The stored tree of a dataset: ``entries`` has each document's leaf and place, ``nodes`` every node."""

    def __init__(self, work: Workspace, entries: DataFrame, nodes: DataFrame, trees: int, block_levels: int):
        self.work, self.entries, self.nodes, self.trees, self.block_levels = work, entries, nodes, trees, block_levels

    @classmethod
    def write(cls, spark: SparkSession, documents: DataFrame, group: str = "lang", block_levels: int = BLOCK_LEVELS) -> Manifest:
        """Digest every document and build the tree.

        A run of two nodes becomes the digest of both, a last single one the
        digest of itself, until one is left. Groups follow each other by name,
        null first. Rows that share an id follow each other by their digests;
        null ids come first. Columns other than ``FIELDS`` don't count.
        """
        work = Workspace(spark, "manifest")
        leaves = work.store(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(group).alias("group"), leaf_digest().alias("leaf")))
        placed = work.store(consecutive_ids(leaves, ["group", "doc_id", "leaf"], start=0, id_col="at", materialize_input=False))
        groups = placed.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
        groups = work.store(consecutive_ids(groups, ["tree"], start=0, id_col="rank"))
        trees = groups.count()
        entries = placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
        entries = work.store(entries.select("doc_id", "leaf", "tree", (F.col("at") - F.col("tree")).alias("place"), "size", "rank"))

        nodes = _grown(work, entries.select("tree", F.lit(0).alias("level"), "place", "size", F.col("leaf").alias("node")), block_levels)
        tops = nodes.where("size = 1").join(groups.select("tree", "rank"), "tree")
        tops = tops.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("rank").alias("place"), F.lit(trees).cast("long").alias("size"), "node")
        return cls(work, entries, nodes.unionByName(_grown(work, work.store(tops), block_levels)), trees, block_levels)

    def root(self) -> str | None:
        """The digest of the whole dataset; None for an empty one."""
        top = self.nodes.where((F.col("tree") == TOP) & (F.col("size") == 1)).select("node").first()
        return top and top[0]

    def _entries_of(self, received: DataFrame) -> DataFrame:
        """Each received document's digest with the entry it has to fit."""
        own = self.entries.groupBy("doc_id", "leaf").agg(F.min(F.struct(*PLACE)).alias("same"))
        first = self.entries.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(*PLACE, "leaf")).alias("first"))
        rows = received.select(F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("received"))
        own = own.withColumnsRenamed({"doc_id": "own_id", "leaf": "own_leaf"})
        rows = rows.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("received") == F.col("own_leaf")), "left")
        rows = rows.join(first, "doc_id", "left")
        place = [F.coalesce(f"same.{c}", f"first.{c}").alias(c) for c in PLACE]
        return rows.select("doc_id", "received", *place, F.coalesce("own_leaf", "first.leaf").alias("leaf"))

    def verified(self, received: DataFrame, with_siblings: bool = False) -> DataFrame:
        """Check every received document against the root by its proof.

        Returns one row per received row: ``doc_id``; the ``leaf``, ``subroot``
        and ``root`` of the manifest; ``proof_sha256``, the digest of the proof's
        nodes from the leaf up; ``folded_root``, the root that the received
        content leads to; and whether it is the root (``verified``). With
        ``with_siblings`` the proof's nodes follow.

        A document stands for the entry with its id. Where several have it, that
        is the one with equal content, else the first. A document that the
        manifest lacks has nulls and isn't verified; so has one without an id,
        unless the manifest has its equal.
        """
        rows = self.work.store(self._entries_of(received))
        asked = rows.where("tree is not null").select(*PLACE, "leaf", "received").distinct()
        asked = self.work.store(asked.withColumn("block", F.shiftright("place", self.block_levels)))
        missing = asked.groupBy("tree", "block").applyInArrow(_missing(self.trees), "tree long, block long, home long, level int, place long")
        nodes = self.nodes.select(F.col("tree").alias("home"), "level", "place", "node")
        fetched = missing.join(nodes, ["home", "level", "place"])
        proofs = asked.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
        proofs = proofs.applyInArrow(_expanded(self.trees, with_siblings), PROOFS)
        found = rows.join(proofs, ["tree", "place", "received"], "left")
        columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
        fits = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
        return found.select(*columns, fits, *(["siblings"] if with_siblings else []))
