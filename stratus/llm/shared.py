"""Steps shared by the corpus operators: stored intermediate tables, bounded filters, components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.runtime import new_run_dir


class Workspace:
    """A fresh folder in the cluster's shared storage for one run's intermediate tables.

    A stored table cuts the lineage: losing an executor later costs a re-read,
    not a recomputation.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, label), 0

    def store(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/table-{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def joined_batches(run, rows: int = 50_000):
    """Hand small record batches on together."""

    def joined(batches):
        held, count = [], 0
        for batch in run(batches):
            held.append(batch)
            count += batch.num_rows
            if count >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, count = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


FILTER_BITS = 1 << 26


def bit_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Which low bits occur among the 64-bit hashes of ``column``: a filter of fixed size.

    The result has ``bits / 8`` bytes however many keys there are, so it may be
    broadcast. It never misses a key; the more keys, the more others it lets by,
    which the exact join after it removes.
    """
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (
        keys.select(place.alias("p"))
        .groupBy(F.shiftright("p", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("set"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether the filter has its low bits."""
    place = hashes.astype(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def components(work: Workspace, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component's name is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Each step
    is a grouped minimum and a join, so a node with very many links is summed
    before the shuffle and its join partition can be split.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = work.store(pairs.distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = work.store(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = work.store(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    named = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(pairs.select(F.col("b"), F.col("b")).distinct())
