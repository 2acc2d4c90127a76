"""Consecutive ids in a global order, without funnelling rows through one task.

A global ``row_number()`` runs in a single partition, and
``monotonically_increasing_id`` alone leaves gaps. Instead the rows are
range-partitioned on the ordering key (Spark samples the key to balance the
ranges, so a hot value of one column does not make one huge task when the
full key is unique), sorted within each range, and checkpointed so that the
partition layout is fixed. Each row then knows its partition and its position
inside it; one small table of per-partition row counts (one row per
partition, so its size is bounded by the partition count) gives every
partition its starting offset, and is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.runtime import partitions_for, work_root

_POSITION_BITS = 33


def consecutive_ids(
    df: DataFrame,
    order: list[str],
    start: int = 1,
    id_col: str = "id",
    partitions: int | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (ascending, unique key).

    Pass ``materialize_input=False`` when ``df`` is already cheap to recompute
    (for instance a projection of a checkpointed frame).
    """
    spark = df.sparkSession
    work_root(spark)
    # Range partitioning samples its input and then shuffles it: two passes.
    # Materialise the input once so an expensive upstream (JSON parsing) runs once.
    source = df.checkpoint(eager=True) if materialize_input else df
    n = partitions or partitions_for(source)
    laid_out = (
        source.repartitionByRange(n, *[F.col(c).asc() for c in order])
        .sortWithinPartitions(*[F.col(c).asc() for c in order])
        .checkpoint(eager=True)
    )
    located = laid_out.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = located.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.lit(start).cast("bigint") + F.col("_offset") + F.col("_pos")
    )
    return numbered.drop("_mid", "_part", "_pos", "_offset")
