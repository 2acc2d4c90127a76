"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts stand in one fixed order, by hash. The shards are
contiguous runs of that order: the smallest capacity for which a greedy run
needs no more than the given number of shards is found by binary search, and the
order is cut there. Only sums and a bounded summary of possible cuts reach the
driver; a text that very many documents share is numbered in parts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace

#: Aimed-for rows of one sorted block, and of the driver's summary of possible cuts.
BLOCK_ROWS = 50_000
SUMMARY_ROWS = 1 << 16


class Cuts:
    """What is known of the possible cuts: cells of neighbouring ones, each by its smallest and largest."""

    def __init__(self, ends: DataFrame, total: int):
        self.ends, self.total = ends, total
        self.cells = self._summary([(0, total)])

    def _summary(self, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        width = max(1, sum(b - a for a, b in spans) // SUMMARY_ROWS)
        inside = F.lit(False)
        for a, b in spans:
            inside |= F.col("end").between(a, b)
        cells = self.ends.where(inside).groupBy(F.floor(F.col("end") / width)).agg(F.min("end"), F.max("end"))
        return sorted((row[1], row[2]) for row in cells.collect())

    def refine(self, spans: list[tuple[int, int]]) -> None:
        """Learn the cuts within ``spans`` more finely."""
        merged: list[tuple[int, int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
            else:
                merged.append((a, b))
        # Whole cells, so that nothing between two spans is forgotten.
        whole = [(min([a, *(x for x, y in self.cells if x <= a <= y)]), max([b, *(y for x, y in self.cells if x <= b <= y)])) for a, b in merged]
        kept = [c for c in self.cells if not any(a <= c[0] and c[1] <= b for a, b in whole)]
        self.cells = sorted({*kept, *self._summary(whole)})

    def before(self, place: int) -> tuple[int, int]:
        """Bounds of the last cut at or before ``place``; the lower one is a real cut."""
        i = bisect_right(self.cells, (place, self.total + 1)) - 1
        if i < 0:
            return 0, 0
        first, last = self.cells[i]
        return (last, last) if last <= place else (first, place)

    def after(self, place: int) -> int:
        """A real cut at or after ``place``, the nearest one known."""
        i = bisect_left(self.cells, (place, 0))
        if i and self.cells[i - 1][1] >= place:
            return self.cells[i - 1][1]
        return self.cells[i][0] if i < len(self.cells) else self.total

    def fits(self, capacity: int, shards: int, bound: int = 0, start: int = 0) -> bool:
        """Whether greedy runs from ``start`` reach the end: surely (``bound`` 0) or possibly (1)."""
        for _ in range(shards):
            start = self.before(start + capacity)[bound]
        return start >= self.total

    def smallest(self, least: int, most: int, shards: int, bound: int) -> int:
        while least < most:
            middle = (least + most) // 2
            least, most = (least, middle) if self.fits(middle, shards, bound) else (middle + 1, most)
        return least


def even_cuts(cuts: Cuts, largest: int, shards: int) -> list[int]:
    """Ends of the shards: none above the smallest feasible capacity, and as even as that allows."""
    least = max(largest, -(-cuts.total // shards))
    while True:
        low = cuts.smallest(least, cuts.total, shards, 1)
        high = cuts.smallest(low, cuts.total, shards, 0)
        if low == high:
            break
        spans, a, b = [], 0, 0
        for _ in range(shards):
            spans.append((a + low, min(b + high, cuts.total)))
            a, b = cuts.before(a + low)[0], cuts.before(b + high)[1]
        cuts.refine([s for s in spans if s[0] <= s[1]])
    found, start = [], 0
    for left in range(shards, 0, -1):
        fair = cuts.after(start + -(-(cuts.total - start) // left))
        full = cuts.before(start + high)[0]
        start = fair if fair <= full and cuts.fits(high, left - 1, start=fair) else full
        found.append(start)
    return found


def sharded(spark: SparkSession, documents: DataFrame, shards: int = 16) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A size
    is the text's UTF-8 bytes plus one. Equal texts share a shard; null and
    empty texts count as equal. ``slot`` counts a shard's documents from 0.
    The law is ``bytes``, so there is no ``grown_shard``. Repeated rows get slots
    of their own; an empty table gives no rows.
    """
    work = Workspace(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("h"),
        F.xxhash64(F.lit(1), text).alias("h2"),
    )
    rows = work.store(rows)
    count = rows.count()
    # Very many copies of one text are numbered in parts, dealt by document.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(count // BLOCK_ROWS + 1)))
    bits = max(1, (count // BLOCK_ROWS).bit_length())
    units = rows.groupBy("h", "h2", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    units = work.store(units.withColumn("block", F.shiftright("h", 64 - bits)))

    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = units.groupBy("block").agg(F.sum("rows").alias("r"), F.sum("bytes").alias("b"))
    blocks = blocks.select("block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "rb"))
    order = Window.partitionBy("block").orderBy("h", "h2", "part")
    following = F.lead(F.struct("h", "h2")).over(order)
    units = units.join(blocks, "block").select(
        "h",
        "h2",
        "part",
        (F.col("r_before") + F.sum("rows").over(order) - F.col("rows")).alias("first_row"),
        (F.col("r_before") + F.sum("rows").over(order)).alias("end_row"),
        (F.col("b_before") + F.sum("bytes").over(order)).alias("end"),
        (following.isNull() | (following != F.struct("h", "h2"))).alias("last"),
    )
    units = work.store(units)

    groups = rows.groupBy("h", "h2").agg(F.sum("size").alias("bytes")).agg(F.sum("bytes"), F.max("bytes")).first()
    ends = even_cuts(Cuts(units.where("last").select("end"), groups[0]), groups[1], shards) if count else []
    known = units.where(F.col("last") & F.col("end").isin(ends)).select("end", "end_row").collect()
    row_ends = {0: 0} | {row["end"]: row["end_row"] for row in known}
    first_rows = [0, *(row_ends[e] for e in ends)]

    limits = F.array(*(F.lit(e).cast("long") for e in ends)) if ends else F.array().cast("array<long>")
    starts = F.array(*(F.lit(r).cast("long") for r in first_rows))
    shard = F.size(F.filter(limits, lambda e: e < F.col("end")))
    placed = units.select("h", "h2", "part", "first_row", shard.alias("shard"))
    within = F.row_number().over(Window.partitionBy("h", "h2", "part").orderBy("doc_id")) - 1
    return rows.join(placed, ["h", "h2", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_row") - F.get(starts, F.col("shard")) + within).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
