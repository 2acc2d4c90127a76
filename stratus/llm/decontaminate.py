"""Benchmark questions in training texts, also when their numbers, names or units were changed.

Texts and questions become templates: numbers, names within a sentence and units
after a number turn into typed placeholders. Windows of eight template words are
joined by hash. Where a document's windows match a question's in the same
alignment, equal values of the question must be equal in the document. Windows
whose values are not are a coincidence of form and don't count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace, bit_filter, may_hold
from stratus.llm.textbatch import Words, core_hashes, mixed, slices, utf8, windows

WINDOW = 8
#: Words of a window that must not be placeholders.
LITERALS = 4
#: Neighbouring words of a question that are a match however long the question is.
RUN = 20
UNITS = (
    "mm cm m km in ft yd mi mile miles inch inches foot feet yard yards meter meters metre metres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms ton tons pound pounds ounce ounces "
    "ml cl l liter liters litre litres gallon gallons s sec min h hr hrs second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees kmh mph"
).split()

# "One" is left out: it mostly isn't a number.
NUMBER_WORDS = (
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half twice"
).split()

_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?:;", np.uint8))

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))


def _values(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(core_hashes(data, np.r_[0, np.flatnonzero(data == 32) + 1]))


_UNIT_VALUES, _NUMBER_VALUES = _values(UNITS), _values(NUMBER_WORDS)


def _titles(words: Words, lowered: Words) -> np.ndarray:
    """Whether each word has a capital first letter, of any alphabet, and a small second one."""

    def letter(text: Words, skip: np.ndarray | int) -> np.ndarray:
        """The character after ``skip`` bytes of each word, as a number."""
        place = text.start + skip
        parts = [text.data[np.minimum(place + i, len(text.data) - 1)].astype(np.int64) for i in range(3)]
        size = 1 + (parts[0] >= 0xC0) + (parts[0] >= 0xE0)
        return sum(np.where(size > i, part, 0) << (16 - 8 * i) for i, part in enumerate(parts))

    width = lambda found: 1 + (found >= 0xC0 << 16).astype(np.int64) + (found >= 0xE0 << 16)
    first, first_small = letter(words, 0), letter(lowered, 0)
    second, second_small = letter(words, width(first)), letter(lowered, width(first_small))
    is_letter = ((second >= 97 << 16) & (second <= 122 << 16)) | (second >= 0xC3 << 16)
    return (first != first_small) & (second == second_small) & is_letter & (words.end - words.start > width(first))


def templates(words: Words, lowered: Words, names: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Template word and original value of every word, as 64-bit hashes.

    ``lowered`` has the same words in lower case. Without ``names``, names stay as they are.
    """
    data, start = words.data, words.start
    value = core_hashes(lowered.data, lowered.start)
    if not len(start):
        return value, value
    number = (np.add.reduceat(_DIGIT[data], start) > 0) | np.isin(value, _NUMBER_VALUES)
    unit = np.isin(value, _UNIT_VALUES)
    unit[1:] &= number[:-1]
    unit[0] = False
    lines = np.cumsum(data == 10)
    opens = np.ones(len(start), bool)
    opens[1:] = _ENDS[data[words.end[:-1] - 1]] | (lines[start[1:]] != lines[start[:-1]])
    opens[words.first[:-1][words.first[:-1] < len(start)]] = True
    template = value.copy()
    if names:
        template[_titles(words, lowered) & ~opens] = NAME
    template[unit] = UNIT
    template[number] = NUMBER
    return template, value


def _windows(template: np.ndarray, value: np.ndarray, first: np.ndarray, size: int, verbatim: bool):
    """Place, owner, hash and slots of the windows of ``size`` words that lie in one text and can be matched.

    Templates need enough words that aren't placeholders; ``verbatim`` windows
    take the original words, so they have no placeholders.
    """
    hashes = windows(value if verbatim else template, size)
    if verbatim or size < WINDOW:
        hashes = mixed(hashes + np.uint64(2 * size + verbatim))
    place = np.arange(len(hashes))
    owner = np.searchsorted(first, place, "right") - 1
    good = place + size <= first[owner + 1]
    if not verbatim:
        literal = np.r_[0, np.cumsum(template > UNIT)]
        good &= literal[place + size] - literal[place] >= LITERALS

    def slots(place: np.ndarray) -> np.ndarray:
        found = np.zeros((len(place), WINDOW), np.uint64)
        if not verbatim:
            around = place[:, None] + np.arange(size)
            found[:, :size] = np.where(template[around] <= UNIT, value[around], 0)
        return found.view(np.int64)

    return place[good], owner[good], hashes[good], slots


def _slices_of(batch: pa.RecordBatch, names: bool = True):
    """First document, words and their templates and values, for each slice of a batch."""
    data, offsets = utf8(batch.column("text"))
    low, low_offsets = utf8(pc.utf8_lower(batch.column("text")))
    for a, b in slices(offsets):
        words = Words(data, offsets[a : b + 1])
        yield a, words, *templates(words, Words(low, low_offsets[a : b + 1]), names)


def _rows(key: str, keys: np.ndarray, place: np.ndarray, hashes: np.ndarray, slots: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32), slots.ravel())
    columns = [pa.array(keys.astype(np.int64)), pa.array(place.astype(np.int64)), pa.array(hashes.view(np.int64)), lists]
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, more.values())], [key, "place", "window", "slots", *more])


def _question_windows(names: bool):
    """Rows ``item_id, place, window, slots, size, verbatim``: at least one for every question that has words.

    A question shorter than a window is one window. Where placeholders dominate
    all of a question, its windows have the original words.
    """

    def run(batches):
        for batch in batches:
            keys = batch.column("item_id").to_numpy(zero_copy_only=False)
            for a, words, template, value in _slices_of(batch, names):
                lengths = np.diff(words.first)
                open_ones = lengths > 0
                for verbatim in (False, True):
                    for size in range(WINDOW, 0, -1):
                        place, owner, hashes, slots = _windows(template, value, words.first, size, verbatim)
                        mine = open_ones[owner] & (np.minimum(lengths[owner], WINDOW) == size)
                        place, owner = place[mine], owner[mine]
                        kind = {"size": np.full(len(place), size, np.int64), "verbatim": np.full(len(place), verbatim)}
                        yield _rows("item_id", keys[a + owner], place - words.first[owner], hashes[mine], slots(place), **kind)
                        open_ones[owner] = False

    return run


def _document_windows(wanted, kinds: list[tuple[int, bool]]):
    """Rows ``doc_id, place, window, slots`` of the windows that a question may have, of each size and kind in ``kinds``."""

    def run(batches):
        for batch in batches:
            keys = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, words, template, value in _slices_of(batch):
                for size, verbatim in kinds:
                    place, owner, hashes, slots = _windows(template, value, words.first, size, verbatim)
                    mine = may_hold(wanted.value, hashes)
                    place, owner, hashes = place[mine], owner[mine], hashes[mine]
                    found = slots(place)
                    if size < WINDOW:  # a whole question: once a text is enough for the same values
                        once = np.unique(np.c_[owner, hashes.view(np.int64), found], axis=0, return_index=True)[1]
                        place, owner, hashes, found = place[once], owner[once], hashes[once], found[once]
                    yield _rows("doc_id", keys[a + owner], place - words.first[owner], hashes, found)

    return run


def _settled(batches):
    """For each alignment: the question's windows that hold, whether values changed, and the longest run of words.

    A window does not hold if one of its values in the question stands for several in the document.
    """
    for batch in batches:
        found = batch.column("windows")
        first = np.r_[0, np.cumsum(pc.list_value_length(found).to_numpy())]
        place, asked, given = pc.list_flatten(found).flatten()
        place = place.to_numpy()
        asked, given = (pc.list_flatten(c).to_numpy().reshape(-1, WINDOW) for c in (asked, given))
        kept, rows = [], []
        for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            slot = asked[a:b] != 0
            values = np.unique(np.c_[asked[a:b][slot], given[a:b][slot]], axis=0)
            value, count = np.unique(values[:, 0], return_counts=True)
            holds = ~np.isin(asked[a:b], value[count > 1]).any(axis=1)
            if not holds.any():
                continue
            places = np.unique(place[a:b][holds])
            breaks = np.flatnonzero(np.diff(places) > WINDOW)
            runs = places[np.r_[breaks, len(places) - 1]] - places[np.r_[0, breaks + 1]] + WINDOW
            changed = bool((asked[a:b] != given[a:b])[slot].any())
            kept.append(row)
            rows.append((places, changed, int(runs.max())))
        kinds = {"places": pa.list_(pa.int64()), "changed": pa.bool_(), "run": pa.int64()}
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
        keys = ["doc_id", "item_id", "names"]
        yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(kept, pa.int64())) for k in keys), *columns], [*keys, *kinds])


def leaked(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, share: float = 0.5, run: int = RUN) -> DataFrame:
    """Documents that hold at least ``share`` of a benchmark question's windows, or ``run`` neighbouring words of it.

    ``benchmark`` has ``item_id, text``. Returns ``doc_id, item_id, coverage,
    changed``: the share of the question found, and whether values behind its
    placeholders differ. Clean documents have no row. Questions shorter than a
    window, and those that are mostly numbers, names and units, must be there as a
    whole. Null and empty texts match nothing; other columns are ignored.
    """
    work = Workspace(spark, "decontaminate")
    schema = "{} long, place long, window long, slots array<long>"
    of_items = f"{schema.format('item_id')}, size long, verbatim boolean"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    # Texts all in capitals or all in small letters show no names: they meet the questions' windows without names.
    either = [items.mapInArrow(_question_windows(n), of_items).withColumn("names", F.lit(n)) for n in (True, False)]
    items = work.store(either[0].union(either[1]))
    kinds = [tuple(k) for k in items.select("size", "verbatim").distinct().collect()]
    wanted = spark.sparkContext.broadcast(bit_filter(items, "window"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.mapInArrow(_document_windows(wanted, kinds), schema.format("doc_id"))
    asked = items.select("item_id", "names", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"))
    pairs = found.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place"))

    aligned = pairs.groupBy("doc_id", "item_id", "names", "shift").agg(F.collect_list(F.struct("item_place", "item_slots", "slots")).alias("windows"))
    aligned = aligned.mapInArrow(_settled, "doc_id long, item_id long, names boolean, places array<long>, changed boolean, run long")
    sizes = items.groupBy("item_id", "names").agg(F.count_distinct("place").alias("windows"), F.max("verbatim").alias("verbatim"))
    matches = aligned.groupBy("doc_id", "item_id", "names").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"), F.max("changed").alias("changed"), F.max("run").alias("run")
    )
    matches = matches.join(sizes, ["item_id", "names"]).withColumn("coverage", F.col("matched") / F.col("windows"))
    least = F.when(F.col("verbatim"), 1.0).otherwise(share)
    matches = matches.where((F.col("coverage") >= least) | (F.col("run") >= run))
    best = F.max(F.struct("coverage", "names", "changed")).alias("best")
    return matches.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.coverage", "best.changed")


def without_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with all their columns."""
    hits = Workspace(spark, "leaks").store(leaked(spark, documents, benchmark).select("doc_id").distinct())
    return documents.join(hits, "doc_id", "left_anti").select(*documents.columns)
