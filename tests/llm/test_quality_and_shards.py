"""Quality measures against a plain count, and the laws that shards keep."""

import re
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from stratus.llm.quality import judged, kept_documents
from stratus.llm.sharding import sharded

TEXTS = [
    None, "", " \n\t ", "a b c d e f g h " * 5, "x\nx\n x\nx\ty\n", "q w e r t y u i q w e r t y u i o p a s d",
    " ".join(map(str, range(30))) * 2, "a " * 9, "é ß\x0b# *$%&|<>\u00a0x", "the man of the house was in the garden and saw that it is good for him to be there with them by noon",
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures(spark):
    rows = spark.createDataFrame([(i, t, 1, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, quality string")
    for row in judged(rows).collect():
        q = row.quality
        found = q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed
        assert found == measures(row.document.text)
    kept = kept_documents(rows)
    assert kept.columns == rows.columns and [r.doc_id for r in kept.collect()] == [len(TEXTS) - 1]


def test_no_python_in_the_plan(spark):
    rows = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = judged(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def smallest_capacity(sizes, shards):
    """The least largest run over every way to cut ``sizes`` into contiguous runs."""
    ways = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes)), strict=True)) for cut in ways)


def test_shards_are_the_best_contiguous_cut(spark):
    texts = ["x" * n for n in (5, 50, 3, 70, 8, 20, 31, 2)] + ["x" * 20] * 4 + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharded(spark, rows, shards=3).collect()
    hashes = {r.doc_id: r.h for r in rows.selectExpr("doc_id", "xxhash64(coalesce(text, '')) h").collect()}
    groups = Counter()
    for r in found:
        groups[hashes[r.doc_id]] += r["size"]
    loads = Counter()
    for r in found:
        loads[r.shard] += r["size"]
    assert max(loads.values()) == smallest_capacity([groups[h] for h in sorted(groups)], 3)
    for text in {"x" * 20, ""}:
        assert len({r.shard for r in found if (texts[r.doc_id] or "") == text}) == 1
    for shard in loads:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


@pytest.mark.parametrize("texts,rows", [([], 0), ([None], 1), (["same"] * 6, 6)])
def test_small_tables(spark, texts, rows):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sharded(spark, table).count() == rows
