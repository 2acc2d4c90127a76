"""The parity join finds exactly the links that comparing every pair finds."""

import random
import re

import pytest

from stratus.llm.near_copies import _asked_sets, near_copy_groups, without_near_copies

SCHEMA = "doc_id long, text string, set_key string, parity int"


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, num, den):
    sets = {doc_id: shingle_set(text, size) for doc_id, text, *_ in rows}
    name = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and den * both >= num * len(sets[a] | sets[b]) and name[a] != name[b]:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    return {d: (len(s), name[d]) for d, s in sets.items()}


def family(chance, words, copies, edits):
    """Made-up texts: one of random words, and copies of it with some words changed."""
    base = [f"w{chance.randint(0, 5000)}" for _ in range(words)]
    for _ in range(copies):
        copy = list(base)
        for _ in range(chance.randint(0, edits)):
            copy[chance.randrange(words)] = f"x{chance.randint(0, 9999)}"
        yield " ".join(copy)


@pytest.mark.parametrize("size,num,den", [(4, 85, 100), (5, 80, 100)])
def test_same_groups_as_every_pair(spark, size, num, den):
    chance = random.Random(size)
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO\twords\n", "é É", "É é", "A b c d e f g", "a b c d e f h"]
    for words, copies, edits in [(300, 25, 6), (40, 12, 2), (900, 6, 20), (12, 8, 1)]:
        texts += family(chance, words, copies, edits)
    texts += [texts[-1]] * 5
    rows = [(i * 7 % 997, t, "clash", i) for i, t in enumerate(texts)]
    found = near_copy_groups(spark, spark.createDataFrame(rows, SCHEMA), size, num, den).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, num, den)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(5, text, "a", 1), (3, text + " more", "b", 2), (9, "other text of a few words", "c", 3), (1, None, "d", 4)]
    kept = without_near_copies(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 9]
    assert kept.columns == ["doc_id", "text", "set_key", "parity"]


def test_empty_table(spark):
    assert near_copy_groups(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_a_group_stays_whatever_the_ids(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, first), (5, first), (None, first), (None, second), (None, second + " more"), (7, third), (7, "other text of a few words")]
    kept = without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {(r.doc_id, r.text[:2]) for r in kept} == {(5, "a0"), (None, "b0"), (7, "c0"), (7, "ot")}


def test_only_asked_sets_are_taken_whatever_the_partition(spark):
    ids = [(part << 33) + row for part in range(20) for row in range(10)]  # as Spark numbers rows
    texts = spark.createDataFrame([(i, f"text of row {i}") for i in ids], "doc_id long, text string")
    asked = spark.createDataFrame([(i,) for i in ids[:10]], "node long")
    assert sorted(r.node for r in _asked_sets(texts, asked, 5).collect()) == ids[:10]
