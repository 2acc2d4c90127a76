"""Roots and proofs equal those of a tree built plainly, level by level."""

from hashlib import sha256

import pytest

from stratus.llm.manifest import Manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, place string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, place):
    for nodes in tree[:-1]:
        if place ^ 1 < len(nodes):
            yield nodes[place ^ 1]
        place //= 2


def plainly(rows):
    langs = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf(r) for r in sorted((r for r in rows if r[2] == g), key=lambda r: r[0])]) for g in langs]
    top = levels([t[-1][0] for t in trees])
    for i, tree in enumerate(trees):
        for place, node in enumerate(tree[0]):
            yield node, tree[-1][0], top[-1][0], h(*siblings(tree, place), *siblings(top, i))


def documents(sizes):
    rows, number = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            number += 7
            text = [None, "", "é" * 5, "many words " * 2000, f"text {i}"][i % 5]
            rows.append((number % 1009, None if i % 3 else "web", lang, None if i % 4 == 0 else i, text, 1, "clash"))
    return rows


@pytest.mark.parametrize("block_levels", [2, 12])
@pytest.mark.parametrize("sizes", [{"en": 37, "": 1, None: 6, "é": 17, "z": 4}, {"en": 1}, {"de": 64, "en": 65}])
def test_same_as_a_plain_tree(spark, sizes, block_levels):
    rows = documents(sizes)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = Manifest.write(spark, table, block_levels=block_levels)
    found = kept.verified(table, with_siblings=True).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == sorted(plainly(rows))
    assert all(r.verified and r.folded_root == kept.root() and h(*r.siblings) == r.proof_sha256 for r in found)


@pytest.mark.parametrize("block_levels", [3, 12])
def test_few_documents_of_many(spark, block_levels):
    rows = documents({"en": 50, "fr": 21})
    table = spark.createDataFrame(rows, SCHEMA)
    # Made-up damage: one text changed, one document that was never there.
    received = [rows[3], (*rows[20][:4], "changed", 1, ""), rows[60], (5000, "web", "en", 1, "stranger", 1, ""), rows[3]]
    found = Manifest.write(spark, table, block_levels=block_levels).verified(spark.createDataFrame(received, SCHEMA)).collect()
    plain = {p[0]: p for p in plainly(rows)}
    assert sorted((r.doc_id, r.verified) for r in found) == sorted([(rows[3][0], True)] * 2 + [(rows[20][0], False), (rows[60][0], True), (5000, False)])
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == plain.get(r.leaf, (None,) * 4)
    assert {r.leaf for r in found if r.doc_id == rows[20][0]} == {leaf(rows[20])}


def test_shared_and_missing_ids(spark):
    rows = [(1, None, "en", 1, "a", 0, ""), (1, None, "en", 1, "b", 0, ""), (1, None, "en", 1, "b", 0, ""), (None, None, None, None, None, 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    kept = Manifest.write(spark, table)
    assert [r.verified for r in kept.verified(table).collect()] == [True] * 4
    changed = spark.createDataFrame([(None, None, None, 3, None, 0, "")], SCHEMA)
    assert [(r.leaf, r.verified) for r in kept.verified(changed).collect()] == [(None, False)]


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    kept = Manifest.write(spark, table)
    assert kept.root() is None and kept.verified(table).count() == 0
