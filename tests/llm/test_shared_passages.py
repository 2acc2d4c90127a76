"""Cut texts equal those of a plain look-up of every window."""

import hashlib
import random
import re

import pytest

from stratus.llm.shared_passages import COVERS, without_shared_passages

SCHEMA = "doc_id long, text string, text_key string, first int"


def plainly(rows, size):
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows]
    first = {}
    for d, words in split:
        for i in range(len(words) - size + 1):
            if d is not None:
                key = tuple(words[i : i + size])
                first[key] = min(first.get(key, d), d)
    for d, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if d is not None and first[tuple(words[i : i + size])] < d:
                gone |= set(range(i, i + size))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield d, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()


def made_up(chance, size):
    """Texts that share passages of lengths around the limit, at any place, some more than once."""
    word = lambda: f"w{chance.randint(0, 99999)}"
    passages = [[word() for _ in range(n)] for n in (size - 1, size, size + 1, 3 * size, size)]
    passages.append(["again"] * (size + 3))
    texts = []
    for _ in range(40):
        parts = []
        for _ in range(chance.randint(1, 5)):
            parts += [word() for _ in range(chance.randint(0, 9))] + chance.choice(passages)
        texts.append(chance.choice([" ", "\n", " \t"]).join(parts))
    return texts


@pytest.mark.parametrize("size", [1, 5, 13, 50])
def test_same_as_looking_every_window_up(spark, size):
    chance = random.Random(size)
    texts = made_up(chance, size) + [None, "", " \n", "one", "É é è", " ".join(["long"] * 30_000)]
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[5] + " end", texts[-1]]
    rows = [(i * 37 % 1009, t, "clash", i) for i, t in enumerate(texts)]
    # Repeated rows, one id for two texts, and texts without an id.
    rows += [rows[7], rows[7], (rows[8][0], texts[2], "", 0), (None, texts[1], "", 0), (None, texts[1], "", 0)]
    found = without_shared_passages(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found], key=key) == sorted(plainly(rows, size), key=key)
    for r in found:
        assert r.kept is None or hashlib.sha256(r.kept.encode()).hexdigest() == r.kept_sha256


def test_empty_table(spark):
    assert without_shared_passages(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("period", COVERS)
def test_covers_have_every_distance(period):
    places = COVERS[period]
    assert {(a - b) % period for a in places for b in places} == set(range(period))
