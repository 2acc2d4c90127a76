"""Near words and forms equal those found by comparing every pair of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stratus.llm import spelling
from stratus.llm.spelling import LEVELS, Spellings, one_letter_apart, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(texts, least, often, ratio):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= least)
    counts = {w: n for w, n in counts.items() if n >= often}
    forms, found = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= ratio * n else None
        found[word] = [n, len(others), counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, *found[word]


def changed(chance, word):
    at, letter = chance.randrange(max(1, len(word) - 1)), chance.choice("abeÉéÿ")
    return word[:at] + chance.choice([letter, "", letter + word[at]]) + word[at + 1 :] if len(word) > 1 else word


def made_up(chance):
    """Made-up words, many of the same few letters, with misspellings of misspellings."""
    words = ["".join(chance.choices("abcdeno", k=chance.randint(3, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "x" * 500, "x" * 501]
    texts, weight = [None, "", "12 ÀÉÈ-ÀÉÈ"], 125
    while weight:
        texts += [" ".join(words).title()] * weight
        words, weight = [changed(chance, w) for w in words * 2], weight // 5
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize("small_tasks", [False, True])
def test_same_as_comparing_every_pair(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(spelling, "NODE_WORDS", 3)
    texts = made_up(random.Random(5))
    table = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n int, near string")
    found = spelling_variants(spark, table, min_length=4, min_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(plainly(texts, 4, 2, 3))


def test_pairs_are_checked_by_letter():
    chance = random.Random(1)
    pairs = []
    for _ in range(5000):
        a = "".join(chance.choices("ab", k=chance.randint(1, 7)))
        b = "".join(chance.choices("ab", k=len(a) + chance.randint(0, 1)))
        pairs.append((a, b))
    sides = [Spellings([w.encode() for w in side], end=0) for side in zip(*pairs, strict=True)]
    every = np.arange(len(pairs))
    found = one_letter_apart(sides[0], every, sides[1], every)
    assert sorted(found.tolist()) == [i for i, (a, b) in enumerate(pairs) if near(a, b)]


def test_every_letter_has_one_level():
    letters = "".join(LEVELS)
    assert len(letters) == len(set(letters))


def test_no_words(spark):
    assert spelling_variants(spark, spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
    assert spelling_variants(spark, spark.createDataFrame([], "text string")).count() == 0
