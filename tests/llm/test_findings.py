"""Personal data, licence notices and benchmark questions in small made-up texts."""

import hashlib
import random
import re
import time

from stratus.llm import licenses, personal_data
from stratus.llm.crf import ChainField
from stratus.llm.decontaminate import leaked, without_leaks

TEXT = "doc_id long, text string"


def values(text, spans):
    return [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in spans.split(",") if s]


def test_personal_data(spark):
    # Invented addresses and numbers.
    cases = {
        "mail a.b+c@x-y.example.org, or a@b.c@d.e": [("email", "a.b+c@x-y.example.org"), ("email", "a@b.c")],
        "from 10.0.0.255 not 300.1.1.1 or 1.2.3": [("ip", "10.0.0.255")],
        "card 4111 1111 1111 1111 but page 12 of 2024": [("card", "4111 1111 1111 1111")],
        "call +1 (017) 555-7713 or (017) 555-7713!": [("phone", "+1 (017) 555-7713"), ("phone", "(017) 555-7713")],
        "write to ann(at)example.org": [("email", "ann(at)example.org")],
        "on 2024-01-15 at 12:30 it cost $12.50, version 3.0, see [1] and (2).": [],
        "": [],
        "7" * 50_000 + " " + "1 " * 5_000 + "a" * 50_000 + "@": [],
        "ask john [at] example [dot] com, or john(AT)example.org today": [("email", "john [at] example [dot] com"), ("email", "john(AT)example.org")],
        "mail ann.lee (At) mail [DOT] example [dot] org now": [("email", "ann.lee (At) mail [DOT] example [dot] org")],
        "we met (at) noon. Then we left [at] last.": [],
    }
    rows = spark.createDataFrame([*enumerate(cases), (99, None)], TEXT)
    field = personal_data.trained(spark.createDataFrame(personal_data.labelled_examples(), "text string, kind string"))
    texts = dict(enumerate(cases))
    for row in personal_data.reported(spark, rows, field).collect():
        assert values(texts.get(row.doc_id, ""), row.spans) == cases.get(texts.get(row.doc_id), [])
    masked = {r.doc_id: r.text for r in personal_data.masked(spark, rows, field).collect()}
    assert masked[2] == "card [card] but page 12 of 2024" and masked[5] == texts[5] and masked[99] is None


def test_ordinary_numbers_stay(spark):
    # Made-up sentences; the numbers in the second list are invented.
    plain = [
        "years 1914 1918 1939 1945", "parts 4471 2231 9982", "12 345 678 people", "values 10 20 30 40 50 60", "in 1999 2000 2001 and 2002 2003",
        "order 2231-9982 of 2024-01-15", "1 234 567,89 euro", "ISBN 978 3 16 148410 1", "scores 100 200 300 400", "room 204 305 406", "3 141 592 653 digits",
    ]
    personal = {
        "my card 4471 2231 9982 1234 expired": "4471 2231 9982 1234", "tel 55 12 34 56 78": "55 12 34 56 78", "Call me: 017 555 7713.": "017 555 7713",
        "030/1234567 is the office": "030/1234567",
    }
    rows = spark.createDataFrame(list(enumerate([*plain, *personal])), TEXT)
    found = {r.doc_id: r.text for r in personal_data.masked(spark, rows).collect()}
    assert [found[i] for i in range(len(plain))] == plain
    for i, (text, value) in enumerate(personal.items(), len(plain)):
        assert re.sub(r"\[\w+\]", "*", found[i]) == text.replace(value, "*")


def plain_patterns(text):
    """The well-formed values, by one plain search for each kind."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, fits)) in enumerate(kinds.items()) for m in re.finditer(p, text) if fits(m[0])]
    return [s for *_, s in sorted(found)]


def test_counts_and_digest_of_well_formed_values(spark):
    chance = random.Random(4)
    pieces = ["a.b", "@", "x-y.org", ".", " ", "+", "4111 1111 1111 1111", "10.0.0.1", "256", "7", "12 ", "(", ")", "é", "-", "+49 30 1234567"]
    texts = ["".join(chance.choices(pieces, k=chance.randint(0, 12))) for _ in range(3000)] + [None]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "again")], f"{TEXT}, spans string")
    found = personal_data.reported(spark, rows).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        want = plain_patterns(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in want) for k in personal_data.KINDS]
    assert personal_data.reported(spark, rows.limit(0)).count() == 0


def test_time_grows_with_the_text_alone():
    started = time.monotonic()
    assert len(personal_data.patterned("@a.b" * 2_500_000)) == 1_250_000
    assert personal_data.patterned("@a.b " * 2_000_000) == []
    assert time.monotonic() - started < 120


def test_field_on_held_out_examples(spark):
    field = personal_data.trained(spark.createDataFrame(personal_data.labelled_examples(), "text string, kind string"))
    assert isinstance(field, ChainField)
    right = 0
    held_out = personal_data.labelled_examples(400, seed=11)
    for text, kind in held_out:
        found = {k for k, *_ in next(personal_data.Finder(field)([text]))[1]}
        right += found == ({kind} if kind else set())
    assert right >= 0.95 * len(held_out)


def test_license_notices(spark):
    mit = dict(licenses.NOTICES[::-1])["MIT"]
    texts = ["é x " + mit + " y", "released  under\nthe MIT license", "a license to print money", "", None, (mit + "\n") * 3, licenses.NOTICES[1][1].replace("publish", "sell")]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "MIT"), (5, "MIT"), (5, "MIT"), (5, "MIT"), (6, "MIT")]
    first = next(r for r in found if r.doc_id == 0)
    assert texts[0][first.start : first.end] == mit and first.coverage == 1


def test_benchmark_questions(spark):
    question = "A farmer named Tom has 12 apples and gives 5 apples to his sister Ann, how many apples does Tom keep after 3 days?"
    changed = question.replace("Tom", "Bob").replace("12", "19").replace("Ann", "Eve").replace("days", "weeks")
    inconsistent = "A farmer named Bob has 19 apples and gives 7 apples to his sister Bob, how many apples does Joe keep after 9 weeks?"
    texts = [f"x y z. {changed} bla", inconsistent, None, "", question, "1 2 3 4 5 6 7 8 9 " * 9, "Some other words that nobody asked about in any test at all.", f"ÉTÉ! {question.upper()}!! été"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"{TEXT}, item_id string")
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.changed) for r in leaked(spark, documents, benchmark).collect()) == [(0, 1, True), (4, 1, False), (7, 1, False)]
    assert sorted(r.doc_id for r in without_leaks(spark, documents, benchmark).collect()) == [1, 2, 3, 5, 6]
    assert leaked(spark, documents.limit(0), benchmark).count() == leaked(spark, documents, benchmark.limit(0)).count() == 0


def test_long_quote_from_a_longer_question(spark):
    # Made-up question of 59 words.
    question = " ".join("abcdefghijklmnopqrstuvwxyz"[i % 26] * 2 + "abcdefghijklmnopqrstuvwxyz"[i // 3] for i in range(59))
    words = question.split()
    texts = [" ".join(["so", *words[a:b], "and", "on"]) for a, b in [(10, 42), (0, 12)]]
    documents = spark.createDataFrame([*enumerate(texts)], TEXT)
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = leaked(spark, documents, benchmark).collect()
    assert [(r.doc_id, r.coverage, r.changed) for r in found] == [(0, 25 / 52, False)]
    assert [r.doc_id for r in without_leaks(spark, documents, benchmark).collect()] == [1]


def test_changed_values_may_repeat(spark):
    question = "Our farmer has 12 apples in the old barn and gives 5 apples to his neighbour before the rain comes"
    texts = [question.replace("12", "5"), question.replace("12", "8").replace("5", "8")]
    documents = spark.createDataFrame([*enumerate(texts)], TEXT)
    found = leaked(spark, documents, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.coverage, r.changed) for r in found) == [(0, 1, True), (1, 1, True)]


def test_names_of_any_alphabet_and_number_words_may_change(spark):
    questions = [
        "In the market of the old town Élodie sold Émile a basket of pears while the friend of Óscar waited",
        "A baker packs twelve rolls in each of the bags and sells them before noon, how many rolls are in forty bags?",
    ]
    texts = [questions[0].replace("Élodie", "Zoé").replace("Émile", "Łukasz").replace("Óscar", "Дарья"),
             questions[1].replace("twelve", "thirty").replace("forty", "16"), questions[0].replace("basket", "crate").replace("town", "city").replace("friend", "aunt")]
    documents = spark.createDataFrame([*enumerate(texts)], TEXT)
    found = leaked(spark, documents, spark.createDataFrame([*enumerate(questions)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, True), (1, 1, True)]


def test_questions_without_a_usable_window(spark):
    questions = ["What is the capital of France?", "Who is Tom?", "Add 1 2 3 4 5 6 7 8 and 9", "", None]
    texts = ["He asked: what is the capital of France? Paris.", "Then what is the capital of Spain?", "So who is Tom? Nobody knows.", "So who is Ann?",
             "Now add 1 2 3 4 5 6 7 8 and 9 to it", "Now add 1 2 3 4 5 6 7 8 and 7 to it", "WHAT IS THE CAPITAL OF FRANCE", "What is the capital", "", None]
    documents = spark.createDataFrame([*enumerate(texts)], TEXT)
    found = leaked(spark, documents, spark.createDataFrame([*enumerate(questions)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, False), (1, 0, True), (2, 1, False), (4, 2, False), (6, 0, False)]


def test_licences_with_similar_names(spark):
    work = "This work is licensed under"
    texts = {
        f"{work} the GNU Affero General Public License, version 3.": "AGPL-3.0",
        f"{work} the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        f"{work} the GNU General Public License, version 3.": "GPL-3.0",
        f"{work} the GNU General Public License (GPL) v2.0": "GPL-2.0",
        f"{work} the GNU General Public License.": "GPL",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under CC BY-ND 3.0.": "CC-BY-ND-3.0",
        "See the BSD 3-Clause License for more.": "BSD-3-Clause",
        "Mozilla Public License 2.0": "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "It is licensed under GPLv3.": "GPL-3.0",
        "under the Eclipse Public License v2.0": "EPL-2.0",
        "Boost Software License, Version 1.0": "BSL-1.0",
        "European Union Public Licence 1.2": "EUPL-1.2",
        "CC0 1.0 Universal": "CC0-1.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3": "GPL",
    }
    found = licenses.license_notices(spark.createDataFrame([*enumerate(texts)], TEXT)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [*enumerate(texts.values())]
