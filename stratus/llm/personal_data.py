"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Well-formed values are found by pattern. A conditional random field over word
shapes then adds values written in other ways: phone numbers without a country
code, addresses with ``(at)``, numbers grouped unusually. It only looks at runs
of words that hold a digit, an ``@`` or a bracketed ``at`` or ``dot``, and at the
words that such a bracket stands between, so prose without them is never marked.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.crf import ChainField

KINDS = ["email", "ip", "card", "phone"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@(\[{]")
_MARK = re.compile(r"[0-9@]|[(\[{](?i:at|dot)[)\]}]")
_JOINT = re.compile(r"[(\[{](?i:at|dot)[)\]}]")
_JOINT_LAST = re.compile(r"[(\[{](?i:at|dot)[)\]}]$")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_AT = re.compile(r"[(\[{](?i:at)[)\]}]")
_DOT = re.compile(r"[(\[{](?i:dot)[)\]}]")

Span = tuple[str, int, int]


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of neighbouring words that each hold a digit, an ``@`` or a bracketed ``at`` or ``dot``.

    A word that begins or ends with such a bracket brings the word on that side with it.
    """
    run: list[tuple[int, int]] = []
    before, joins = None, False
    for word in _WORD.finditer(text):
        a, b = span = word.span()
        if _MARK.search(text, a, b):
            if not run and before and _JOINT.match(text, a, b):
                run.append(before)
            run.append(span)
            joins = text[b - 1] in ")]}" and bool(_JOINT_LAST.search(text, a, b))
        elif joins:
            run.append(span)
            joins = False
        elif run:
            yield run
            run = []
        before = span
    if run:
        yield run


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def patterned(text: str) -> list[Span]:
    """Well-formed values, leftmost and non-overlapping for each kind."""
    found: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return found


def shape(word: str) -> list[str]:
    """Features of a word: its outline, its number of digits and its separators."""
    core = word.strip("\"'.,;:!?")
    digits = sum(c in "0123456789" for c in core)
    outline = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "0", _DOT.sub("<dot>", _AT.sub("<at>", core))))
    exact = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", core))
    features = [f"outline={outline}", f"digits={digits}", f"exact={exact}"]
    features += [f"has={name}" for name, there in (("at", _AT.search(core) or "@" in core), ("dot", _DOT.search(core)), ("letters", re.search(r"[^\W\d_]", core))) if there]
    return features


def in_context(shapes: list[list[str]]) -> list[list[str]]:
    """Each word's features with the outlines of its neighbours."""
    edge = ["edge"]
    around = [edge, *shapes, edge]
    return [[*w, f"before:{a[0]}", f"after:{b[0]}"] for a, w, b in zip(around, shapes, around[2:], strict=False)]


def labelled_examples(rows: int = 600, seed: int = 7) -> list[tuple[str, str]]:
    """A small labelled table ``(text, kind)``: number-like runs of words, each wholly of one kind or of none.

    ``0`` in a form stands for a digit, ``O`` for a zero and ``a`` for a short
    word; card numbers get a right check digit. The forms are made up, not taken
    from real people.
    """
    forms = {
        "phone": ["(000) 000-0000", "000-000-0000", "000 000 0000", "O000 0000000", "000.000.0000", "+00 00 0000 0000", "O0 00 00 00 00", "0000/0000000", "(0000) 000000", "+0 (000) 000-0000"],
        "email": ["a(at)a.a", "a[at]a[dot]a", "a(at)a(dot)a", "a.a[at]a.a", "a00(at)a.a", "a00@a.a", "a.00@a0.a.a", "a@a", "a [at] a [dot] a", "a (at) a.a", "a.a [at] a [dot] a [dot] a", "a00 (at) a (dot) a", "a[at] a [dot]a"],
        "card": ["0000 0000 0000 0000", "0000-0000-0000-0000", "0000000000000000", "0000.0000.0000.0000", "0000 000000 00000"],
        "ip": ["000.000.000.000", "00.00.00.000", "000.00.0.0:0000", "0.0.0.0"],
        "": ["0", "00", "000", "0000", "00000", "0000-00-00", "00.00.0000", "00:00", "0.0", "0.0.0", "0,000.00", "$00.00", "00%", "0000-0000", "a00", "00a0a00a000a00a0", '"00a0a0000a0a00a0a00"', "a0a0a0a0a000a0a", "00 00", "0000 0000", "0 0 0", "0000, 0000", "00/00/0000", "000,000", "v0.0.0", "00000-0000", "@a", "00th", "000-00", "0000000", "a (at) 00:00", "a (at) 0.00", "a [at] a"],
    }
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcdefghilmnoprstuw") for _ in range(chance.randint(2, 6)))
    found = []
    for i in range(rows):
        kind = chance.choice(["phone", "email", "card", "ip", "", "", "", ""])
        form = chance.choice(forms[kind])
        keep = re.compile(r"[(\[{](?:at|dot)[)\]}]|a|0")
        text = keep.sub(lambda m: {"a": word, "0": lambda: str(chance.randint(0, 9))}.get(m.group(), m.group)(), form)
        if kind == "phone":
            text = text.replace("O", "0")
        if kind == "card":
            text = next(t for t in (text[:-1] + d for d in "0123456789") if _luhn(re.sub("[^0-9]", "", t)))
        found.append((text + chance.choice(["", "", ".", ",", "!!"]), kind))
    return found


def trained(labelled: DataFrame, rows: int = 5000) -> ChainField:
    """Fit the field to a small table ``text, kind``; at most ``rows`` of them are taken."""
    sequences = []
    for text, kind in labelled.select("text", "kind").limit(rows).collect():
        words = in_context([shape(w) for w in _WORD.findall(text)])
        sequences.append((words, [KINDS.index(kind) + 1 if kind else 0] * len(words)))
    return ChainField.train(sequences, ["", *KINDS])


class Finder:
    """Finds all personal data of a batch of texts; keeps the scores of shapes it has met."""

    def __init__(self, field: ChainField):
        self.field, self.known = field, {}

    def __call__(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """For each text, its patterned spans and all spans, in order."""
        hinted = [bool(_HINT.search(t)) for t in texts]
        base = [patterned(t) if h else [] for t, h in zip(texts, hinted, strict=True)]
        owner, words, first, lengths = [], [], [], []
        scores = []
        for i, text in enumerate(texts):
            for spans in _runs(text) if hinted[i] else ():
                first.append(len(words))
                lengths.append(len(spans))
                words += spans
                owner += [i] * len(spans)
                for features in in_context([shape(text[a:b]) for a, b in spans]):
                    key = tuple(features)
                    score = self.known.get(key)
                    if score is None:
                        score = self.field.score(features)
                        # Shapes of very long words are not worth their memory.
                        if sum(map(len, features)) <= 500:
                            if len(self.known) > 200_000:
                                self.known = {}
                            self.known[key] = score
                    scores.append(score)
        added: dict[int, list[Span]] = {}
        if words:
            first, lengths = np.array(first), np.array(lengths)
            labels = self.field.decode(np.array(scores), first, lengths).tolist()
            starts = set(first.tolist())
            for j, (label, i, (a, b)) in enumerate(zip(labels, owner, words, strict=True)):
                if label and j not in starts and labels[j - 1] == label:
                    kind, start, _ = added[i][-1]
                    added[i][-1] = (kind, start, b)
                elif label:
                    added.setdefault(i, []).append((KINDS[label - 1], a, b))
        for i, text in enumerate(texts):
            more = [s for s in (_trimmed(text, s) for s in added.get(i, ())) if _plausible(text, s) and not any(s[1] < b and a < s[2] for _, a, b in base[i])]
            order = lambda s: (s[1], KINDS.index(s[0]))
            yield sorted(base[i], key=order), sorted(base[i] + more, key=order)


def _trimmed(text: str, span: Span) -> Span:
    """Without punctuation around the value."""
    kind, a, b = span
    value = text[a:b]
    end = len(value.rstrip("\"'.,;:!?%&*#$|")) if kind != "email" else len(value.rstrip("\"'.,;:!?%&*#$|)]"))
    return kind, a + len(value) - len(value.lstrip("\"'.,;:!?|")), a + end


#: Words that tell what the number after them is, in the languages of most texts met so far.
CARD_WORDS = ["card", "visa", "mastercard", "amex", "karte", "kreditkarte", "carte", "tarjeta"]
PHONE_WORDS = ["phone", "telephone", "tel", "call", "mobile", "cell", "fax", "dial", "text", "telefon", "handy", "téléphone", "appelez", "teléfono", "móvil", "llame"]
_LETTERS = re.compile(r"[^\W\d_]+")
#: How phone numbers are written and other numbers hardly are: with a dialling prefix, a bracketed or slashed area code, or in groups of 3, 3 and 4.
_DIALLED = re.compile(r"\+.*|0[0-9]+[ /.-].*|0[0-9]+|\(.*|[0-9]+/[0-9]+|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}", re.S)


def _named(text: str, start: int, words: list[str]) -> bool:
    """Whether one of the last three words before ``start`` is among ``words``."""
    return any(w.lower() in words for w in _LETTERS.findall(text, max(0, start - 40), start)[-3:])


def _plausible(text: str, span: Span) -> bool:
    """Whether a value is more than its shape.

    An address names both its parts. A number has as many digits as its kind has;
    a card number has a right check digit or a card word before it; a phone
    number is written like one or has a word for it before it. So years, counts,
    part numbers and grouped thousands stay what they are.
    """
    value = text[span[1] : span[2]]
    digits = "".join(c for c in value if c in "0123456789")
    if span[0] == "email":
        return bool(re.search(r"\w\W*(?:@|[(\[{](?i:at)[)\]}])\W*\w.*(?:\.|[(\[{](?i:dot)[)\]}])\W*\w", value, re.S))
    if re.search(r"[^\W\d_]", value):
        return False
    low, high = {"phone": (7, 15), "card": (12, 19), "ip": (4, 12)}[span[0]]
    if not low <= len(digits) <= high:
        return False
    if span[0] == "card":
        return _luhn(digits) or _named(text, span[1], CARD_WORDS)
    if span[0] == "phone":
        return bool(_DIALLED.fullmatch(value)) or _named(text, span[1], PHONE_WORDS)
    return len(re.findall(r"[0-9]+", value)) >= 4


def _digest(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _report(field: ChainField):
    def run(batches):
        finder = Finder(field)
        for batch in batches:
            found = list(finder([t or "" for t in batch.column("text").to_pylist()]))
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            hashes = pa.array([hashlib.sha256(_digest(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([_digest(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, hashes, spans], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return run


def _field(spark: SparkSession) -> ChainField:
    return trained(spark.createDataFrame(labelled_examples(), "text string, kind string"))


def reported(spark: SparkSession, documents: DataFrame, field: ChainField | None = None) -> DataFrame:
    """Where each text has personal data.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``:
    counts and digest of the patterned values, and all values as
    ``kind:start:end`` in characters. A null text counts as empty; repeated rows
    are reported each, other columns are ignored.
    """
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(_report(field or _field(spark)), f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def _mask(field: ChainField, place: int):
    def run(batches):
        finder = Finder(field)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            out = []
            for text, (_, spans) in zip(texts, finder([t or "" for t in texts]), strict=True):
                parts, last = [], 0
                for kind, a, b in spans:
                    if b > last:
                        parts += [text[last : max(a, last)], f"[{kind}]" if a >= last else ""]
                        last = b
                out.append(None if text is None else "".join(parts) + text[last:])
            yield batch.set_column(place, batch.schema.field(place).name, pa.array(out, batch.schema.field(place).type))

    return run


def masked(spark: SparkSession, documents: DataFrame, field: ChainField | None = None) -> DataFrame:
    """The documents with every value of personal data replaced by its kind, as ``[email]``.

    All columns stay; texts without personal data, and null texts, stay as they are.
    """
    return documents.mapInArrow(_mask(field or _field(spark), documents.columns.index("text")), documents.schema)
