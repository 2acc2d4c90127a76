"""Token ids equal those of the public libraries, and every text survives the round trip."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from stratus.llm import bpe
from stratus.llm.textbatch import Words, utf8
from stratus.llm.token_store import LevelHash, TokenStore
from stratus.llm.tokens import PATTERN, Encoder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, TOKENIZER = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/byte_bpe_50k.json"
ODD = [
    None, "", "'", "''s", "it's 'sam we'll 'll'd  x", " \n a\n\nb  ", "a" * 5000, "ab" * 300 + " " * 700 + "!" * 400,
    "日本語テキスト" * 100, "\x1c\x85 x", "<|endoftext|>", "naïve café\u00a0x",
]


def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_encode_as_in_the_library():
    chance, known = random.Random(3), reference()
    texts = ["".join(chance.choices("ab 'stremvld\n\t  é中1²!…\U0001f600AB\u00a0", k=chance.randint(0, 60))) for _ in range(4000)]
    merges = bpe.merges(RANKS)
    for text, ids in zip(texts, Encoder(merges.encode)(texts), strict=True):
        assert ids.tolist() == known.encode_ordinary(text)
        assert merges.decode(ids) == text.encode()


def test_regular_long_words_keep_ids_of_their_own():
    """Such a pair shares every hash that is a polynomial modulo a power of two."""
    turn = str.maketrans("ab", "ba")
    word = "a"
    while len(word) < 2048:
        word += word.translate(turn)
    other, known = word.translate(turn), reference()
    found = Encoder(bpe.merges(RANKS).encode)([word, other, f"{word} {other}"])
    assert [f.tolist() for f in found] == [known.encode_ordinary(t) for t in (word, other, f"{word} {other}")]
    data, offsets = utf8(pa.array([word, other, word + "\n" * 300]))
    hashes = Words(data, offsets).hashes()
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]


def test_round_trips(spark):
    known = reference()
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    for row in bpe.round_trips(rows, RANKS).collect():
        text = ODD[row.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert row[1:] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode()))
    for row in bpe.encoded(rows, RANKS).collect():
        assert row.token_ids == known.encode_ordinary(row.text or "")


def test_store_finds_every_document(spark):
    rows = [(i * 31 % 101, t) for i, t in enumerate(ODD * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    store = TokenStore.write(spark, table, TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, store.read(table).collect())) == want
    strangers = spark.range(1000, 3000).withColumnRenamed("id", "doc_id")
    assert store.find(strangers).count() == 0
    assert TokenStore.write(spark, table.limit(0), TOKENIZER).read(table).count() == 0


def test_store_keeps_rows_that_share_a_key(spark):
    rows = [(1, "one"), (2, "two words"), (2, "two words"), (2, "and two other words"), (None, "no key"), (None, None), (3, "three")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    store = TokenStore.write(spark, table, TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER)
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, store.read(table).collect()), key=lambda r: r[1]) == want
    assert store.find(table.where("doc_id = 2")).count() == 3 and store.find(table.where("doc_id is null")).count() == 2


def test_hash_is_minimal_and_perfect():
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64)
        assert sorted(LevelHash.of(keys).slots(keys).tolist()) == list(range(size))
