"""Runnable corpus jobs: each reads its tables from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, decontaminate, licenses, near_copies, personal_data, quality, shared_passages, sharding, urls
from stratus.llm.token_store import TokenStore

#: Pages to take or leave whatever their host's reputation.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids, then look each document up and read its ids back."""
    documents = _table(spark, folder, "documents")
    return TokenStore.write(spark, documents, _vocabulary("byte_bpe_50k.json")).read(documents)


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to (four words, 0.85)."""
    return near_copies.near_copy_groups(spark, _table(spark, folder, "documents"), words=4, num=85, den=100)


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    return sharding.sharded(spark, _table(spark, folder, "documents"), shards=16)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality.judged(_table(spark, folder, "documents"))
    return judged.select("document.doc_id", *(f"quality.{m}" for m in measures))


def round_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the text decoded from them."""
    return bpe.round_trips(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has e-mail or IP addresses, card or phone numbers."""
    return personal_data.reported(spark, _table(spark, folder, "documents"))


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also one with changed numbers, names or units."""
    return decontaminate.leaked(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict, by the rules and by the labels that its host's pages have.

    A label belongs to the page of the same number; it is bad for low quality or toxic text.
    """
    labels = _table(spark, folder, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return urls.judged_pages(spark, _table(spark, folder, "pages"), outcomes, URL_RULES)


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document, with its coverage and place."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def shared_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document other documents have before it, in passages of 13 words or more."""
    found = shared_passages.without_shared_passages(spark, _table(spark, folder, "documents"), words=13)
    return found.drop("kept")
