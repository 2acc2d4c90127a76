"""Quality rules: one table of thresholds, compiled into one projection of built-in functions.

Every measure of a text comes from its words, its lines and the hashes of its
word windows, which are built once a row. Rows never move between tasks and no
user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words, and those that count as symbols.
GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8

#: Very frequent words of English, German, French and Spanish prose.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "was", "for", "that", "with", "on", "as", "by", "are", "this", "it",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "für", "nicht", "ein", "eine", "im", "sich", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "est", "pour", "dans", "qui", "sur",
    "el", "los", "las", "y", "en", "una", "del", "se", "por", "con", "para", "su", "no",
]


@dataclass(frozen=True)
class Rule:
    """A text fails when ``100 * measure`` is above (or below) ``percent`` times ``of``, or times one."""

    measure: str
    fails: str
    percent: int
    of: str | None = None

    def failed(self) -> Column:
        bound = self.percent * (F.col(self.of) if self.of else F.lit(1))
        return 100 * F.col(self.measure) > bound if self.fails == "above" else 100 * F.col(self.measure) < bound


#: Texts that no corpus keeps, whatever its other rules.
BASE_RULES = [
    Rule("n_words", "below", 2000),
    Rule("n_repeat_words", "above", 30, "n_words"),
]

#: Prose has words of ordinary length, few symbols, few repeated lines, little emphasis and some stop words.
RULES = [
    Rule("word_chars", "above", 2000, "n_words"),
    Rule("word_chars", "below", 200, "n_words"),
    Rule("n_symbols", "above", 10, "n_words"),
    Rule("n_exclamations", "above", 30, "n_words"),
    Rule("n_dup_lines", "above", 40, "n_lines"),
    Rule("n_echoes", "above", 40, "n_words"),
    Rule("n_stop_words", "below", 2, "n_words"),
]


def _any(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a | b, (rule.failed() for rule in rules))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and calls it ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _repeated_words() -> Column:
    """Words covered by windows that occur twice or more.

    Windows are sorted as (hash, position), so equal ones are neighbours. The
    positions found are sorted again, and each covers the words from there to
    the next one, at most a window. A text without equal windows skips this.
    """
    pairs = "array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))"
    twice = "filter(s, (x, j) -> x.h = get(s, j - 1).h or x.h = get(s, j + 1).h)"
    covered = f"""
        aggregate(
          array_sort(transform({_let(pairs, "s", twice)}, x -> x.i)),
          named_struct('covered', 0, 'last', -{WINDOW}),
          (a, i) -> named_struct('covered', a.covered + least({WINDOW}, i - a.last), 'last', i),
          a -> a.covered)"""
    # The first position adds a whole window, each later one the words that it newly covers.
    return F.expr(f"if(size(array_distinct(windows)) = size(windows), 0, {covered})").cast("long")


def judged(documents: DataFrame) -> DataFrame:
    """``document, quality``: every row as it is, beside its measures and verdicts.

    ``quality`` holds the long measures that the rules name, ``base_failed`` and
    ``kept``. A null text counts as empty: it has no words and is not kept.
    Any other columns may be present and stay in ``document`` untouched.
    """
    text = F.col("text")
    rows = documents.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "document",
        "text",
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, GAPS, "") != "").alias("lines"),
    )
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    hashes = "transform(words, w -> xxhash64(w))"
    window = f"transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64(slice(w, i + 1, {WINDOW})))"
    rows = rows.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        (F.length(text) - _count(text, GAPS)).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        _count(text, "!").cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(stop).cast("long").alias("n_stop_words"),
        F.expr("size(filter(words, (w, i) -> w = get(words, i - 1)))").cast("long").alias("n_echoes"),
        F.expr(f"if(size(words) < {WINDOW}, array(), {_let(hashes, 'w', window)})").alias("windows"),
    )
    rows = rows.withColumn("n_repeat_words", _repeated_words()).drop("windows")
    rows = rows.withColumn("base_failed", _any(BASE_RULES))
    rows = rows.withColumn("kept", ~(F.col("base_failed") | _any(RULES)))
    # A filter can't cross a generator: otherwise it would repeat every measure beneath the projections.
    return rows.select("document", F.explode(F.array(F.struct(*rows.columns[1:]))).alias("quality"))


def kept_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return judged(documents).where("quality.kept").select("document.*")
