"""Quality rules as weak supervision.

Each rule votes for or against a document, or abstains.  Which votes can be
trusted is learned from how they agree: expectation-maximisation over the
counts of vote patterns estimates how often each rule gives each vote to good
and to bad documents.  A document stays if its posterior quality is at least a
half.  So one vote against is enough from a rule that otherwise agrees with the
others, but not from one that stands alone.  Every kind of junk is therefore
looked at by two rules or more.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import SPACE, read_table, stored, texts, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the array holds twice or more."""
    def windows(length: int) -> Column:
        """One hash per run of ``length`` words: of two runs of half of it, overlapping where it is odd."""
        if length == 1:
            return words
        half = (length + 1) // 2
        return _let(windows(half), lambda x: F.zip_with(
            F.slice(x, 1, F.greatest(F.size(x) - (length - half), F.lit(0))),
            F.slice(x, length - half + 1, F.greatest(F.size(x) - (length - half), F.lit(0))),
            lambda a, b: F.xxhash64(a, b)))

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        twice = _let(ordered, lambda o: F.filter(o, lambda x, k: (
            F.get(o, k - 1)["run"].eqNullSafe(x["run"]) | F.get(o, k + 1)["run"].eqNullSafe(x["run"]))))
        at = F.array_sort(F.transform(twice, lambda x: x["at"]))
        return _let(at, lambda a: F.aggregate(
            F.transform(a, lambda x, k: F.least(F.coalesce(F.get(a, k + 1) - x, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, n: total + n))

    # Most texts repeat no run: for them a set of hashes is enough.
    return _let(windows(window),
                lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, per document."""
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return texts(docs).withColumn("words", word_array(text)).select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        _count(text, string.ascii_uppercase).alias("n_capitals"), _count(text, string.punctuation).alias("n_marks"),
        _let(lines, F.size).cast("long").alias("n_lines"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Per rule, 1 for a good document, -1 for a bad one, 0 if it cannot tell."""
    def part(a: str, b: str) -> Column:
        return F.col(a) / F.greatest(F.col(b), F.lit(1))

    length, symbols, marks = (part(x, "n_words") for x in ("word_chars", "n_symbols", "n_marks"))
    capitals = part("n_capitals", "word_chars")
    lines, repeats = part("n_dup_lines", "n_lines"), part("n_repeat_words", "n_words")
    return {
        "word_length": _vote(length.between(3, 10), (length < 2) | (length > 15)),
        "symbols": _vote(symbols < 0.05, symbols > 0.1),
        "marks": _vote(marks < 0.3, marks > 0.5),
        "capitals": _vote(capitals < 0.2, capitals > 0.5),
        "lines": _vote((F.col("n_lines") > 1) & (lines < 0.1), lines > 0.3),
        "repeats": _vote(repeats < 0.05, repeats > 0.15),
    }


def learn(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """The share of good documents, and per class (bad, good), rule and vote (-1, 1) its probability.

    ``patterns`` has a row of votes per pattern, ``counts`` its documents.  The
    start takes a document as bad if two rules vote against it, and as undecided
    if one does.  A rule that abstains says nothing about the document.
    """
    chosen = (patterns[:, :, None] == np.array([-1, 1])).astype(float)
    good = np.array([0.999, 0.5, 0.001])[np.minimum((patterns == -1).sum(axis=1), 2)]
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        share = (weights[1].sum() + 1) / (counts.sum() + 2)
        rates = np.einsum("cp,prv->crv", weights, chosen) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", chosen, np.log(rates[1] / rates[0]))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return share, rates


def _posterior(rules: Iterable[str], share: float, rates: np.ndarray) -> Column:
    odds = F.lit(float(np.log(share / (1 - share))))
    for k, vote in enumerate(rules):
        against, in_favour = (float(x) for x in np.log(rates[1, k] / rates[0, k]))
        odds = odds + F.when(F.col(vote) == -1, against).when(F.col(vote) == 1, in_favour).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, votes and ``quality`` (posterior probability of a good document) per document.

    Null and empty texts have measures of zero.  Every row is judged by itself,
    repeated ones alike.  An empty table gives no rows.  The driver sees one
    count per vote pattern: three to the number of rules at most.
    """
    rules = votes()
    voted = stored(measures(docs).select("*", *[vote.alias(f"votes_{name}") for name, vote in rules.items()]), "votes")
    names = [f"votes_{name}" for name in rules]
    seen = voted.groupBy(*names).count().collect()
    share, rates = learn(np.array([r[:-1] for r in seen]).reshape(-1, len(rules)), np.array([r[-1] for r in seen], float))
    return voted.withColumn("quality", _posterior(names, share, rates))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the measures, whether it fails the base limits, and whether it is kept."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
