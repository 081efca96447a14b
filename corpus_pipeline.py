"""Turns a table of documents into a training corpus, stage by stage.

``STAGES`` lists the steps in order.  Each is a function of the session, the
documents that the step before kept, and the folder with the source tables.
``run`` applies them all; between two stages the documents are written and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import classifier, decontaminate, mixing, simhash, tokens
from civicspark.llm.common import read_table, stored
from civicspark.session import job_path, new_run_id


def _by_id(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to ``decisions`` on the document id; null ids match too."""
    chosen = decisions.withColumnRenamed("doc_id", "_decided_id")
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_decided_id"]), how)


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    It learns from the labelled documents of this run, the held-out third aside.
    """
    labelled = classifier.quality_labels(docs, read_table(spark, root, "labels"))
    rejected = classifier.score(docs, labelled).where("score < 0.5").select("doc_id").distinct()
    return _by_id(docs, rejected, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; a null id is no smaller than any."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return _by_id(docs, copies, "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, read_table(spark, root, "benchmark"))
    return _by_id(docs, leaks.select("doc_id").distinct(), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it: not at all, once or twice."""
    taken = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    columns: list[Column] = [docs[c] for c in docs.columns]
    return _by_id(docs, taken, "inner").select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The corpus as packed token ids, read back: one row per document with its place in the stream."""
    path = job_path(spark, "llm", f"corpus-{new_run_id()}")
    tokens.write_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return tokens.read_ids(spark, path)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token output", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; returns what the last one returns."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
