"""Drops lines that many documents share: menus, notices, licence lines.

Lines are compared by a normalised key: white space stripped at both ends and
A-Z lower-cased.  The digest of each key is counted once per document; keys
found in ``min_docs`` documents or more lose all their lines everywhere.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import SPACE, read_table, stored, texts


def _digests(text: Column, min_chars: int) -> Column:
    """One digest per line, null for keys shorter than ``min_chars``."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    keys = F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.md5(key)))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the positions in the ascending array ``dropped``.

    The lines between two dropped ones are taken as a slice, so the cost
    follows the number of lines even where thousands are dropped.
    """
    def pieces(x: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), x["dropped"], F.array(F.size(x["lines"])))
        spans = F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1).alias("after"),
                             F.slice(edges, 2, F.size(edges) - 1).alias("before"))
        cut = F.transform(F.array(F.struct(x["lines"].alias("lines"), spans.alias("spans"))),
                          lambda y: F.transform(y["spans"], lambda s: F.slice(
                              y["lines"], s["after"] + 2, s["before"] - s["after"] - 1)))
        return F.flatten(cut[0])

    bound = F.array(F.struct(lines.alias("lines"), dropped.alias("dropped")))
    return F.transform(bound, pieces)[0]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Texts without the lines found in at least ``min_docs`` documents.

    Returns ``doc_id``, ``text`` (kept lines joined by a line break),
    ``n_lines`` (before dropping) and ``n_dropped``.  A null or empty text is
    one empty line.  Every row counts as a document of its own, also where ids
    repeat or are null.  An empty table gives an empty result.

    A key is counted once per document before the shuffle, and map tasks add up
    their counts, so a line found everywhere stays cheap.  The table of common
    keys is written first: Spark broadcasts it only if its size allows, and
    otherwise splits the skewed partitions of the join.
    """
    source = texts(docs).withColumn("version", F.xxhash64("text"))  # tells rows of one id apart
    digests = _digests(F.col("text"), min_chars)
    common = stored(
        source.select(F.explode(F.array_distinct(digests)).alias("digest"))
        .where(F.col("digest").isNotNull())
        .groupBy("digest").count().where(F.col("count") >= min_docs).select("digest"), "common-lines")
    dropped = (source.select(F.col("doc_id").alias("in_doc"), F.col("version").alias("in_version"),
                             F.posexplode(digests).alias("at", "digest"))
               .where(F.col("digest").isNotNull())
               .join(common, "digest", "left_semi")
               .groupBy("in_doc", "in_version").agg(F.array_sort(F.collect_set("at")).alias("dropped")))
    lines = F.split(F.col("text"), "\n", -1)
    return source.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version")), "left",
    ).select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines held, lines dropped as common, and the digest of what is kept."""
    kept = drop_common_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
