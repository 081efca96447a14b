"""A Merkle manifest of a dataset: one digest for all rows, and per row a proof that it belongs.

The rows of each source are the leaves of a tree.  Every ``ARITY`` neighbours
are hashed together until one node is left, and the sources' last nodes form
one more tree.  An aligned block of leaves needs nothing from its neighbours.
It holds each of its levels as one string of hex digests, from which parents
and siblings are cut at fixed widths.  The blocks' last nodes are the leaves of
the next pass, so a tree of any size takes a few passes over ever fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark.llm.common import in_order, stored

#: Nodes under one parent, levels that a block climbs in one pass, characters of a digest.
ARITY, CLIMB, WIDTH = 3, 6, 64
BLOCK = ARITY ** CLIMB


def row_digest(*values: Column) -> Column:
    """The sha256 of a row: each value as its UTF-8 length, a colon and its text, a null as ``-``."""
    cells = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in cells]), 256)


def _parents(level: Column) -> Column:
    """The level above: one digest for every ``ARITY`` neighbours, fewer at the end."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (ARITY * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * ARITY * WIDTH + 1, F.lit(ARITY * WIDTH)), 256)), "") \
        .cast("binary")


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of a leaf's ancestors in their runs, level by level; a top node has no siblings."""
    def beside(level: Column, height: Column) -> Column:
        node = F.floor(at / F.get(F.array(*[F.lit(ARITY ** k) for k in range(CLIMB)]), height)).cast("int")
        start, before = (node - node % ARITY) * WIDTH, node % ARITY * WIDTH
        return F.struct(F.substring(level, start + 1, before).cast("string").alias("left"),
                        F.substring(level, start + before + WIDTH + 1, (ARITY - 1) * WIDTH - before).cast("string").alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _trees(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``top``, the last node of their tree, and ``path``, the siblings on the way there.

    Nodes have a ``tree``, a ``position`` in it from 0, the number ``held`` by
    it, and a ``digest``; other columns stay.
    """
    others = [c for c in nodes.columns if c not in ("tree", "position", "held")]
    blocks = (nodes.groupBy("tree", "held", F.floor(F.col("position") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("position", *others))).alias("rows")))
    # A block climbs as high as its tree goes, but not beyond one pass.
    height = sum((F.col("held") > ARITY ** k).cast("int") for k in range(CLIMB))
    leaves = F.array(F.array_join("rows.digest", "").cast("binary"))
    levels = F.when(height == 0, leaves).otherwise(F.aggregate(
        F.sequence(F.lit(1), height), leaves, lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1))))))
    blocks = stored(blocks.withColumn("levels", levels).withColumn("last", F.element_at("levels", -1).cast("string")), "blocks")
    higher = blocks.where(F.col("held") > BLOCK).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("held") / BLOCK).alias("held"), F.col("last").alias("digest"))
    rows = blocks.select("tree", "block", "last", F.explode(F.transform("rows", lambda row: F.struct(
        row.alias("of"), _siblings(F.col("levels"), row["position"] % BLOCK).alias("path")))).alias("row")).select(
        "tree", "block", "last", *[F.col(f"row.of.{c}").alias(c) for c in others], "row.path")
    if higher.isEmpty():
        return rows.withColumnRenamed("last", "top").drop("block")
    above = stored(_trees(higher.withColumn("block_of", F.col("position"))).select(
        F.col("tree").alias("in_tree"), F.col("block_of").alias("in_block"), "top", F.col("path").alias("upper")), "upper-paths")
    return rows.join(above, (F.col("tree") == F.col("in_tree")) & (F.col("block") == F.col("in_block")), "left").select(
        "tree", *others, F.coalesce("top", "last").alias("top"),
        F.when(F.col("upper").isNull(), F.col("path")).otherwise(F.concat("path", "upper")).alias("path"))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``position`` among those of their ``tree``, and how many it ``held``."""
    rows = in_order(leaves, ["tree", *order], "leaves").withColumn("task", F.shiftright("place", 33))
    runs = rows.groupBy(F.col("tree").alias("in_tree"), F.col("task").alias("in_task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("in_tree")
    runs = stored(runs.select("in_tree", "in_task", F.sum("n").over(whole).alias("held"), (
        F.sum("n").over(whole.orderBy("in_task")) - F.col("n") - F.col("first")).alias("shift")), "runs")
    return rows.join(runs, (F.col("tree") == F.col("in_tree")) & (F.col("task") == F.col("in_task"))).select(
        *leaves.columns, (F.col("place") + F.col("shift")).alias("position"), "held")


def manifest(rows: DataFrame, source: str, order: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, the last node of their source, ``root``, that of all sources, and ``path``.

    ``path`` lists, from the leaf up, the digests ``left`` and ``right`` of each
    ancestor under the same parent; ``folded`` leads from a leaf and its path to
    the root.  Leaves are the ``digest`` column in the order of ``order``, nulls
    first and equal ones by digest.  Sources go by their UTF-8 bytes; a null one
    is a source of its own, before all others.  An empty table gives no rows.
    """
    kept = F.struct(*rows.columns).alias("row")
    tree = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), source))
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), kept), "digests")
    parts = _trees(_numbered(leaves, ["order", "digest"]))
    tops = stored(parts.select(F.col("tree").alias("part"), F.col("top").alias("digest")).distinct(), "subroots")
    whole = stored(_trees(_numbered(tops.withColumn("tree", F.lit("")), ["part"])).select(
        "part", F.col("top").alias("root"), F.col("path").alias("upper")), "root")
    return parts.join(whole, F.col("tree") == F.col("part")).select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; another one than the manifest's if the leaf was changed."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_text(path: Column) -> Column:
    """All siblings of a path in one string, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")
