"""Most frequent values of many columns, without moving long texts.

Values of fixed width are counted directly: every map task adds up its own.
Of a text column each task keeps a summary of its most frequent values.  The
summaries merge into a few candidates, which are then counted exactly.  The
winner is proven once it is more frequent than any value that a summary can
have lost.  Columns with no such winner, free text above all, are counted by
digest, and only texts with a winning digest are looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.operators.joins import measured

#: Candidates taken from a summary, values that it keeps, and the longest text that it keeps as it is.
CANDIDATES, TRACKED, SHORT = 10, 1000, 64
#: A value that a summary lost, or may have counted wrongly, has at most this share of the rows.
LOST = 2 * 2.625 / TRACKED


def _key(name: str) -> Column:
    """A text, or its digest if it is long."""
    value = F.col(name)
    return F.when(F.length(value) > SHORT, F.sha2(value, 256)).otherwise(value)


def _least(df: DataFrame, name: str) -> str | None:
    """The most frequent text of a column, counted in full; ties go to the smallest."""
    present = df.select(name).where(F.col(name).isNotNull())
    digest = F.unhex(F.md5(F.col(name)))
    counts = measured(present.groupBy(digest.alias("digest")).count())
    most = counts.agg(F.max("count")).first()[0]
    if most is not None and most > 1:
        winners = counts.where(F.col("count") == most).select("digest")
        present = present.join(winners, digest == F.col("digest"), "left_semi")
    return present.agg(F.min(name)).first()[0]


def text_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The most frequent non-null text of each column; ties go to the smallest, columns without any text are left out."""
    if not columns:
        return {}
    summaries = df.select(*[_key(c).alias(c) for c in columns]).agg(
        *[F.expr(f"approx_top_k(`{c}`, {CANDIDATES}, {TRACKED})").alias(c) for c in columns],
        *[F.count(c).alias(f"{c} rows") for c in columns]).first()
    likely = {c: [x for x in summaries[c] or () if x["item"] is not None] for c in columns}
    candidates = F.explode(F.array(*[F.when(_key(c).isin([x["item"] for x in likely[c]]), F.struct(
        F.lit(c).alias("name"), F.col(c).alias("value"))) for c in columns])).alias("found")
    counted = df.select(candidates).where("found IS NOT NULL").groupBy("found.name", "found.value").count()
    best = {r["name"]: r["best"] for r in counted.groupBy("name").agg(
        F.min(F.struct((-F.col("count")).alias("count"), "value")).alias("best")).collect()}
    found = {}
    for c in columns:
        rows = summaries[f"{c} rows"]
        others = max(LOST * rows, likely[c][-1]["count"] if len(likely[c]) >= CANDIDATES - 1 else 0)
        found[c] = best[c]["value"] if c in best and -best[c]["count"] > others else _least(df, c) if rows else None
    return {c: value for c, value in found.items() if value is not None}


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each column; ties go to the smallest.

    Output: ``column_name`` and one slot column per distinct type (``slot_0``
    ...), of which only the column's own is set.  Columns without any value get
    no row.
    """
    types = slot_types(df, columns)
    slots = [f"slot_{i}" for i in range(len(types))]
    own = {c: types.index(df.schema[c].dataType) for c in columns}
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    entries = [F.struct(F.lit(c).alias("column_name"), *[
        (F.col(c) if i == own[c] else F.lit(None).cast(t)).alias(slots[i]) for i, t in enumerate(types)]) for c in columns if c not in texts]
    schema = T.StructType([T.StructField("column_name", T.StringType()), *[T.StructField(s, t) for s, t in zip(slots, types)]])
    modes = df.sparkSession.createDataFrame(
        [(c, *[value if i == own[c] else None for i in range(len(types))]) for c, value in text_modes(df, texts).items()], schema)
    if entries:
        long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(
            reduce(or_, [F.col(s).isNotNull() for s in slots]))
        counted = long.groupBy("column_name", *slots).count()
        best = F.min(F.struct((-F.col("count")).alias("neg"), *slots)).alias("b")
        modes = counted.groupBy("column_name").agg(best).select("column_name", *[f"b.{s}" for s in slots]).unionByName(modes)
    return modes


def slot_types(df: DataFrame, columns: Sequence[str]) -> list[T.DataType]:
    """The distinct types of the columns, in the order in which they first appear."""
    return list(dict.fromkeys(df.schema[c].dataType for c in columns))
