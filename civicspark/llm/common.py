"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import job_path, new_run_id

#: The white space that separates words.
SPACE = " \t\n\x0b\x0c\r"
#: Split pattern and word pattern over the same six characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def word_array(text: Column) -> Column:
    """The words of a text as an array; empty when it has none."""
    parts = F.split(F.btrim(text, F.lit(SPACE)), SPACES)
    return F.filter(parts, lambda w: w != "")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of every query run inside as soon as it ends, not when memory is next cleaned up.

    For steps that each write their result: no later one reads the shuffles of those before.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A written table cuts the lineage: a lost executor costs a read, not a
    recomputation, and Spark knows the table's size when it plans a join.
    Each call writes a new folder below ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = job_path(spark, "llm", f"{name}-{new_run_id()}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` written in the order of ``keys``, with ``place``: a number that grows from row to row.

    Rows are sorted by range over all tasks, so no group of them has to fit in
    one.  Within a task's rows the numbers have no gaps.
    """
    return stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), name)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that ``column`` holds about ``most_bytes`` in each.

    Memory inside a task then depends on the longest text, not on the number of rows.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size + 64
        yield batch.slice(start)
