"""Readers for the source tables and the shared deduplication rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.sources.schemas import COPY_KEYS, SCHEMAS


#: Rows that one task compares with each other, about.
ROWS_COMPARED = 500_000
_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def source_state(spark: SparkSession, root: str, names: Iterable[str]) -> str:
    """A short text that changes whenever a file of the named tables is added, replaced or removed.

    Only the files' names, sizes and times are looked at, and Spark adds them up.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(root, name) for name in names]).select("path", "length", "modificationTime"))
    row = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return ":".join(map(str, row))


def spread(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` to more tasks the more rows it has, so that none has to hold many different ones.

    Grouping a large table as it is read would keep all different rows of a
    task's files in memory, which saves nothing where few are repeated.  Counting the
    rows of a stored table takes no more than a look at its files' footers.
    """
    tasks = -(-df.count() // ROWS_COMPARED)
    return df.repartition(tasks, *keys) if tasks > 1 else df


def distinct_rows(df: DataFrame, name: str, columns: Iterable[str] = ()) -> DataFrame:
    """Rows of ``name`` with exact repeats counted once, keeping ``columns``.

    Stored rows that agree on the table's copy key are exact copies, so the
    distinct (key + wanted columns) tuples are one row per distinct stored
    row.  The plan is a hash aggregate on those columns only, and the scan
    reads just the listed columns.  Copies of one row meet in one task, which
    holds a single one of them, however many there are.
    """
    keys = list(COPY_KEYS[name])
    cols = keys + [c for c in columns if c not in keys]
    return spread(df.select(*cols), keys).distinct()


def read_distinct(spark: SparkSession, root: str, name: str,
                  columns: Iterable[str] = ()) -> DataFrame:
    return distinct_rows(read_source(spark, root, name), name, columns)


def current_responses(survey: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``response_id``: the values of its latest-received row.

    Only ``columns`` are carried (all by default), so the scan reads just
    those.  ``max_by`` is an aggregate with a partial (map-side) step, so a
    response id holding a large share of the rows is reduced inside each map
    task before the shuffle instead of landing whole in one task.  Exact
    copies of the winning row are identical, so they cannot change the
    result.  When every carried column is fixed-width, one ``max_by`` per
    column keeps the aggregate a code-generated hash aggregate; otherwise a
    single ``max_by`` over a struct keeps the row together.
    """
    if columns is None:
        columns = survey.columns
    others = [c for c in columns if c != "response_id"]
    if "received_at" not in others:
        others.append("received_at")
    fields = {f.name: f.dataType for f in survey.schema.fields}
    if all(isinstance(fields[c], _FIXED_WIDTH) for c in others):
        return survey.groupBy("response_id").agg(
            *[F.max_by(F.col(c), F.col("received_at")).alias(c) for c in others])
    latest = F.max_by(F.struct(*others), F.col("received_at")).alias("_cur")
    return (survey.groupBy("response_id").agg(latest)
            .select("response_id", *[F.col(f"_cur.{c}").alias(c) for c in others]))
