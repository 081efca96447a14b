"""A versioned table store with atomic replacement.

Each write goes to a fresh version folder; only after Spark has committed it
is a small commit record written next to it.  Readers resolve the newest
commit, so a job stopped part-way leaves the previous complete table visible
and a rerun simply publishes a newer version ("replace, never append").
A writer can have its own earlier versions removed, the latest ones aside, so
that readers of the one before can finish.  Versions of other runs stay until
somebody removes them.

A table can also be kept as a series of changes.  Each version then holds only
the rows that a batch has touched; readers take the latest one of each key.
Now and then a version with all rows starts the series anew.

Streaming sinks record the micro-batch id in the commit, which makes a replay
of an already-published batch after a restart a no-op.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("note", T.StringType()),
])


#: Versions that this process has published, oldest first, by table.
_published: dict[str, list[str]] = {}


class MissingVersion(FileNotFoundError):
    """A table was never published, or its latest version is gone."""


def _commit_dir(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  batch_id: int | None = None, note: str = "", keep: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and publish it.

    With ``keep``, all but that many of the versions that this process has
    published there are removed.
    """
    spark = df.sparkSession
    seq = time.time_ns()
    version = f"v-{seq}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{version}")
    commit = spark.createDataFrame([(seq, version, batch_id, note)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("errorifexists").json(f"{_commit_dir(path)}/{version}")
    own = _published.setdefault(path.rstrip("/"), [])
    own.append(version)
    while keep and len(own) > keep:
        _remove(spark, f"{path.rstrip('/')}/{own.pop(0)}")
    return version


def _remove(spark: SparkSession, folder: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{_commit_dir(path)}/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no commit folder yet


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """The newest published commit record, or None when nothing is published."""
    commits = _commits(spark, path)
    row = commits and commits.orderBy(F.col("seq").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def read_latest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest published version of the table, or None if there never was any."""
    commit = latest_commit(spark, path)
    if commit is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(f"{path.rstrip('/')}/{commit['version']}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingVersion(f"version {commit['version']} of the table at {path} is gone") from exc


#: Note on a version that holds all rows, and the versions after which the next one does.
_WHOLE, MOST_CHANGES = "all rows", 20


def _changes(spark: SparkSession, path: str) -> list[str]:
    """The versions that make up a table kept as changes, oldest first."""
    commits = _commits(spark, path)
    if commits is None:
        return []
    whole = commits.agg(F.max(F.when(F.col("note") == _WHOLE, F.col("seq")))).first()[0]
    return [r["version"] for r in commits.where(F.col("seq") >= (whole or 0)).orderBy("seq").select("version").collect()]


def read_changed(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """A table kept as changes: the latest row of each key, without any if nothing is published."""
    versions = _changes(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{v}").withColumn("_age", F.lit(k)) for k, v in enumerate(versions)]
    if len(parts) == 1:
        return parts[0].drop("_age")
    others = [c for c in schema.fieldNames() if c not in keys]
    latest = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.max_by(F.struct(*others), "_age").alias("_row"))
    return latest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.fieldNames()])


def write_changed(df: DataFrame, path: str, keys: list[str], schema: T.StructType, batch_id: int | None = None) -> None:
    """Publish new values for the keys in ``df``, one row each; all other rows of the table stay as they are."""
    spark = df.sparkSession
    df, versions = df.select(*schema.fieldNames()), _changes(spark, path)
    if versions and len(versions) < MOST_CHANGES:
        write_version(df, path, batch_id=batch_id)
        return
    kept = read_changed(spark, path, keys, schema).alias("a").join(
        df.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left_anti")
    write_version(kept.unionByName(df), path, batch_id=batch_id, note=_WHOLE)
