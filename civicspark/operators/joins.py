"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicspark.session import job_path, new_run_id


def measured(df: DataFrame) -> DataFrame:
    """A table written to the shared folder and read back.

    Spark then knows its size in bytes: it broadcasts the table below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond it.
    Steps that pass over it more than once don't compute it again.
    Each call writes anew, so a change of the source tables is never missed.
    """
    path = job_path(df.sparkSession, "measured", new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
