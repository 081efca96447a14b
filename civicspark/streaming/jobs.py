"""Structured Streaming jobs with exactly-once upserts into versioned tables.

Pattern shared by every job:

* the source table's folder is read as a file stream (new files are new
  micro-batches); exact repeats are removed by streaming ``dropDuplicates``
  on the table's copy key, whose state lives in Spark's checkpointed state
  store, partitioned by key across executors;
* grouped results use streaming aggregation in ``update`` mode, so each
  micro-batch carries only the keys it changed;
* a ``foreachBatch`` sink adds those keys' new rows to a table in the versioned
  store, which reads as the latest row of each key, and records the batch id in
  the commit.  The batch is computed once, and untouched rows are not rewritten.  After a restart Spark
  replays the last uncommitted batch with identical content, and a batch id
  already committed is skipped, so rows are neither lost nor applied twice.

Nothing is dropped as late: no watermark is set, because corrections and
uploads may arrive months after the event they describe.  Each job runs
until the available input is consumed (``availableNow``) and returns the
stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.columns import ward_from_text
from civicspark.operators.cleaning import fill_constant, fill_with_modes, prune_columns
from civicspark.operators.joins import measured
from civicspark.plans.prepare import (CONTEXT_ORDER, PREPARED_COLUMNS, UNKNOWN_WARD, incident_counts, ward_year_context,
                                      yearly_context)
from civicspark.session import output_path
from civicspark.sources.schemas import COPY_KEYS, SCHEMAS, SURVEY_RESPONSES
from civicspark.sources.store import latest_commit, read_changed, read_latest, write_changed, write_version


def _job_root(spark: SparkSession, name: str, root: str) -> str:
    return output_path(spark, root, "streams", name)


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table under ``root``, one file or a folder of part files, as a stream deduplicated on its copy key."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may name a single file, which Spark's file stream refuses otherwise.
    return reader.parquet(f"{root.rstrip('/')}/{name}[.]parquet").dropDuplicates(list(COPY_KEYS[name]))


def _already_applied(spark: SparkSession, path: str, batch_id: int) -> bool:
    commit = latest_commit(spark, path)
    return commit is not None and commit.get("batch_id") is not None and commit["batch_id"] >= batch_id


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # every sink reads its batch several times
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(once).trigger(availableNow=True).start())
    query.awaitTermination()


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------ current responses

CURRENT_SCHEMA = T.StructType(list(SURVEY_RESPONSES.fields) + [T.StructField("versions", T.LongType())])


def merge_current(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new distinct survey rows with the current versions of their ids.

    Returns (previous rows of the touched ids, merged rows of the touched ids).  The batch holds only rows never seen before (the stream
    deduplicates across batches), so versions simply add up.
    """
    others = [c for c in SURVEY_RESPONSES.fieldNames() if c != "response_id"]
    per_id = batch.groupBy("response_id").agg(
        F.max_by(F.struct(*others), F.col("received_at")).alias("cur"), F.count(F.lit(1)).alias("n"))
    old = stored.join(per_id.select("response_id"), "response_id", "left_semi")
    old_s = old.select("response_id", F.struct(*others).alias("prev"), F.col("versions").alias("v0"))
    both = per_id.join(old_s, "response_id", "left")
    take_new = F.col("prev").isNull() | (F.col("cur.received_at") >= F.col("prev.received_at"))
    chosen = F.when(take_new, F.col("cur")).otherwise(F.col("prev"))
    merged = both.select("response_id", *[chosen[c].alias(c) for c in others],
                         (F.coalesce(F.col("v0"), F.lit(0)) + F.col("n")).alias("versions"))
    return old, merged


def _current_sink(spark: SparkSession, store: str, after=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(spark, store, batch_id):
            return
        old, merged = merge_current(_current_table(spark, store), batch)
        if after is not None:
            after(old, merged, batch_id)
        write_changed(merged, store, ["response_id"], CURRENT_SCHEMA, batch_id)
    return sink


def _current_table(spark: SparkSession, store: str) -> DataFrame:
    return read_changed(spark, store, ["response_id"], CURRENT_SCHEMA)


def stream_current_responses(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """One current row per response, maintained from the survey stream by upserts."""
    base = _job_root(spark, "current_responses", root)
    store = f"{base}/table"
    _run(read_stream(spark, root, "survey_responses", max_files), _current_sink(spark, store),
         f"{base}/checkpoint")
    return _current_table(spark, store).select("response_id", "year", "received_at", "score", "ward", "versions")


# ------------------------------------------------------------ score by ward-year

WARD_YEAR_SCHEMA = "year bigint, ward double, n bigint, total double"


def _contrib(rows: DataFrame, sign: int) -> DataFrame:
    scored = rows.where(F.col("score").isNotNull())
    return scored.select("year", F.coalesce(F.col("ward"), F.lit(UNKNOWN_WARD)).alias("ward"),
                         F.lit(sign).cast("bigint").alias("n"), (F.col("score") * sign).alias("total"))


def stream_score_by_ward_year(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Mean current score per wave and ward, updated incrementally per batch.

    A correction subtracts its response's previous contribution and adds the
    new one, so only touched ward-years change.
    """
    base = _job_root(spark, "score_by_ward_year", root)
    agg_store = f"{base}/result"

    def after(old: DataFrame, merged: DataFrame, batch_id: int) -> None:
        if _already_applied(spark, agg_store, batch_id):
            return
        delta = _contrib(old, -1).unionByName(_contrib(merged, 1)).groupBy("year", "ward").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        stored = read_latest(spark, agg_store) or spark.createDataFrame([], WARD_YEAR_SCHEMA)
        new = (stored.unionByName(delta).groupBy("year", "ward")
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where(F.col("n") > 0))
        write_version(new, agg_store, batch_id=batch_id, keep=2)

    _run(read_stream(spark, root, "survey_responses", max_files), _current_sink(spark, f"{base}/table", after),
         f"{base}/checkpoint")
    out = read_latest(spark, agg_store) or spark.createDataFrame([], WARD_YEAR_SCHEMA)
    return out.select("year", "ward", F.col("n").alias("responses"), (F.col("total") / F.col("n")).alias("mean_score"))


# ------------------------------------------------------------ keyed aggregates

DAILY_KEYS = ["location_id", "count_date", "mode"]
DAILY_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("count_date", T.DateType()), T.StructField("mode", T.StringType()),
    T.StructField("intervals", T.LongType()), T.StructField("total_count", T.DoubleType())])


def stream_traffic_daily_totals(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Daily count totals per station and mode, kept current as uploads stream in."""
    base = _job_root(spark, "traffic_daily_totals", root)
    store = f"{base}/result"
    totals = read_stream(spark, root, "traffic_counts", max_files).groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("count").alias("total_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not _already_applied(spark, store, batch_id):
            write_changed(batch, store, DAILY_KEYS, DAILY_SCHEMA, batch_id)

    _run(totals, sink, f"{base}/checkpoint", mode="update")
    return read_changed(spark, store, DAILY_KEYS, DAILY_SCHEMA)


def stream_crime_monthly_counts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Offenses and distinct incidents per cleaned ward and month, from the crime stream.

    The streaming aggregate keeps one row per (ward, month, incident); the
    stored result adds the changes of each batch, so distinct incidents are
    exact without a distinct-count in the stream.
    """
    base = _job_root(spark, "crime_monthly_counts", root)
    per_incident_store = f"{base}/incidents"
    result_store = f"{base}/result"
    rows = read_stream(spark, root, "crime_reports", max_files)
    clean = rows.select(ward_from_text("ward").alias("ward"),
                        F.trunc(F.to_date("reported_at"), "month").alias("month"), "incident_id") \
        .where(F.col("ward").isNotNull() & F.col("month").isNotNull())
    per_incident = clean.groupBy("ward", "month", "incident_id").agg(F.count(F.lit(1)).alias("offenses"))
    keys = ["ward", "month", "incident_id"]
    inc_schema = T.StructType.fromDDL("ward double, month date, incident_id bigint, offenses bigint")
    res_schema = "ward double, month date, offenses bigint, incidents bigint"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The result is derived from the per-incident table as it was before
        # this batch, so it is published first; on a replay after a stop in
        # between, only the per-incident table is still missing.
        if _already_applied(spark, per_incident_store, batch_id):
            return
        stored_inc = read_changed(spark, per_incident_store, keys, inc_schema)
        if not _already_applied(spark, result_store, batch_id):
            old = stored_inc.join(batch.select(*keys), keys, "left_semi")
            delta = (old.select("ward", "month", (-F.col("offenses")).alias("offenses"), F.lit(-1).alias("incidents"))
                     .unionByName(batch.select("ward", "month", "offenses", F.lit(1).alias("incidents"))))
            stored = read_latest(spark, result_store) or spark.createDataFrame([], res_schema)
            new = (stored.unionByName(delta.select("ward", "month", F.col("offenses").cast("bigint"),
                                                   F.col("incidents").cast("bigint")))
                   .groupBy("ward", "month").agg(F.sum("offenses").alias("offenses"),
                                                 F.sum("incidents").alias("incidents"))
                   .where(F.col("incidents") > 0))
            write_version(new, result_store, batch_id=batch_id, keep=2)
        write_changed(batch, per_incident_store, keys, inc_schema, batch_id)

    _run(per_incident, sink, f"{base}/checkpoint", mode="update")
    return read_latest(spark, result_store) or spark.createDataFrame([], res_schema)


# ------------------------------------------------------------ prepared survey

def stream_prepared_survey(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Prepared survey kept current from the survey stream; context tables read whole.

    After every batch the touched responses are upserted into the stored
    current table, the context is attached, and the gap fills are refitted
    over the current scored rows, so a change of any most-frequent value
    reaches every row it fills.
    """
    base = _job_root(spark, "prepared_survey", root)
    prepared_store = f"{base}/prepared"
    incidents = incident_counts(spark, root)
    yearly = measured(yearly_context(spark, root, incidents))
    ward_year = measured(ward_year_context(spark, root, incidents))

    def rebuild(batch_id: int | None, current: DataFrame) -> None:
        scored = current.where(F.col("score").isNotNull())
        enriched = (scored.join(yearly, "year", "left").join(ward_year, ["year", "ward"], "left")
                    .select(*SURVEY_RESPONSES.fieldNames(), *CONTEXT_ORDER))
        kept = [n for n, _ in prune_columns(enriched.schema.fields)]
        pruned = fill_constant(enriched.select(*kept), {"ward": UNKNOWN_WARD})
        filled = fill_with_modes(pruned, [c for c in pruned.columns if c not in ("response_id", "ward")])
        write_version(filled, prepared_store, partition_by=["year"], batch_id=batch_id, keep=2)

    store = f"{base}/table"
    inner = _current_sink(spark, store)

    applied = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        inner(batch, batch_id)
        if not _already_applied(spark, prepared_store, batch_id):
            rebuild(batch_id, _current_table(spark, store))
            applied.append(batch_id)

    _run(read_stream(spark, root, "survey_responses", max_files), sink, f"{base}/checkpoint")
    commit = latest_commit(spark, store)
    if not applied and commit is not None:
        # No submission came in, but the context tables may have changed.
        rebuild(commit["batch_id"], _current_table(spark, store))
    out = read_latest(spark, prepared_store)
    if out is None:
        return _empty(spark, T.StructType([]))
    return out.select(*PREPARED_COLUMNS)
