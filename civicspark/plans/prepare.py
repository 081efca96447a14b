"""Prepare the survey for exploration and modelling.

Steps:
  1. current version of every response (latest received_at), scored only;
  2. yearly context: crash and crime counts (full outer by year) and the
     bike/pedestrian means, joined to the responses by wave year;
  3. ward-year context: crime counts per cleaned ward-year with the crash
     counts of those ward-years, joined by (year, ward);
  4. prune columns by type and name, set unknown wards to 8, and fill every
     other gap with its column's most frequent value (ties: smallest).

The result is stored with the state of the source tables that it was made
from.  Exploration and modelling read that copy; it is made anew only when a
source has changed.

The context tables are aggregates with one row per year or ward-year; each is
measured and broadcast only when small, so the survey rows never shuffle for
the joins.  The only wide shuffles are the current-version aggregate and the
per-value counts of the gap fill.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.operators import context as ctx
from civicspark.operators.cleaning import fill_constant, fill_with_modes, prune_columns
from civicspark.operators.joins import measured
from civicspark.plans.context_jobs import crashes, crimes, traffic
from civicspark.session import output_path
from civicspark.sources.readers import current_responses, read_source, source_state
from civicspark.sources.schemas import SURVEY_RESPONSES
from civicspark.sources.store import MissingVersion, latest_commit, read_latest, write_version

YEARLY_CONTEXT = ("crash_count", "crime_count", "bike_count", "ped_count", "ped_bike_ratio")
WARD_CONTEXT = ("ward_crash_count", "ward_crime_count")
CONTEXT_ORDER = ("crash_count", "crime_count", "ward_crash_count", "ward_crime_count",
                 "bike_count", "ped_count", "ped_bike_ratio")
UNKNOWN_WARD = 8.0


def incident_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Crashes and crimes per ward and year, stored so that several contexts need one pass over each table."""
    return measured(ctx.crash_counts(crashes(spark, root))), measured(ctx.crime_counts(crimes(spark, root)))


def yearly_context(spark: SparkSession, root: str, incidents: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per year in any feed: crash/crime counts and traffic means."""
    crash, crime = incidents or (ctx.crash_counts(crashes(spark, root)), ctx.crime_counts(crimes(spark, root)))
    counts = ctx.yearly_incident_counts(ctx.count_by_year(crash, "crash_count"), ctx.count_by_year(crime, "crime_count"))
    return (counts.join(ctx.yearly_traffic_context(traffic(spark, root)), "year", "full")
            .select("year", *YEARLY_CONTEXT))


def ward_year_context(spark: SparkSession, root: str, incidents: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per ward and year with crimes: their number, and that of the crashes."""
    known = F.col("ward").isNotNull() & F.col("year").isNotNull()
    crash, crime = incidents or (ctx.crash_counts(crashes(spark, root)), ctx.crime_counts(crimes(spark, root)))
    return ctx.ward_year_incident_counts(crash.where(known), crime.where(known))


def current_survey(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Latest-received version of every response, scored or not (``columns`` only)."""
    return current_responses(read_source(spark, root, "survey_responses"), columns)


def attach_yearly(responses: DataFrame, yearly: DataFrame) -> DataFrame:
    return responses.join(measured(yearly), "year", "left")


def attach_ward_year(responses: DataFrame, ward_year: DataFrame) -> DataFrame:
    return responses.join(measured(ward_year), ["year", "ward"], "left")


CONTEXT_FIELDS = [T.StructField(c, T.LongType() if c.endswith(("crash_count", "crime_count")) else T.DoubleType())
                  for c in CONTEXT_ORDER]
ENRICHED_FIELDS = [*SURVEY_RESPONSES.fields, *CONTEXT_FIELDS]
# Prepared columns, in order: the prune rule applied to the enriched schema.
PREPARED_COLUMNS = [name for name, _ in prune_columns(ENRICHED_FIELDS)]
PREPARED_SCHEMA = T.StructType([f for f in ENRICHED_FIELDS if f.name in PREPARED_COLUMNS])
#: The tables that the prepared survey is made from.
SOURCES = ("survey_responses", "crime_reports", "crash_reports", "traffic_counts")


def enriched_survey(spark: SparkSession, root: str, scored_only: bool = True,
                    columns: list[str] | None = None) -> DataFrame:
    """Current responses with the seven context columns, in schema order.

    With ``columns``, only those (plus response_id) are produced: the scan
    reads just the survey columns needed and a context join runs only when
    one of its columns is wanted.
    """
    order = [f.name for f in ENRICHED_FIELDS]
    wanted = order if columns is None else [c for c in order if c in set(columns) or c == "response_id"]
    yearly_wanted = [c for c in YEARLY_CONTEXT if c in wanted]
    ward_wanted = [c for c in WARD_CONTEXT if c in wanted]
    source = [c for c in SURVEY_RESPONSES.fieldNames()
              if c in wanted or c == "response_id" or (c == "score" and scored_only)
              or (c == "year" and (yearly_wanted or ward_wanted)) or (c == "ward" and ward_wanted)]
    current = current_survey(spark, root, source)
    if scored_only:
        current = current.where(F.col("score").isNotNull())
    incidents = incident_counts(spark, root) if yearly_wanted and ward_wanted else None
    if yearly_wanted:
        current = attach_yearly(current, yearly_context(spark, root, incidents).select("year", *yearly_wanted))
    if ward_wanted:
        current = attach_ward_year(current, ward_year_context(spark, root, incidents).select("year", "ward", *ward_wanted))
    return current.select(*wanted)


def build_survey(spark: SparkSession, root: str) -> DataFrame:
    """The prepared survey from the source tables.

    The enriched responses are written once; counting the values that fill
    their gaps then reads one column at a time.
    """
    enriched = enriched_survey(spark, root, columns=PREPARED_COLUMNS).select(*PREPARED_COLUMNS)
    pruned = measured(fill_constant(enriched, {"ward": UNKNOWN_WARD}))
    return fill_with_modes(pruned, [c for c in PREPARED_COLUMNS if c not in ("response_id", "ward")])


def prepare_survey(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the prepared survey, publish it partitioned by year, read it back.

    Publishing goes through the versioned store: a stopped run leaves the
    previous complete table in place and a rerun replaces it.  The version
    before stays, for those who still read it.
    """
    path = out_path or output_path(spark, root, "prepared_survey")
    state = source_state(spark, root, SOURCES)  # taken first: a change during the build leads to another one
    write_version(build_survey(spark, root), path, partition_by=["year"], note=state, keep=2)
    return load_prepared(spark, path)


def load_prepared(spark: SparkSession, path: str) -> DataFrame:
    """The latest prepared survey published at ``path``; raises ``MissingVersion`` if there is none."""
    stored = read_latest(spark, path, PREPARED_SCHEMA)
    if stored is None:
        raise MissingVersion(f"no prepared survey was published at {path}")
    return stored.select(*PREPARED_COLUMNS)


def refresh_survey(spark: SparkSession, root: str, out_path: str | None = None) -> tuple[DataFrame, bool]:
    """The stored prepared survey, and whether it was made anew.

    That happens only if a source table has changed since, or if no stored copy
    is left.  A copy that has gone missing is reported as a warning.
    """
    path = out_path or output_path(spark, root, "prepared_survey")
    commit = latest_commit(spark, path)
    if commit and commit["note"] == source_state(spark, root, SOURCES):
        try:
            return load_prepared(spark, path), False
        except MissingVersion as exc:
            warnings.warn(f"{exc}; it is made anew", stacklevel=2)
    return prepare_survey(spark, root, path), True


def prepared_survey(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The stored prepared survey, refreshed if need be; of its columns only ``columns`` and response_id, if given."""
    wanted = PREPARED_COLUMNS if columns is None else [c for c in PREPARED_COLUMNS if c in columns or c == "response_id"]
    return refresh_survey(spark, root)[0].select(*wanted)
