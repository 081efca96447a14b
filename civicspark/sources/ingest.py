"""Ingestion jobs: deduplicate, validate, clean keys, and publish.

Each job reads a source table with its declared schema, counts exact repeats
once, derives its cleaned columns, and publishes two tables through the
versioned store: the rows that pass and a quarantine of the rows that do
not, each carrying the reason.  Reruns publish new versions, replacing what
readers see instead of appending to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.columns import is_whole_in, ward_from_text
from civicspark.functions.timeparse import parse_local_datetime, year_of
from civicspark.operators.joins import measured
from civicspark.session import output_path
from civicspark.sources.readers import distinct_rows, read_source
from civicspark.sources.schemas import ANSWER_QUESTIONS, SURVEY_RESPONSES
from civicspark.sources.store import read_latest, write_version

WAVE_YEARS = (2011, 2023)


def _publish(checked: DataFrame, good: Column, spark: SparkSession, root: str, name: str,
             out_path: str | None, partition_by: list[str] | None = None,
             quarantine_partition: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write passing rows and the quarantine from one persisted frame; return both as stored."""
    base = out_path or output_path(spark, root, name)
    kept = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_version(kept.where(good), f"{base}/clean", partition_by=partition_by)
        write_version(kept.where(~good), f"{base}/quarantine", partition_by=quarantine_partition)
    finally:
        kept.unpersist()
    return tuple(read_latest(spark, f"{base}/{part}", checked.schema) for part in ("clean", "quarantine"))


def survey_checks() -> Column:
    """Name of the first failing value check of a survey row, else NULL."""
    checks: list[tuple[str, Column]] = [
        ("score", F.col("score").isNull() | is_whole_in("score", 1, 5)),
        ("ward", F.col("ward").isNull() | is_whole_in("ward", 1, 7)),
    ]
    for q in ANSWER_QUESTIONS:
        c = f"{q}_num"
        checks.append((c, F.col(c).isNull() | is_whole_in(c, 1, 5)))
    year = F.col("year")
    checks.append(("year", year.isNotNull() & (year >= WAVE_YEARS[0]) & (year <= WAVE_YEARS[1])
                   & (F.pmod(year, F.lit(2)) == 1)))
    expr = None
    for name, ok in checks:
        fail = ~F.coalesce(ok, F.lit(False))
        expr = F.when(fail, F.lit(name)) if expr is None else expr.when(fail, F.lit(name))
    return expr


def checked_survey(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every response with its version count and check."""
    survey = read_source(spark, root, "survey_responses")
    rows = distinct_rows(survey, "survey_responses", survey.columns)
    others = [c for c in SURVEY_RESPONSES.fieldNames() if c != "response_id"]
    agg = rows.groupBy("response_id").agg(
        F.max_by(F.struct(*others), F.col("received_at")).alias("_cur"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("versions"))
    current = agg.select("response_id", *[F.col(f"_cur.{c}").alias(c) for c in others],
                         "first_received_at", "versions")
    return current.withColumn("failed_check", survey_checks())


def ingest_survey_responses(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Current, valid survey responses with their first arrival and version count."""
    clean, _ = _publish(checked_survey(spark, root), F.col("failed_check").isNull(), spark, root,
                        "ingest_survey_responses", out_path, partition_by=["year"])
    return clean.select("response_id", "year", "received_at", "score", "ward",
                        "first_received_at", "versions")


def cleaned_crimes(spark: SparkSession, root: str) -> DataFrame:
    crimes = read_source(spark, root, "crime_reports")
    return distinct_rows(crimes, "crime_reports", crimes.columns).withColumn("ward_num", ward_from_text("ward"))


def ingest_crime_reports(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct crime offense rows with a numeric ward; unusable rows quarantined."""
    rows = cleaned_crimes(spark, root)
    good = F.col("year_reported").isNotNull() & F.col("ward_num").isNotNull()
    reason = (F.when(F.col("year_reported").isNull(), "null year_reported")
              .when(F.col("ward_num").isNull(), "null ward_num"))
    clean, quarantine = _publish(rows.withColumn("quarantine_reason", reason), good, spark, root, "ingest_crime_reports", out_path, partition_by=["year_reported"])
    return clean.unionByName(quarantine).select("incident_id", "offense_seq", "year_reported", "ward_num", "offense", "shift")


def parsed_crashes(spark: SparkSession, root: str) -> DataFrame:
    crashes = read_source(spark, root, "crash_reports")
    rows = distinct_rows(crashes, "crash_reports", crashes.columns)
    parsed = rows.withColumn("crash_at", parse_local_datetime("crash_time"))
    return parsed.withColumn("crash_year", year_of(F.col("crash_at")))


def ingest_crash_reports(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct crashes with a wall-clock crash time and year; unparsed ones quarantined."""
    rows = parsed_crashes(spark, root)
    good = F.col("crash_at").isNotNull()
    clean, quarantine = _publish(rows.withColumn("quarantine_reason", F.when(~good, "crash_time does not parse")),
                                 good, spark, root, "ingest_crash_reports", out_path)
    return clean.unionByName(quarantine).select("crash_id", "crash_time", "crash_at", "crash_year", "ward", "severity")


def located_traffic(spark: SparkSession, root: str) -> DataFrame:
    traffic = read_source(spark, root, "traffic_counts")
    rows = distinct_rows(traffic, "traffic_counts", traffic.columns)
    stations = read_source(spark, root, "count_locations").select(
        "location_id", F.col("ward").alias("location_ward"), F.lit(True).alias("location_known"))
    joined = rows.join(measured(stations.distinct()), "location_id", "left")
    return joined.withColumn("location_known", F.coalesce(F.col("location_known"), F.lit(False)))


def ingest_traffic_counts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct 15-minute counts flagged by whether their station is known."""
    rows = located_traffic(spark, root)
    clean, quarantine = _publish(rows, F.col("location_known"), spark, root, "ingest_traffic_counts", out_path,
                                 partition_by=["year"], quarantine_partition=["year"])
    return clean.unionByName(quarantine).select(
        "count_id", "location_id", "year", "mode", "count", "location_known", "location_ward")
