"""Data-quality, traffic and incident-mix reports over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.functions.columns import ward_from_text
from civicspark.functions.timeparse import parse_local_datetime, year_of
from civicspark.operators.joins import measured
from civicspark.plans.prepare import (attach_ward_year, attach_yearly, current_survey,
                                      ward_year_context, yearly_context)
from civicspark.sources.readers import read_distinct, read_source, spread
from civicspark.sources.schemas import SCHEMAS

SOURCE_TABLES = ("survey_responses", "crime_reports", "crash_reports", "traffic_counts", "count_locations")


def exact_repeat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, exact repeats and distinct first-column keys per source table."""
    parts = []
    for name in SOURCE_TABLES:
        df = read_source(spark, root, name)
        first = SCHEMAS[name].fieldNames()[0]
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = spread(df, [first]).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        keys = spread(df.select(first), [first]).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
        parts.append(rows.crossJoin(distinct).crossJoin(keys).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_responses_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Responses per wave that first arrived after the wave's calendar year."""
    survey = read_source(spark, root, "survey_responses").select("response_id", "year", "received_at")
    first = survey.groupBy("response_id").agg(
        F.min("received_at").alias("first_received"),
        F.min_by("year", "received_at").alias("year"))
    cutoff = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    late = F.col("first_received") >= F.to_timestamp_ntz(cutoff)
    days = F.datediff(F.to_date("first_received"), cutoff)
    return (first.groupBy("year").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(late).alias("late_responses"),
        F.max(F.when(late, days)).cast("bigint").alias("max_days_late"))
        .select("year", "responses", "late_responses",
                (F.col("late_responses") / F.col("responses")).alias("late_share"), "max_days_late"))


def approx_distinct_responses_by_wave(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Raw rows and a HyperLogLog++ estimate of distinct responses per wave and source.

    The sketch has a fixed size per group, so a huge group costs the same
    memory as a small one; ``rsd`` 0.005 keeps the relative error well
    inside 2%.
    """
    survey = read_source(spark, root, "survey_responses")
    return survey.groupBy("year", "source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("response_id", rsd).alias("approx_responses"))


def approx_traffic_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of the counts per station and mode (actual values).

    ``percentile_approx`` keeps a bounded summary per group (rank error
    1/accuracy), so a station holding a large share of rows stays in memory.
    """
    rows = read_distinct(spark, root, "traffic_counts", ("location_id", "mode", "count"))
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    agg = (rows.where(F.col("count").isNotNull()).groupBy("location_id", "mode")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("location_id", "mode", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def answer_missingness_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULLs per column and wave over current responses."""
    current = current_survey(spark, root)
    columns = [c for c in current.columns if c not in ("response_id", "year")]
    agg = current.groupBy("year").agg(F.count(F.lit(1)).alias("responses"),
                                      *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"))
                                  for c in columns])).alias("e")
    return agg.select("year", "responses", stacked).select(
        "year", "e.column_name", "responses", "e.nulls",
        (F.col("e.nulls") / F.col("responses")).alias("null_share"))


def response_corrections_report(spark: SparkSession, root: str) -> DataFrame:
    """Responses with more than one distinct version, first and last score."""
    rows = read_distinct(spark, root, "survey_responses", ("score",))
    per = rows.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.min_by(F.struct("score"), "received_at").alias("_first"),
        F.max_by(F.struct("score"), "received_at").alias("_last"))
    return per.where(F.col("versions") > 1).select(
        "response_id", "versions", "first_received_at", "last_received_at",
        F.col("_first.score").alias("first_score"), F.col("_last.score").alias("last_score"),
        (~F.col("_first.score").eqNullSafe(F.col("_last.score"))).alias("score_changed"))


def traffic_station_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Intervals, total and mean count per station, year and mode, with station details.

    The aggregate runs before the join, so a station holding a large share
    of the rows is reduced by map-side combining and joins as a few rows.
    """
    rows = read_distinct(spark, root, "traffic_counts", ("location_id", "year", "mode", "count"))
    per = rows.groupBy("location_id", "year", "mode").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("count").alias("total_count"),
        F.avg("count").alias("mean_count"))
    stations = read_source(spark, root, "count_locations").select("location_id", "location_name", "ward").distinct()
    return per.join(measured(stations), "location_id", "left").select(
        "location_id", "year", "mode", "intervals", "total_count", "mean_count", "location_name", "ward")


def traffic_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean 15-minute count by hour of day, mode and counting method."""
    rows = read_distinct(spark, root, "traffic_counts", ("interval_start", "mode", "count_method", "count"))
    return (rows.groupBy("mode", "count_method", F.hour("interval_start").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("intervals"), F.avg("count").alias("mean_count")))


def crime_offense_mix(spark: SparkSession, root: str) -> DataFrame:
    """Offense counts, shares and ranks per cleaned ward and year."""
    rows = read_distinct(spark, root, "crime_reports", ("year_reported", "ward", "offense"))
    clean = rows.withColumn("ward_num", ward_from_text("ward")).where(
        F.col("ward_num").isNotNull() & F.col("year_reported").isNotNull())
    per = clean.groupBy(F.col("ward_num").alias("ward"), F.col("year_reported").alias("year"), "offense") \
        .agg(F.count(F.lit(1)).alias("offenses"))
    part = Window.partitionBy("ward", "year")
    return per.select(
        "ward", "year", "offense", "offenses",
        (F.col("offenses") / F.sum("offenses").over(part)).alias("share"),
        F.row_number().over(part.orderBy(F.col("offenses").desc(), F.col("offense"))).cast("int")
        .alias("offense_rank"))


def crash_severity_by_ward_year(spark: SparkSession, root: str) -> DataFrame:
    """Crashes, injuries, pedestrian crashes and severity shares per ward-year."""
    rows = read_distinct(spark, root, "crash_reports",
                         ("crash_time", "ward", "severity", "injury_count", "pedestrian_involved"))
    dated = rows.withColumn("year", year_of(parse_local_datetime("crash_time"))).where(
        F.col("ward").isNotNull() & F.col("year").isNotNull())
    per = dated.groupBy("ward", "year", "severity").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("injury_count").alias("injuries"),
        F.count_if(F.coalesce(F.col("pedestrian_involved"), F.lit(False))).alias("pedestrian_crashes"))
    part = Window.partitionBy("ward", "year")
    return per.select("ward", "year", "severity", "crashes", "injuries",
                      (F.col("crashes") / F.sum("crashes").over(part)).alias("share"), "pedestrian_crashes")


def enrich_survey_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Every current response (scored or not) with its wave's yearly context."""
    current = current_survey(spark, root, ["response_id", "year"])
    return attach_yearly(current, yearly_context(spark, root)).select(
        "response_id", "year", "crash_count", "crime_count", "bike_count", "ped_count", "ped_bike_ratio")


def enrich_survey_ward_year(spark: SparkSession, root: str) -> DataFrame:
    """Every current response (scored or not) with its ward-year crime and crash counts."""
    current = current_survey(spark, root, ["response_id", "year", "ward"])
    return attach_ward_year(current, ward_year_context(spark, root)).select(
        "response_id", "year", "ward", "ward_crash_count", "ward_crime_count")



def ward_traffic_context(spark: SparkSession, root: str) -> DataFrame:
    """Per ward and year: mean bike and pedestrian counts of the stations in that ward.

    A finer context than the citywide yearly means: each 15-minute count is
    placed in its station's ward (stations without a ward, and retired
    stations missing from the station list, are left out).  Counts are
    aggregated per (station, year, mode) first, so the station table joins a
    few rows per station rather than every interval.
    """
    rows = read_distinct(spark, root, "traffic_counts", ("location_id", "year", "mode", "count"))
    per_station = (rows.where(F.col("mode").isin("Bike", "Ped") & F.col("year").isNotNull())
                   .groupBy("location_id", "year", "mode")
                   .agg(F.sum("count").alias("total"), F.count("count").alias("n"), F.count(F.lit(1)).alias("rows")))
    stations = read_source(spark, root, "count_locations").select("location_id", "ward").distinct()
    located = per_station.join(measured(stations.where(F.col("ward").isNotNull())), "location_id")
    bike, ped = F.col("mode") == "Bike", F.col("mode") == "Ped"
    agg = located.groupBy("ward", "year").agg(
        F.countDistinct("location_id").alias("stations"),
        F.sum(F.when(bike, F.col("rows"))).alias("bike_intervals"),
        F.try_divide(F.sum(F.when(bike, F.col("total"))), F.sum(F.when(bike, F.col("n")))).alias("bike_count"),
        F.sum(F.when(ped, F.col("rows"))).alias("ped_intervals"),
        F.try_divide(F.sum(F.when(ped, F.col("total"))), F.sum(F.when(ped, F.col("n")))).alias("ped_count"))
    return agg.select("ward", "year", "stations", F.coalesce("bike_intervals", F.lit(0)).alias("bike_intervals"),
                      "bike_count", F.coalesce("ped_intervals", F.lit(0)).alias("ped_intervals"), "ped_count")
