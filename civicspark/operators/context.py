"""Yearly and ward-year context aggregates of the civic feeds.

Every aggregate here runs on deduplicated rows and filters NULL grouping keys
first, so joins downstream need plain equality only.  Counts are computed
before any join (aggregate, then attach), which keeps the join inputs at one
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.functions.columns import safe_ratio, ward_from_text
from civicspark.functions.timeparse import parse_local_datetime, year_of


def with_crash_time(crashes: DataFrame) -> DataFrame:
    """Add crash_at (wall-clock timestamp) and crash_year to crash rows."""
    return (crashes.withColumn("crash_at", parse_local_datetime("crash_time"))
            .withColumn("crash_year", year_of(F.col("crash_at"))))


def with_crime_ward(crimes: DataFrame) -> DataFrame:
    return crimes.withColumn("ward_num", ward_from_text("ward"))


def crime_count_by_year(crimes: DataFrame) -> DataFrame:
    """(year, crime_count) from distinct crime rows with a reporting year."""
    return (crimes.where(F.col("year_reported").isNotNull())
            .groupBy(F.col("year_reported").alias("year"))
            .agg(F.count(F.lit(1)).alias("crime_count")))


def crash_count_by_year(crashes: DataFrame) -> DataFrame:
    """(year, crash_count) from distinct crash rows whose time parses."""
    return (with_crash_time(crashes).where(F.col("crash_year").isNotNull())
            .groupBy(F.col("crash_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("crash_count")))


def crime_counts(crimes: DataFrame) -> DataFrame:
    """(ward, year, crime_count) of all distinct crime rows, with a NULL ward or year where there is none."""
    return (with_crime_ward(crimes).groupBy(F.col("ward_num").alias("ward"), F.col("year_reported").alias("year"))
            .agg(F.count(F.lit(1)).alias("crime_count")))


def crash_counts(crashes: DataFrame) -> DataFrame:
    """(ward, year, crash_count) of all distinct crash rows, with a NULL ward or year where there is none."""
    return (with_crash_time(crashes).groupBy("ward", F.col("crash_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("crash_count")))


def count_by_year(counts: DataFrame, name: str) -> DataFrame:
    """(year, ``name``) from counts per ward and year."""
    return counts.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum(name).alias(name))


def yearly_incident_counts(crash_counts: DataFrame, crime_counts: DataFrame) -> DataFrame:
    """Full outer alignment: years present in either source, NULL when absent."""
    return (crash_counts.join(crime_counts, "year", "full")
            .select("year", "crash_count", "crime_count"))


def ward_year_crime_counts(crimes: DataFrame) -> DataFrame:
    """(ward, year, crime_count), cleaning the ward text before counting."""
    return (with_crime_ward(crimes)
            .where(F.col("ward_num").isNotNull() & F.col("year_reported").isNotNull())
            .groupBy(F.col("ward_num").alias("ward"), F.col("year_reported").alias("year"))
            .agg(F.count(F.lit(1)).alias("crime_count")))


def ward_year_crash_counts(crashes: DataFrame) -> DataFrame:
    return (with_crash_time(crashes)
            .where(F.col("ward").isNotNull() & F.col("crash_year").isNotNull())
            .groupBy("ward", F.col("crash_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("crash_count")))


def ward_year_incident_counts(crash_counts: DataFrame, crime_counts: DataFrame) -> DataFrame:
    """Crash counts attached to crime ward-years; ward-years without crime drop out."""
    crash = crash_counts.withColumnRenamed("crash_count", "ward_crash_count")
    crime = crime_counts.withColumnRenamed("crime_count", "ward_crime_count")
    return (crash.join(crime, ["ward", "year"], "right")
            .select("ward", "year", "ward_crash_count", "ward_crime_count"))


def traffic_mode_means(traffic: DataFrame) -> DataFrame:
    """(year, mode, intervals, mean_count) with mode text exactly as stored."""
    return (traffic.groupBy("year", "mode")
            .agg(F.count(F.lit(1)).alias("intervals"), F.avg("count").alias("mean_count")))


def yearly_traffic_context(traffic: DataFrame) -> DataFrame:
    """Yearly bike and pedestrian means and their ratio, for years with Bike rows.

    One conditional aggregate replaces two filtered frames and a self-join.
    A year without any Bike row is dropped (even if it has Ped counts); a
    year with Bike rows but no Ped row keeps a NULL ped_count.
    """
    is_bike = F.col("mode") == F.lit("Bike")
    is_ped = F.col("mode") == F.lit("Ped")
    yearly = (traffic.where(is_bike | is_ped)
              .groupBy("year")
              .agg(F.avg(F.when(is_bike, F.col("count"))).alias("bike_count"),
                   F.avg(F.when(is_ped, F.col("count"))).alias("ped_count"),
                   F.count_if(is_bike).alias("_bike_rows")))
    return (yearly.where((F.col("_bike_rows") > 0) & F.col("year").isNotNull())
            .select("year", "bike_count", "ped_count",
                    safe_ratio("ped_count", "bike_count").alias("ped_bike_ratio")))
