"""Context jobs over the civic feeds: counts per year and per ward-year.

Each function takes the session and the folder holding the source tables and
returns a lazy DataFrame.  Rows are deduplicated on the table's copy key plus
the columns the job needs, so scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators import context as ctx
from civicspark.sources.readers import read_distinct

CRASH_COLUMNS = ("crash_time", "ward")
CRIME_COLUMNS = ("year_reported", "ward")


def crashes(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_distinct(spark, root, "crash_reports", CRASH_COLUMNS + extra)


def crimes(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_distinct(spark, root, "crime_reports", CRIME_COLUMNS + extra)


def traffic(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_distinct(spark, root, "traffic_counts", ("year", "mode", "count") + extra)


def crime_count_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Crime offense rows per reporting year (NULL years left out)."""
    return ctx.crime_count_by_year(crimes(spark, root))


def crash_count_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per calendar year of the parsed wall-clock crash time."""
    return ctx.crash_count_by_year(crashes(spark, root))


def yearly_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly crash and crime counts side by side, years from either feed."""
    return ctx.yearly_incident_counts(ctx.crash_count_by_year(crashes(spark, root)),
                                      ctx.crime_count_by_year(crimes(spark, root)))


def ward_year_crime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crime rows per cleaned ward and reporting year."""
    return ctx.ward_year_crime_counts(crimes(spark, root))


def ward_year_crash_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per ward and calendar year."""
    return ctx.ward_year_crash_counts(crashes(spark, root))


def ward_year_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ward-year crash counts attached to ward-years that have crime."""
    return ctx.ward_year_incident_counts(ctx.ward_year_crash_counts(crashes(spark, root)),
                                         ctx.ward_year_crime_counts(crimes(spark, root)))


def traffic_mode_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean 15-minute count per year and travel mode."""
    return ctx.traffic_mode_means(traffic(spark, root))


def yearly_traffic_context(spark: SparkSession, root: str) -> DataFrame:
    """Yearly bike and pedestrian means and their ratio."""
    return ctx.yearly_traffic_context(traffic(spark, root))
