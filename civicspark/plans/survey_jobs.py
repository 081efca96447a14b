"""Exploration jobs over the prepared survey: segments, trends, distributions.

Every job builds the prepared survey in the same lazy plan (see
``civicspark.plans.prepare``) and adds its own aggregate on top.  Segment
jobs take optional ``selections``: a mapping from any of the seven filters
(age_group, ward, rent_group, income_group, gender, race_ethnicity,
housing_status) to a value; no selection means the whole survey.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.bins import DEFAULT_BINS
from civicspark.operators import context as ctx
from civicspark.operators import segments as seg
from civicspark.operators import stats
from civicspark.operators.joins import measured
from civicspark.plans.context_jobs import crashes, crimes
from civicspark.plans.prepare import ENRICHED_FIELDS, PREPARED_COLUMNS, current_survey, prepared_survey

Selections = Mapping[str, object] | None

# Prepared columns that segment jobs read: wave, score, bin sources, filters.
SEGMENT_COLUMNS = ["year", "score", "ward", "age_mid", "rent_mid", "income_mid", "gender", "race_ethnicity",
                   "housing_status"]


def binned_survey(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Prepared survey (``columns`` only, segment columns by default) with bins."""
    return seg.with_bins(prepared_survey(spark, root, columns or SEGMENT_COLUMNS))


def numeric_prepared(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of the prepared survey (no text or timestamps)."""
    numeric = {f.name for f in ENRICHED_FIELDS if isinstance(f.dataType, T.NumericType)}
    return prepared_survey(spark, root, [c for c in PREPARED_COLUMNS if c in numeric])


def demographic_bins(spark: SparkSession, root: str) -> DataFrame:
    """Age, rent and income groups (label and ordinal) per prepared response."""
    out = ["response_id"]
    for spec in DEFAULT_BINS:
        out += [spec.label_col, spec.ordinal_col]
    return binned_survey(spark, root, ["age_mid", "rent_mid", "income_mid"]).select(*out)


def age_group_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Score by wave for ages in (30, 40] on current responses, before filling."""
    current = current_survey(spark, root, ["response_id", "year", "score", "age_mid"])
    rows = current.where(F.col("score").isNotNull() & (F.col("age_mid") > 30) & (F.col("age_mid") <= 40))
    return stats.score_stats(rows, ["year"])


def segment_members(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """Prepared responses of one segment: response_id, year, score."""
    return seg.select_segment(binned_survey(spark, root), selections).select("response_id", "year", "score")


def segment_summary(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """One row: responses, share of all prepared responses, mean and deviation."""
    return stats.segment_summary(binned_survey(spark, root), seg.selection_predicate(selections))


def segment_score_trend(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """Mean, median, deviation and count of the score per wave in a segment."""
    return stats.score_stats(seg.select_segment(binned_survey(spark, root), selections), ["year"])


def segment_score_distribution(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """Share of each score level 1-5 per wave in a segment."""
    return stats.score_distribution(seg.select_segment(binned_survey(spark, root), selections), ["year"])


def score_error_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per wave with deviation and standard-error bands."""
    return stats.error_band(prepared_survey(spark, root, ["year", "score"]), ["year"])


def score_distribution_by_ward_year(spark: SparkSession, root: str) -> DataFrame:
    """Score-level shares for every ward and wave pair."""
    return stats.score_distribution(prepared_survey(spark, root, ["ward", "year", "score"]), ["ward", "year"])


def score_share_long(spark: SparkSession, root: str) -> DataFrame:
    """Long-form count, wave total and share per observed (wave, score)."""
    return stats.share_long(prepared_survey(spark, root, ["year", "score"]), ["year"]) \
        .select("year", "score", "responses", "year_total", "share")


def filter_options(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """Options of the seven filters, cascading through earlier selections."""
    return seg.filter_options(binned_survey(spark, root), selections)


def feature_range(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """Min and max of every numeric prepared column within a segment."""
    numeric = numeric_prepared(spark, root).columns
    prepared = prepared_survey(spark, root, numeric + SEGMENT_COLUMNS)
    features = stats.numeric_columns(prepared, exclude=("response_id",))
    return stats.feature_range(seg.select_segment(seg.with_bins(prepared), selections), features)


def feature_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the score with every numeric prepared column."""
    prepared = numeric_prepared(spark, root)
    features = stats.numeric_columns(prepared, exclude=("response_id", "score"))
    return stats.score_correlation(prepared, features)


def score_stats_by_feature(spark: SparkSession, root: str) -> DataFrame:
    """Score profile per distinct value of every numeric prepared column."""
    prepared = numeric_prepared(spark, root)
    features = stats.numeric_columns(prepared, exclude=("response_id", "score"))
    return stats.stats_by_feature_value(prepared, features)


def score_stats_for_feature(prepared: DataFrame, feature: str) -> DataFrame:
    """Score profile by the raw values of one column (drill-down of a ranked feature)."""
    long = prepared.select(F.lit(feature).alias("feature"), F.col(feature).cast("double").alias("value"), "score")
    return stats.score_stats(long.where(F.col("value").isNotNull()), ["feature", "value"])


def score_change_by_ward(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per ward and wave and its change since the ward's previous wave."""
    per = stats.score_stats(prepared_survey(spark, root, ["ward", "year", "score"]), ["ward", "year"]).select(
        "ward", "year", "responses", "mean_score")
    return stats.change_from_previous(per, "ward", "year").select(
        "ward", "year", "responses", "mean_score", "prev_year", "prev_mean_score", "change")


def demographic_score_cube(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and count for every subset of four dimensions (a cube)."""
    dims = ["age_group", "gender", "housing_status", "ward"]
    binned = binned_survey(spark, root)
    return (binned.cube(*dims)
            .agg(F.grouping_id(*dims).cast("int").alias("grouping_mask"),
                 F.count(F.lit(1)).alias("responses"), F.avg("score").alias("mean_score"))
            .select(*dims, "grouping_mask", "responses", "mean_score"))


def segment_trend_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Score trend by wave for every single-filter segment, in one aggregate."""
    pairs = seg.single_filter_pairs(binned_survey(spark, root), ("year", "score"))
    return stats.score_stats(pairs, ["filter_name", "option", "year"])


def score_distribution_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Score-level shares by wave for every single-filter segment."""
    pairs = seg.single_filter_pairs(binned_survey(spark, root), ("year", "score"))
    return stats.score_distribution(pairs, ["filter_name", "option", "year"])


def segment_score_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of each filter value against the mean of all other rows."""
    binned = binned_survey(spark, root)
    totals = binned.agg(F.count("score").alias("_n_all"), F.sum("score").alias("_s_all"))
    per = (seg.single_filter_pairs(binned, ("score",)).groupBy("filter_name", "option")
           .agg(F.count("score").alias("responses"), F.sum("score").alias("_s"),
                F.avg("score").alias("mean_score")))
    joined = per.crossJoin(F.broadcast(totals))
    rest = F.try_divide(F.col("_s_all") - F.col("_s"),
                        F.when(F.col("_n_all") - F.col("responses") > 0, F.col("_n_all") - F.col("responses")))
    return (joined.withColumn("rest_mean_score", rest)
            .select("filter_name", "option", "responses", "mean_score", "rest_mean_score",
                    (F.col("mean_score") - F.col("rest_mean_score")).alias("gap")))


def ward_year_score_context(spark: SparkSession, root: str) -> DataFrame:
    """Responses and mean score per ward-year next to its crime and crash counts."""
    current = current_survey(spark, root, ["response_id", "year", "ward", "score"])
    scored = current.where(F.col("score").isNotNull() & F.col("ward").isNotNull())
    per = scored.groupBy("ward", "year").agg(F.count(F.lit(1)).alias("responses"),
                                             F.avg("score").alias("mean_score"))
    crime = measured(ctx.ward_year_crime_counts(crimes(spark, root)))
    crash = measured(ctx.ward_year_crash_counts(crashes(spark, root)))
    return (per.join(crime, ["ward", "year"], "left").join(crash, ["ward", "year"], "left")
            .select("ward", "year", "responses", "mean_score",
                    F.coalesce("crime_count", F.lit(0)).cast("bigint").alias("crime_count"),
                    F.coalesce("crash_count", F.lit(0)).cast("bigint").alias("crash_count")))


def segment_report(spark: SparkSession, root: str, selections: Selections = None) -> DataFrame:
    """Dashboard report of a segment in one table.

    Bins, filters, then the headline summary, the score trend by wave and the
    score distribution by wave, stacked as sections of one long result:
    section ('summary' | 'trend' | 'distribution'), year, metric, value.
    """
    binned = binned_survey(spark, root)
    member = seg.selection_predicate(selections)
    summary = stats.segment_summary(binned, member)
    segment = binned.where(member)
    trend = stats.score_stats(segment, ["year"])
    dist = stats.score_distribution(segment, ["year"])

    def melt(df: DataFrame, section: str, year: bool) -> DataFrame:
        metrics = [c for c in df.columns if c != "year"]
        y = F.col("year") if year else F.lit(None).cast("bigint")
        return df.select(F.lit(section).alias("section"), y.alias("year"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("m")).select("section", "year", "m.metric", "m.value")

    return melt(summary, "summary", False).unionByName(melt(trend, "trend", True)) \
        .unionByName(melt(dist, "distribution", True))
