"""Traffic counts that cannot be right, and how far they shift the yearly means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.operators.joins import measured
from civicspark.session import output_path
from civicspark.sources.readers import read_distinct
from civicspark.sources.store import write_version

#: A count this many times the usual distance from the usual count is an outlier.
FACTOR = 20
GROUP = ["location_id", "mode"]


def median_of_counted(values: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """The exact median of ``value`` per group, from rows that stand for ``n`` equal ones.

    A station that holds a large share of all rows has few different counts, so
    no task sees more than these.
    """
    counted = values.groupBy(*keys, value.alias("value")).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*keys)
    upto, held = F.sum("n").over(whole.orderBy("value")), F.sum("n").over(whole)
    ranked = counted.select(*keys, "value", upto.alias("upto"), held.alias("held"))
    # The two middle ones, which are one and the same where their number is odd.
    middle = [F.min(F.when(2 * F.col("upto") >= F.col("held") + more, F.col("value"))) for more in (0, 1)]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median"))


def usual_counts(counts: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    """Per group: the median ``usual_count`` and the median distance from it, ``spread``, at least 1."""
    values = measured(counts.groupBy(*keys, "count").agg(F.count("*").alias("n")))
    usual = median_of_counted(values, keys, F.col("count")).withColumnRenamed("median", "usual_count")
    usual = measured(usual)
    spread = median_of_counted(values.join(usual, keys), keys, F.abs(F.col("count") - F.col("usual_count")))
    return usual.join(spread, keys).select(*keys, "usual_count", F.greatest("median", F.lit(1.0)).alias("spread"))


def traffic_count_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Counts far off what their station usually sees in that mode.

    Also publishes ``traffic_means``: per year and mode the mean count with and
    without the outliers.
    """
    rows = read_distinct(spark, root, "traffic_counts", ("year", *GROUP, "interval_start", "count")).where(F.col("count").isNotNull())
    judged = rows.join(measured(usual_counts(rows)), GROUP).withColumn(
        "outlier", F.abs(F.col("count") - F.col("usual_count")) > FACTOR * F.col("spread"))
    means = judged.groupBy("year", "mode").agg(
        F.count("*").alias("intervals"), F.count_if("outlier").alias("outliers"), F.avg("count").alias("mean_count"),
        F.avg(F.when(~F.col("outlier"), F.col("count"))).alias("mean_without_outliers"))
    write_version(means, output_path(spark, root, "traffic_means"), keep=2)
    return judged.where("outlier").select("count_id", *GROUP, "interval_start", "count", "usual_count", "spread")
