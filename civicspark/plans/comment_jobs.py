"""What unhappy respondents write about, next to happy ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.plans.prepare import current_survey

#: Whatever separates words: anything but letters, marks and decimal digits.
GAPS = r"[^\p{L}\p{M}\p{Nd}]+"
HAPPY, UNHAPPY = 4, 2


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), GAPS), lambda word: word != "")


def terms_of(words: Column) -> Column:
    """Every word and every pair of neighbours, once each."""
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_union(words, pairs)


def comment_terms_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Per term: the happy and unhappy comments that contain it, and how much it is typical of the unhappy.

    ``log_odds`` compares the odds of the term in both kinds of comments; half a
    comment is added on each side, so rare terms give no extreme values.
    """
    current = current_survey(spark, root, ["response_id", "score", "comment"])
    comments = current.where(F.col("comment").isNotNull() & ((F.col("score") >= HAPPY) | (F.col("score") <= UNHAPPY))) \
        .select((F.col("score") >= HAPPY).alias("happy"), words_of(F.col("comment")).alias("words"))
    totals = comments.agg(F.count_if("happy").alias("all_happy"), F.count_if(~F.col("happy")).alias("all_unhappy"))
    counted = comments.select("happy", F.explode(terms_of(F.col("words"))).alias("term")).groupBy("term").agg(
        F.count_if("happy").alias("happy_comments"), F.count_if(~F.col("happy")).alias("unhappy_comments"))

    def log_odds(found: str, among: str) -> Column:
        return F.log((F.col(found) + 0.5) / (F.col(among) - F.col(found) + 0.5))
    # The totals are a single row.
    return counted.crossJoin(F.broadcast(totals)).select(
        "term", "happy_comments", "unhappy_comments",
        (log_odds("unhappy_comments", "all_unhappy") - log_odds("happy_comments", "all_happy")).alias("log_odds"))
