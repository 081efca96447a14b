"""Groups of respondents who answered the satisfaction questions alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.joins import measured
from civicspark.plans.prepare import prepared_survey
from civicspark.session import output_path
from civicspark.sources.schemas import ANSWER_QUESTIONS
from civicspark.sources.store import read_latest, write_version

QUESTIONS = tuple(f"{q}_num" for q in ANSWER_QUESTIONS)


def _squared_distance(centre: Sequence[float], questions: Sequence[str]) -> Column:
    return sum(((F.col(q) - F.lit(float(x))) * (F.col(q) - F.lit(float(x))) for q, x in zip(questions, centre)), F.lit(0.0))


def _nearest(centres: Sequence[Sequence[float]], questions: Sequence[str]) -> Column:
    """Distance to the nearest centre and its number from 1; ties go to the lower number."""
    return F.array_min(F.array(*[F.struct(_squared_distance(c, questions).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centres, 1)]))


def _first_centres(sets: DataFrame, questions: Sequence[str], k: int, seed: int) -> list[tuple[float, ...]]:
    """Up to ``k`` different sets of answers, each drawn with a chance that grows with its distance from those before.

    The draw is a hash of the answers, so neither row order nor partitioning changes it.
    """
    answers, centres = F.struct(*questions), []
    while len(centres) < k:
        weight = F.col("responses") * (_nearest(centres, questions)["distance"] if centres else F.lit(1.0))
        draw = F.xxhash64(F.lit(seed), F.lit(len(centres)), *questions) / F.lit(2.0 ** 64) + 0.5
        wait = -F.log(F.greatest(draw, F.lit(1e-300))) / F.col("_weight")
        chosen = (sets.withColumn("_weight", weight).where("_weight > 0")
                  .agg(F.min(F.struct(wait.alias("wait"), answers.alias("answers"))).alias("first")).first()["first"])
        if chosen is None:
            break
        centres.append(tuple(chosen["answers"]))
    return centres


def answer_clusters(responses: DataFrame, questions: Sequence[str], k: int = 5, seed: int = 42,
                    max_turns: int = 200) -> DataFrame:
    """``responses`` with ``cluster``, a number from 1 to ``k``, by k-means on ``questions``.

    Equal sets of answers are counted first: the passes run over different sets
    only, and equal answers always share a cluster.  Each pass returns ``k``
    rows of means to the driver.  It ends once no centre moves, or after
    ``max_turns`` passes.  A cluster that loses all members starts again at the
    set of answers farthest from its centre.  Without questions, all responses
    are in cluster 1.
    """
    if not questions:
        return responses.withColumn("cluster", F.lit(1))
    sets = measured(responses.groupBy(*questions).agg(F.count("*").alias("responses")))
    centres = _first_centres(sets, questions, k, seed)
    if not centres:
        return responses.withColumn("cluster", F.lit(1))
    for _ in range(max_turns):
        near = sets.withColumn("_near", _nearest(centres, questions))
        means = [F.round(F.sum(F.col(q) * F.col("responses")) / F.sum("responses"), 9).alias(q) for q in questions]
        found = {r["cluster"]: r for r in near.groupBy(F.col("_near.cluster").alias("cluster")).agg(
            *means, F.max(F.struct(F.col("_near.distance"), F.struct(*questions).alias("answers"))).alias("_far")).collect()}
        moved = [tuple(found[i][q] for q in questions) if i in found else None for i in range(1, len(centres) + 1)]
        spare = sorted((r["_far"] for r in found.values()), key=lambda far: (far["distance"], tuple(far["answers"])))
        moved = [c if c is not None else tuple(spare.pop()["answers"]) for c in moved]
        if moved == centres:
            break
        centres = moved
    return responses.withColumn("cluster", _nearest(centres, questions)["cluster"])


def cluster_profiles(clustered: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Per cluster: its responses, mean answer to each question and mean score."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("responses"), *[F.avg(q).alias(f"mean_{q}") for q in questions], F.avg("score").alias("mean_score"))


def _clustered(spark: SparkSession, root: str, k: int, seed: int) -> DataFrame:
    """The prepared responses with their cluster; a question that nobody answered is left out."""
    prepared = measured(prepared_survey(spark, root, ["score", *QUESTIONS]))
    answered = prepared.agg(*[F.count(q).alias(q) for q in QUESTIONS]).first()
    return answer_clusters(prepared, [q for q in QUESTIONS if answered[q]], k, seed)


def respondent_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The cluster of every prepared response; the profile of each cluster is stored beside it."""
    clustered = _clustered(spark, root, k, seed)
    write_version(cluster_profiles(clustered, QUESTIONS), output_path(spark, root, "respondent_cluster_profiles"))
    return clustered.select("response_id", "cluster")


def respondent_cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """What sets the groups of respondents apart: size, mean answers and mean score of each."""
    respondent_clusters(spark, root)
    return read_latest(spark, output_path(spark, root, "respondent_cluster_profiles"))
