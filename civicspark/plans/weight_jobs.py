"""Weights that give every survey wave the same makeup, so that trends don't follow who happened to answer.

Raking: each trait in turn has its categories scaled to their targets, until
all of them fit at once.  Rows with equal traits share a weight, so only the
counts of trait combinations are needed, a few thousand per wave.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.joins import measured
from civicspark.operators.segments import with_bins
from civicspark.plans.prepare import current_survey
from civicspark.session import output_path, ship_package
from civicspark.sources.store import write_version

TRAITS = ("ward", "age_group", "gender", "housing_status")
#: How near every share has to come to its target, and the rounds after which a wave counts as impossible.
NEAR, ROUNDS = 1e-6, 20_000


def rake(cells: Sequence[np.ndarray], targets: Sequence[np.ndarray], counts: np.ndarray) -> np.ndarray | None:
    """A weight per cell, a product of one factor per trait, or None if no positive weights meet the targets.

    ``cells`` has the category of each cell, trait by trait, ``targets`` the
    share wanted of each category, ``counts`` the rows of each cell.
    """
    weighted, total = counts.astype(float), counts.sum()
    for _ in range(ROUNDS):
        for category, target in zip(cells, targets):
            shares = np.bincount(category, weighted, len(target)) / total
            weighted = weighted * (target / shares)[category]
        off = max(np.abs(np.bincount(c, weighted, len(t)) / total - t).max() for c, t in zip(cells, targets))
        if off < NEAR / 1e4:
            break
    return weighted / counts if off <= NEAR else None


def raked_weights(rows: DataFrame, wave: str, traits: Sequence[str]) -> DataFrame:
    """``weight`` for each combination of ``wave`` and ``traits`` in ``rows``; null for waves that cannot be balanced.

    A category's target is its share of all rows, rescaled to the categories
    that its wave has.  Nulls are a category of their own.
    """
    ship_package(rows.sparkSession)
    counts = measured(rows.groupBy(wave, *traits).agg(F.count("*").alias("n")))
    for trait in traits:
        shares = measured(counts.groupBy(F.col(trait).alias("category")).agg(F.sum("n").cast("double").alias(f"{trait}_all")))
        counts = counts.join(shares, F.col(trait).eqNullSafe(F.col("category"))).drop("category")

    def balance(cells: pd.DataFrame) -> pd.DataFrame:
        codes, targets = [], []
        for trait in traits:
            code, _ = pd.factorize(cells[trait], use_na_sentinel=False)
            wanted = np.zeros(code.max() + 1)
            wanted[code] = cells[f"{trait}_all"]
            codes.append(code)
            targets.append(wanted / wanted.sum())
        found = rake(codes, targets, cells["n"].to_numpy())
        return cells[[wave, *traits]].assign(weight=np.nan if found is None else found)

    schema = ", ".join(f"`{c}` {t}" for c, t in counts.select(wave, *traits).dtypes)
    return counts.groupBy(wave).applyInPandas(balance, f"{schema}, weight double").withColumn("weight", F.nanvl("weight", F.lit(None).cast("double")))


def survey_weights(spark: SparkSession, root: str) -> DataFrame:
    """A weight per scored response, so that every wave has the makeup of all waves together.

    Also publishes ``weighted_means``, each wave's mean score with and without
    weights, and ``weighted_shares``, each category's share of its wave before
    and after.  Text traits compare without case and outer white space.
    """
    columns = ["response_id", "year", "score", "ward", "age_mid", "rent_mid", "income_mid", "gender", "housing_status"]
    rows = with_bins(current_survey(spark, root, columns).where(F.col("score").isNotNull()))
    texts = [F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).alias(c) for c in ("gender", "housing_status")]
    rows = measured(rows.select("response_id", "year", "score", "ward", "age_group", *texts))
    weights = measured(raked_weights(rows, "year", TRAITS)).withColumnsRenamed({c: f"of_{c}" for c in ("year", *TRAITS)})
    weighted = measured(rows.join(weights, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("year", *TRAITS)]))

    means = weighted.groupBy("year").agg(F.count("*").alias("responses"), F.avg("score").alias("mean_score"), (
        F.sum(F.col("score") * F.col("weight")) / F.sum("weight")).alias("weighted_mean_score"))
    write_version(means, output_path(spark, root, "weighted_means"), keep=2)
    category = F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("category")) for t in TRAITS])).alias("c")
    totals = weighted.groupBy(F.col("year").alias("of")).agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    shares = (weighted.select("year", "weight", category).groupBy("year", "c.trait", "c.category")
              .agg(F.count("*").alias("rows"), F.sum("weight").alias("weights")).join(totals, F.col("year") == F.col("of"))
              .select("year", "trait", "category", (F.col("rows") / F.col("n")).alias("share"), (F.col("weights") / F.col("w")).alias("weighted_share")))
    write_version(shares, output_path(spark, root, "weighted_shares"), keep=2)
    return weighted.select("response_id", "year", "weight")
