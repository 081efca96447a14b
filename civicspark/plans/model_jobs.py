"""Modelling jobs: feature preparation, split, training, evaluation, importance.

The score model is a five-class gradient-boosted tree ensemble
(``civicspark.operators.boosting``) trained on the prepared survey.  Every
job here reads the source tables through the prepared-survey plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civicspark.functions.columns import is_whole_in, round_half_even
from civicspark.operators import boosting, importance
from civicspark.operators import segments as seg
from civicspark.operators.cleaning import column_modes, null_counts, prune_columns
from civicspark.operators.features import (SCALED_COLUMNS, apply_minmax, feature_matrix, feature_names,
                                           fit_minmax, fit_transform, labelled_rows, transform)
from civicspark.operators.joins import measured
from civicspark.operators.metrics import accuracy_and_weighted_f1
from civicspark.operators.sampling import holdout_split as split_rows
from civicspark.operators.tuning import best_params, cross_validate, draw_candidates
from civicspark.plans.prepare import CONTEXT_FIELDS, current_survey, prepared_survey
from civicspark.plans.survey_jobs import SEGMENT_COLUMNS, binned_survey, numeric_prepared, score_stats_for_feature
from civicspark.session import output_path
from civicspark.sources.readers import table_path
from civicspark.sources.store import read_latest, write_version

SEED = 42
NUM_CLASS = 5

# ---------------------------------------------------------------- preparation

def prune_model_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which enriched-survey columns are kept for modelling, and in what order: those of the stored table and the context."""
    survey = spark.read.parquet(table_path(root, "survey_responses")).schema
    kept = prune_columns([*survey.fields, *CONTEXT_FIELDS])
    rows = [(i, name, is_num) for i, (name, is_num) in enumerate(kept, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, is_numeric boolean")


def impute_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value (ties: smallest) and NULL count per survey column."""
    current = current_survey(spark, root).where(F.col("score").isNotNull())
    cols = [f.name for f in current.schema.fields if f.name != "response_id"
            and isinstance(f.dataType, (T.NumericType, T.StringType))]
    numeric = {f.name for f in current.schema.fields if isinstance(f.dataType, T.NumericType)}
    cast = current.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in cols])
    modes = column_modes(cast, cols)
    slot_cols = [c for c in modes.columns if c.startswith("slot_")]
    dtypes = dict(cast.dtypes)
    num_slot = next((s for s in slot_cols if modes.schema[s].dataType == T.DoubleType()), None)
    txt_slot = next((s for s in slot_cols if modes.schema[s].dataType == T.StringType()), None)
    nulls = null_counts(cast, cols)
    kinds = spark.createDataFrame([(c, dtypes[c] == "double") for c in cols], "column_name string, numeric boolean")
    fill_number = F.col(num_slot) if num_slot else F.lit(None).cast("double")
    fill_text = F.col(txt_slot) if txt_slot else F.lit(None).cast("string")
    return (nulls.join(kinds, "column_name").join(modes, "column_name", "left")
            .select("column_name", F.col("null_count").cast("bigint"),
                    F.when(F.col("numeric"), fill_number).alias("fill_number"),
                    F.when(~F.col("numeric"), fill_text).alias("fill_text")))


def scale_context_features(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled context and money columns over the prepared survey."""
    prepared = prepared_survey(spark, root, list(SCALED_COLUMNS)).select("response_id", *SCALED_COLUMNS)
    return apply_minmax(prepared, fit_minmax(prepared, SCALED_COLUMNS), SCALED_COLUMNS)


def model_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature table the score model trains on."""
    return feature_matrix(measured(numeric_prepared(spark, root)))


def _split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(measured(labelled_rows(prepared_survey(spark, root, ["score"]))), seed=SEED)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded stratified 80/20 split: response_id, label, in_test."""
    return _split(spark, root).select("response_id", "label", "in_test")


def fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Five class-balanced folds of the training rows."""
    return _split(spark, root).where(~F.col("in_test")).select("response_id", "label", "fold")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 of a stand-in predictor, per wave and overall.

    The stand-in predicts the score class from the life-satisfaction answer
    (both whole numbers 1-5), which exercises the metric on real rows.
    """
    current = current_survey(spark, root, ["response_id", "year", "score", "life_satisfaction_num"])
    pairs = current.where(is_whole_in("score", 1, 5) & is_whole_in("life_satisfaction_num", 1, 5)).select(
        "year", (F.col("score") - 1).cast("int").alias("label"),
        (F.col("life_satisfaction_num") - 1).cast("int").alias("prediction"))
    per_year = accuracy_and_weighted_f1(pairs, ["year"])
    overall = accuracy_and_weighted_f1(pairs).select(F.lit(None).cast("bigint").alias("year"), "*")
    return per_year.unionByName(overall).select("year", "rows", "accuracy", "weighted_f1")


# ---------------------------------------------------------------- training

def _store_nodes(spark: SparkSession, root: str, model: boosting.BoostedModel, name: str) -> DataFrame:
    path = output_path(spark, root, name)
    write_version(model.node_frame(spark), path)
    return read_latest(spark, path)


def _matrix_features(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c not in ("response_id", "label")]


def fit_on_matrix(matrix: DataFrame, params: boosting.BoostParams = boosting.BoostParams()) -> boosting.BoostedModel:
    return boosting.fit(matrix, _matrix_features(matrix), params, NUM_CLASS)


def full_model(spark: SparkSession, root: str,
               params: boosting.BoostParams = boosting.BoostParams()) -> boosting.BoostedModel:
    """The score model fitted on every labelled row of the prepared survey."""
    return fit_on_matrix(model_feature_matrix(spark, root), params)


def fit_score_model(spark: SparkSession, root: str,
                    params: boosting.BoostParams = boosting.BoostParams()) -> DataFrame:
    """Fit the model on every labelled row; store and return its node table."""
    model = full_model(spark, root, params)
    return _store_nodes(spark, root, model, "score_model_nodes").select(*boosting.NODE_SCHEMA.fieldNames())


def train_test(labelled: DataFrame, seed: int = SEED) -> tuple[DataFrame, list[str]]:
    """Split, then scale and fill with statistics of the training rows only."""
    split = measured(split_rows(measured(labelled), seed=seed))
    features = feature_names(labelled)
    train = split.where(~F.col("in_test"))
    scaling, fills = fit_transform(train, features)
    ready = transform(split, scaling, fills, features)
    return ready.withColumn("fold", F.when(F.col("in_test"), 1).otherwise(0)), features


def _predict_held_out(labelled: DataFrame, params: boosting.BoostParams) -> DataFrame:
    """Fit on the training rows of the split, predict its test rows."""
    ready, features = train_test(labelled)
    train = ready.where(~F.col("in_test")).select("response_id", "label", *features)
    model = boosting.fit(train, features, params, NUM_CLASS)
    return boosting.predict(model, ready.where(F.col("in_test")), keep=("response_id", "label"))


def predict_scores(spark: SparkSession, root: str,
                   params: boosting.BoostParams = boosting.BoostParams()) -> DataFrame:
    """Held-out predictions of a model trained on the training rows only."""
    return _predict_held_out(labelled_rows(numeric_prepared(spark, root)), params)


def _rounded_metrics(preds: DataFrame) -> DataFrame:
    m = accuracy_and_weighted_f1(preds)
    return m.select(F.col("rows").alias("test_rows"), round_half_even("accuracy", 3).alias("accuracy"),
                    round_half_even("weighted_f1", 3).alias("weighted_f1"))


def evaluate_score_model(spark: SparkSession, root: str,
                         params: boosting.BoostParams = boosting.BoostParams()) -> DataFrame:
    """Held-out accuracy and weighted F1 (3 places, half to even)."""
    return _rounded_metrics(predict_scores(spark, root, params))


def split_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split count, mean gain and mean cover per feature of the fitted model."""
    return importance.split_importance(full_model(spark, root).node_frame(spark))


def combined_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top five features by the weighted blend of normalised importances."""
    return importance.combined_importance(split_importance(spark, root), top_n=5)


def top_k_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """Top five features separately by split count, gain and cover."""
    return importance.top_k_per_metric(split_importance(spark, root), k=5)


# ---------------------------------------------------------------- tuning

def _tune(labelled: DataFrame, candidates: int = 10) -> tuple[DataFrame, DataFrame, list[str]]:
    split = measured(split_rows(measured(labelled), seed=SEED))
    features = feature_names(labelled)
    train = split.where(~F.col("in_test")).select("response_id", "label", "fold", *features)
    trials = cross_validate(train, features, draw_candidates(candidates, SEED), folds=5, num_class=NUM_CLASS)
    return trials, train, features


def _trials_path(spark: SparkSession, root: str) -> str:
    """Where the trials of the tables under ``root`` are stored."""
    return output_path(spark, root, "tuning_trials")


def tune_model(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Search ten grid points by 5-fold CV, store the ranked trials, refit the best."""
    trials, train, features = _tune(labelled_rows(numeric_prepared(spark, root)))
    path = out_path or _trials_path(spark, root)
    write_version(trials, path)
    stored = read_latest(spark, path)
    best = best_params(stored)
    # Like the score model, the tuned one has its thresholds in scaled units.
    ready = transform(train.drop("fold"), *fit_transform(train, features), features)
    refit = boosting.fit(ready, features, best, NUM_CLASS)
    _store_nodes(spark, root, refit, "tuned_model_nodes")
    return stored.select("candidate", "eta", "min_child_weight", "gamma", "max_depth", "mean_f1", "rank")


def stored_best_params(spark: SparkSession, root: str) -> boosting.BoostParams | None:
    """Rank-1 parameters of the latest stored search over the tables under ``root``."""
    trials = read_latest(spark, _trials_path(spark, root))
    return None if trials is None else best_params(trials)


# ---------------------------------------------------------------- segments

def trainability(labels: DataFrame, keys: tuple[str, ...] = (), folds: int = 5,
                 test_share: float = 0.2) -> DataFrame:
    """Class counts and the first failing training check per group of ``keys``.

    Checks, in order: 'empty', 'one_class' (fewer than two labels),
    'class_too_small' (a class with one row), 'too_few_for_folds' (no class
    keeps ``folds`` rows after its hold-out quota).  Works on the small
    (keys, label) count table only.
    """
    counts = labels.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    n_all = F.sum("n").over(whole)
    t = F.ceil(F.lit(test_share) * n_all).cast("bigint")
    q = (counts.withColumn("_N", n_all).withColumn("_T", t)
         .withColumn("_base", F.expr("_T * n div _N"))
         .withColumn("_rem", F.pmod(F.col("_T") * F.col("n"), F.col("_N"))))
    order = whole.orderBy(F.col("_rem").desc(), F.col("label"))
    q = (q.withColumn("_left", F.col("_T") - F.sum("_base").over(whole))
         .withColumn("_pos", F.row_number().over(order))
         .withColumn("quota", F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)))
    grouped = q.groupBy(*keys) if keys else q.groupBy()
    agg = grouped.agg(F.sum("n").cast("bigint").alias("responses"), F.count(F.lit(1)).cast("bigint").alias("classes"),
                      F.min("n").cast("bigint").alias("min_class_rows"),
                      F.max(F.col("n") - F.col("quota")).alias("_keep"))
    return agg


def _reason(responses, classes, min_rows, keep, folds: int = 5):
    r = F.coalesce(responses, F.lit(0))
    return (F.when(r == 0, "empty").when(F.coalesce(classes, F.lit(0)) < 2, "one_class")
            .when(min_rows < 2, "class_too_small").when(keep < folds, "too_few_for_folds"))


def segment_trainability(spark: SparkSession, root: str, selections: Mapping[str, object] | None = None) -> DataFrame:
    """Whether the score model can be tuned and trained on one segment, and why not."""
    binned = binned_survey(spark, root)
    labels = seg.select_segment(binned, selections).select((F.col("score") - 1).cast("int").alias("label"))
    agg = trainability(labels)
    one = spark.range(1).select(F.lit(1).alias("_k"))
    res = one.join(agg.withColumn("_k", F.lit(1)), "_k", "left")
    reason = _reason(F.col("responses"), F.col("classes"), F.col("min_class_rows"), F.col("_keep"))
    return res.select(F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
                      F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"),
                      "min_class_rows", reason.alias("reason"), reason.isNull().alias("trainable"))


def segment_trainability_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Trainability of every single-filter segment offered by the filters."""
    binned = binned_survey(spark, root)
    options = seg.filter_options(binned).select("filter_name", "option")
    pairs = seg.single_filter_pairs(binned, ("score",)).select(
        "filter_name", "option", (F.col("score") - 1).cast("int").alias("label"))
    agg = trainability(pairs, ("filter_name", "option"))
    res = options.join(agg, ["filter_name", "option"], "left")
    reason = _reason(F.col("responses"), F.col("classes"), F.col("min_class_rows"), F.col("_keep"))
    return res.select("filter_name", "option", F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
                      F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"), "min_class_rows",
                      reason.alias("reason"), reason.isNull().alias("trainable"))


EXPLAIN_SCHEMA = "rank int, feature string, combined_score double, accuracy double, weighted_f1 double, reason string"


def explain_segment(spark: SparkSession, root: str, selections: Mapping[str, object] | None = None,
                    drill_feature: str | None = None) -> DataFrame:
    """Tune or reuse parameters, evaluate, refit on the segment, rank five features.

    With no selection the stored rank-1 parameters of the tuning job are
    reused (the search runs first if none are stored); otherwise the
    segment's own training rows are tuned.  The refitted model stays with
    the result (``explain_segment_model``) so its importances are never
    those of another segment.
    """
    result, _, _ = explain_segment_model(spark, root, selections, drill_feature)
    return result


def explain_segment_model(spark: SparkSession, root: str, selections: Mapping[str, object] | None = None,
                          drill_feature: str | None = None):
    """(ranked features, fitted model or None, score profile by the drill feature or None).

    The drill feature defaults to the top-ranked one; its profile is the
    score statistics per raw value within the segment.
    """
    check = segment_trainability(spark, root, selections).first()
    if not check["trainable"]:
        row = [(None, None, None, None, None, check["reason"])]
        return spark.createDataFrame(row, EXPLAIN_SCHEMA), None, None
    numeric = numeric_prepared(spark, root).columns
    binned = binned_survey(spark, root, numeric + SEGMENT_COLUMNS)
    segment = seg.select_segment(binned, selections).drop(
        *[c for c in binned.columns if c.endswith("_group") or c.endswith("_bin")])
    labelled = labelled_rows(segment)
    if seg.is_unfiltered(selections):
        params = stored_best_params(spark, root)
        if params is None:
            tune_model(spark, root)
            params = stored_best_params(spark, root)
    else:
        trials, _, _ = _tune(labelled)
        params = best_params(trials)
    ready, features = train_test(labelled)
    matrix = model_feature_matrix(spark, root) if seg.is_unfiltered(selections) else feature_matrix(measured(segment))
    judged, model = boosting.fit_all([(ready.where(~F.col("in_test")), features), (matrix, _matrix_features(matrix))], params, NUM_CLASS)
    predicted = boosting.predict(judged, ready.where(F.col("in_test")), keep=("response_id", "label"))
    metrics = _rounded_metrics(predicted).first()
    ranked = importance.combined_importance(importance.split_importance(model.node_frame(spark)), top_n=5)
    result = ranked.select("rank", "feature", "combined_score",
                           F.lit(metrics["accuracy"]).cast("double").alias("accuracy"),
                           F.lit(metrics["weighted_f1"]).cast("double").alias("weighted_f1"),
                           F.lit(None).cast("string").alias("reason"))
    if drill_feature is None:
        top = result.where(F.col("rank") == 1).select("feature").first()
        drill_feature = top["feature"] if top else None
    profile = score_stats_for_feature(segment, drill_feature) if drill_feature else None
    return result, model, profile
