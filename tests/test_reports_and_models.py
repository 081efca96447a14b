"""Queries whose result has no reference SQL: laws that must hold between them and the tables."""

import pytest
from civicspark.plans import model_jobs, prepare, quality_jobs, survey_jobs
from civicspark.sources.readers import read_source


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_approximate_reports_stay_near_the_exact_ones(spark, root):
    survey = read_source(spark, root, "survey_responses")
    exact = {(r.year, r.source): r.n for r in survey.select("year", "source", "response_id").distinct()
             .groupBy("year", "source").count().withColumnRenamed("count", "n").collect()}
    found = quality_jobs.approx_distinct_responses_by_wave(spark, root).toPandas()
    assert len(found) == len(exact)
    column = "approx_responses"
    for row in found.to_dict("records"):
        assert row[column] == pytest.approx(exact[row["year"], row["source"]], rel=0.02, abs=1)
    quantiles = quality_jobs.approx_traffic_count_quantiles(spark, root).toPandas()
    ordered = ["p50", "p90", "p99"]
    assert (quantiles[ordered].diff(axis=1).iloc[:, 1:].min() >= 0).all()


def test_segment_report_stacks_its_three_parts(spark, root):
    chosen = {"gender": "Female"}
    report = {(r.section, r.year, r.metric): r.value for r in survey_jobs.segment_report(spark, root, chosen).collect()}
    summary = survey_jobs.segment_summary(spark, root, chosen).first()
    assert report["summary", None, "mean_score"] == pytest.approx(summary["mean_score"])
    for row in survey_jobs.segment_score_trend(spark, root, chosen).collect():
        assert report["trend", row["year"], "mean_score"] == pytest.approx(row["mean_score"])
    shares = [v for (section, _, metric), v in report.items() if section == "distribution" and metric.startswith("share")]
    assert sum(shares) == pytest.approx(len({y for s, y, _ in report if s == "distribution"}))


def test_tuning_stores_its_trials_and_explanation_uses_them(spark, root):
    trials = model_jobs.tune_model(spark, root).toPandas()
    assert sorted(trials["rank"]) == list(range(1, 11)) and trials.sort_values("rank")["mean_f1"].is_monotonic_decreasing
    best, stored = trials.set_index("rank").loc[1], model_jobs.stored_best_params(spark, root)
    assert (best["eta"], best["max_depth"]) == (stored.eta, stored.max_depth)
    ranked = model_jobs.explain_segment(spark, root).toPandas()
    assert list(ranked["rank"]) == [1, 2, 3, 4, 5] and ranked["combined_score"].is_monotonic_decreasing
    nobody = model_jobs.explain_segment(spark, root, {"gender": "nobody"}).first()
    assert nobody["reason"] == "empty"


def test_pruned_columns_follow_the_stored_table(spark, root, tmp_path):
    read_source(spark, root, "survey_responses").selectExpr("*", "1.5D AS noise", "'x' AS noi").write.parquet(
        str(tmp_path / "survey_responses.parquet"))
    names = [r.column_name for r in model_jobs.prune_model_columns(spark, str(tmp_path)).orderBy("position").collect()]
    assert "noise" in names and "noi" not in names and [n for n in names if n != "noise"] == prepare.PREPARED_COLUMNS
