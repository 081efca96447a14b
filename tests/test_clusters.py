"""Clusters of answers: everyone is with the nearest centre, whatever the order of rows."""

import random

from civicspark.plans.cluster_jobs import answer_clusters, cluster_profiles

QUESTIONS = ["a", "b"]


def _groups(df):
    return {r["response_id"]: r["cluster"] for r in df.collect()}


def test_each_response_is_nearest_to_its_own_centre(spark):
    rng = random.Random(1)
    rows = [(i, float(rng.randint(1, 5)), float(rng.randint(1, 5)), 3.0) for i in range(300)]
    schema = "response_id long, a double, b double, score double"
    clustered = answer_clusters(spark.createDataFrame(rows, schema), QUESTIONS, k=4)
    found = _groups(clustered)
    centres = {r["cluster"]: (r["mean_a"], r["mean_b"]) for r in cluster_profiles(clustered, QUESTIONS).collect()}
    assert set(centres) == {1, 2, 3, 4}
    for i, a, b, _ in rows:
        far = {c: (a - x) ** 2 + (b - y) ** 2 for c, (x, y) in centres.items()}
        assert far[found[i]] <= min(far.values()) + 1e-6
    rng.shuffle(rows)
    assert _groups(answer_clusters(spark.createDataFrame(rows, schema).repartition(5), QUESTIONS, k=4)) == found


def test_few_sets_of_answers_and_no_rows(spark):
    schema = "response_id long, a double, b double"
    found = _groups(answer_clusters(spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 5.0, 1.0)], schema), QUESTIONS))
    assert found[1] == found[2] != found[3]
    assert _groups(answer_clusters(spark.createDataFrame([], schema), QUESTIONS)) == {}
