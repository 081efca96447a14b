"""Question leaks against all runs of words, and survey weights against the shares they should give."""

import random

import numpy as np
import pytest

from civicspark.plans.leak_jobs import Questions, find_questions
from civicspark.plans.weight_jobs import TRAITS, rake, raked_weights, survey_weights


def _distance(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, start=1):
        before, row[0] = row[0], k
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_leaks_equal_a_search_of_all_runs():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(12)] + ["é"]
    questions = [(k, tuple(rng.choices(words, k=rng.choice([1, 3, 5, 8, 11])))) for k in range(25)] + [(99, ())]
    finder = Questions(questions)
    hits = 0
    for _ in range(60):
        text = rng.choices(words, k=rng.randrange(30))
        if rng.random() < 0.7:
            changed = list(rng.choice(questions)[1]) + ["w0"]
            changed[rng.randrange(len(changed))] = rng.choice(words)
            text[3:3] = changed
        found = {number: (similarity, passage) for number, similarity, passage in finder.find(" - ".join(text).upper())}
        expected = {}
        for number, question in questions:
            best = min((_distance(question, text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)), default=99)
            if question and 5 * best <= len(question):
                expected[number] = 1 - best / len(question)
        assert {k: s for k, (s, _) in found.items()} == pytest.approx(expected)
        for number, (similarity, passage) in found.items():
            question = dict(questions)[number]
            assert _distance(question, passage.lower().split(" - ")) == round((1 - similarity) * len(question))
        hits += len(found)
    assert hits > 50


def test_null_and_empty_texts_hold_no_question(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "Is it open?  IS it!")], "text_id long, text string")
    questions = spark.createDataFrame([(1, "is it open"), (2, None), (3, "...")], "question_id long, text string")
    assert [tuple(r) for r in find_questions(texts, questions).collect()] == [(3, 1, 1.0, "Is it open")]
    assert find_questions(texts, questions.limit(0)).count() == 0


def test_weights_give_every_wave_the_same_makeup(spark):
    rng = random.Random(1)
    rows = [(rng.choice([2019, 2021, 2021]), rng.choice("ab" + "c" * (k % 3)), rng.choice([1.0, 2.0, None])) for k in range(600)]
    rows = [r for r in rows if r != (2019, "c", None)] + [(2023, "a", 1.0), (2023, "b", 2.0)]  # 2023 cannot be balanced
    table = spark.createDataFrame(rows, "year int, x string, y double")
    found = raked_weights(table, "year", ["x", "y"]).collect()
    weights = {(r.year, r.x, r.y): r.weight for r in found}
    assert {year for (year, _, _), w in weights.items() if w is None} == {2023}
    for year in (2019, 2021):
        own = [r for r in rows if r[0] == year]
        assert np.mean([weights[r] for r in own]) == pytest.approx(1)
        for k in (1, 2):
            present = {r[k] for r in own}
            everyone = [r for r in rows if r[k] in present]
            for value in present:
                share = sum(weights[r] for r in own if r[k] == value) / len(own)
                assert share == pytest.approx(sum(r[k] == value for r in everyone) / len(everyone), abs=1e-6)


def test_contradicting_targets_have_no_weights():
    cells = [np.array([0, 1]), np.array([0, 1])]
    assert rake(cells, [np.array([0.5, 0.5]), np.array([0.4, 0.6])], np.array([3, 5])) is None
    assert rake(cells, [np.array([0.5, 0.5]), np.array([0.5, 0.5])], np.array([3, 5])) == pytest.approx([4 / 3, 0.8])


def test_survey_weights_cover_all_scored_responses(spark, data_dir):
    found = survey_weights(spark, f"{data_dir}/odd").toPandas()
    assert found["response_id"].is_unique and (found["weight"].dropna() > 0).all() and len(TRAITS) == 4
    assert found.dropna().groupby("year")["weight"].mean().to_numpy() == pytest.approx(1)
