"""The prepared survey is made once, kept while its sources stay as they are, and made anew when one changes."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from civicspark.plans import prepare, survey_jobs
from civicspark.session import output_path
from civicspark.sources.readers import source_state
from civicspark.sources.store import MissingVersion, latest_commit, read_latest, write_version


@pytest.fixture
def root(spark, data_dir, tmp_path):
    """The source tables as folders of their own, to which a test may add files."""
    for name in (*prepare.SOURCES, "count_locations"):
        shutil.copytree(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet") \
            if os.path.isdir(f"{data_dir}/sf0.001/{name}.parquet") else spark.read.parquet(
                f"{data_dir}/sf0.001/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def _version(spark, root):
    return latest_commit(spark, output_path(spark, root, "prepared_survey"))["version"]


def test_exploration_prepares_once_and_again_after_a_change(spark, root):
    before = survey_jobs.segment_summary(spark, root).first()["responses"]
    first = _version(spark, root)
    survey_jobs.score_error_band(spark, root).collect()
    assert _version(spark, root) == first and not prepare.refresh_survey(spark, root)[1]

    survey = spark.read.parquet(f"{root}/survey_responses.parquet")
    new = survey.where("score IS NOT NULL").limit(1).withColumn("response_id", F.lit(1).cast("long"))
    new.write.mode("append").parquet(f"{root}/survey_responses.parquet")
    assert survey_jobs.segment_summary(spark, root).first()["responses"] == before + 1
    assert _version(spark, root) != first


def test_stored_rows_equal_a_fresh_build(spark, data_dir):
    stored, _ = prepare.refresh_survey(spark, f"{data_dir}/odd")
    fresh = prepare.build_survey(spark, f"{data_dir}/odd")
    assert stored.columns == fresh.columns and [f.dataType for f in stored.schema] == [f.dataType for f in fresh.schema]
    assert stored.exceptAll(fresh).count() == fresh.exceptAll(stored).count() == 0


def test_a_missing_copy_is_reported_and_made_anew(spark, root, tmp_path):
    with pytest.raises(MissingVersion):
        prepare.load_prepared(spark, str(tmp_path / "never"))
    path = str(tmp_path / "stored")
    prepare.refresh_survey(spark, root, path)
    shutil.rmtree(f"{path}/{latest_commit(spark, path)['version']}")
    with pytest.raises(MissingVersion):
        prepare.load_prepared(spark, path)
    with pytest.warns(UserWarning, match="made anew"):
        survey, rebuilt = prepare.refresh_survey(spark, root, path)
    assert rebuilt and survey.count() > 0


def test_a_reader_of_the_version_before_can_finish(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([(0,)], "x int").write.parquet(f"{path}/v-of-another-run")
    readers = []
    for k in range(4):
        write_version(spark.createDataFrame([(k,)], "x int"), path, keep=2)
        readers.append(read_latest(spark, path))
    assert [r.collect()[0]["x"] for r in readers[2:]] == [2, 3]
    assert len([f for f in os.listdir(path) if f.startswith("v-")]) == 3  # two of its own, and the other run's


def test_state_follows_the_files(spark, root):
    state = source_state(spark, root, prepare.SOURCES)
    assert source_state(spark, root, prepare.SOURCES) == state
    spark.range(1).write.mode("append").parquet(f"{root}/crash_reports.parquet")
    assert source_state(spark, root, prepare.SOURCES) != state
    assert source_state(spark, root, ["survey_responses"]) == source_state(spark, root, ["survey_responses"])


def test_only_prepared_columns_are_carried_through_the_build(spark, root, monkeypatch):
    """Free text and answer labels, most of a survey row, aren't shuffled to find the current versions."""
    carried, current = [], prepare.current_survey
    monkeypatch.setattr(prepare, "current_survey", lambda spark, root, columns=None: carried.append(columns) or current(spark, root, columns))
    assert prepare.build_survey(spark, root).columns == prepare.PREPARED_COLUMNS
    assert set(carried[0]) == {"response_id", *prepare.PREPARED_COLUMNS} & set(prepare.SURVEY_RESPONSES.fieldNames())


def test_contexts_share_one_pass_over_each_feed(spark, data_dir, monkeypatch):
    root, passes = f"{data_dir}/sf0.001", []
    apart = prepare.yearly_context(spark, root), prepare.ward_year_context(spark, root)
    for name in ("crashes", "crimes"):
        monkeypatch.setattr(prepare, name, lambda *args, name=name, read=getattr(prepare, name): passes.append(name) or read(*args))
    prepare.enriched_survey(spark, root)
    assert sorted(passes) == ["crashes", "crimes"]
    incidents = prepare.incident_counts(spark, root)
    shared = prepare.yearly_context(spark, root, incidents), prepare.ward_year_context(spark, root, incidents)
    for one, other in zip(apart, shared):
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))
