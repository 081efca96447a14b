"""Streaming jobs: several micro-batches and a restart give the batch answer."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from civicspark.streaming import jobs as S
from compare import compare, reference


def _split_source(spark, data_dir, name, parts):
    """Copies one source table into ``parts`` files, arriving one per batch."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="civicspark-stream-src-")
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return out, chunks


def _write_part(folder, name, chunk, i):
    sub = os.path.join(folder, f"part{i}")
    os.makedirs(sub, exist_ok=True)
    pq.write_table(chunk, os.path.join(sub, f"{name}.parquet"))


def test_current_responses_survive_restart(spark, data_dir):
    folder, chunks = _split_source(spark, data_dir, "survey_responses", 3)
    root = os.path.join(folder, "*")
    _write_part(folder, "survey_responses", chunks[0], 0)
    S.stream_current_responses(spark, root, max_files=1)
    for i in (1, 2):
        _write_part(folder, "survey_responses", chunks[i], i)
    got = S.stream_current_responses(spark, root, max_files=1).toPandas()
    # rerunning with nothing new must not change anything
    again = S.stream_current_responses(spark, root, max_files=1).toPandas()
    want = reference(os.path.join(data_dir, "sf0.001"), "stream_current_responses")
    assert compare(got, want) is None
    assert compare(again, want) is None


def test_score_by_ward_year_applies_corrections_incrementally(spark, data_dir):
    folder, chunks = _split_source(spark, data_dir, "survey_responses", 4)
    for i, c in enumerate(chunks):
        _write_part(folder, "survey_responses", c, i)
    got = S.stream_score_by_ward_year(spark, os.path.join(folder, "*"), max_files=1).toPandas()
    want = reference(os.path.join(data_dir, "sf0.001"), "stream_score_by_ward_year")
    assert compare(got, want) is None


def test_crime_monthly_counts_over_batches(spark, data_dir):
    folder, chunks = _split_source(spark, data_dir, "crime_reports", 3)
    for i, c in enumerate(chunks):
        _write_part(folder, "crime_reports", c, i)
    got = S.stream_crime_monthly_counts(spark, os.path.join(folder, "*"), max_files=1).toPandas()
    want = reference(os.path.join(data_dir, "sf0.001"), "stream_crime_monthly_counts")
    assert compare(got, want) is None


def test_tables_stored_as_folders_of_part_files_give_the_same_result(spark, data_dir, tmp_path):
    reports = spark.read.parquet(f"{data_dir}/sf0.001/crime_reports.parquet")
    for kind, parts in (("one", 1), ("three", 3)):
        reports.repartition(parts).write.parquet(str(tmp_path / kind / "crime_reports.parquet"))
    results = [sorted(map(tuple, S.stream_crime_monthly_counts(spark, root).collect()), key=str)
               for root in (f"{data_dir}/sf0.001", str(tmp_path / "one"), str(tmp_path / "three"))]
    assert results[0] and results[0] == results[1] == results[2]


def test_changed_context_reaches_reports_and_streams_in_one_session(spark, data_dir, tmp_path):
    from civicspark.plans.prepare import prepare_survey

    for name in ("survey_responses", "crash_reports", "traffic_counts"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
    reports = spark.read.parquet(f"{data_dir}/sf0.001/crime_reports.parquet").where("year_reported = 2019")
    link = tmp_path / "crime_reports.parquet"
    counts = []
    for share in (2, 1):
        version = tmp_path / f"version-{share}"
        reports.where(f"pmod(incident_id, 2) < {share}").write.parquet(str(version))
        link.unlink(missing_ok=True)
        link.symlink_to(version)
        expected = reports.where(f"pmod(incident_id, 2) < {share}").select("incident_id", "offense_seq").distinct().count()
        for job in (prepare_survey, S.stream_prepared_survey):
            seen = {r[0] for r in job(spark, str(tmp_path)).where("year = 2019").select("crime_count").distinct().collect()}
            assert seen == {expected}
        counts.append(expected)
    assert counts[0] > counts[1]


@pytest.mark.parametrize("table, job, writer", [
    ("crime_reports", S.stream_crime_monthly_counts, "write_changed"), ("survey_responses", S.stream_score_by_ward_year, "write_changed")])
def test_a_job_stopped_between_its_two_writes_goes_on_rightly(spark, data_dir, monkeypatch, table, job, writer):
    folder, chunks = _split_source(spark, data_dir, table, 3)
    for i, c in enumerate(chunks):
        _write_part(folder, table, c, i)
    write, calls = getattr(S, writer), []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped by the test")
        write(*args)
    monkeypatch.setattr(S, writer, stopping)
    with pytest.raises(Exception, match="stopped by the test"):
        job(spark, os.path.join(folder, "*"), max_files=1)
    got = job(spark, os.path.join(folder, "*"), max_files=1).toPandas()
    assert len(calls) == 4 and compare(got, reference(os.path.join(data_dir, "sf0.001"), job.__name__)) is None
