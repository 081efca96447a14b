"""The versioned store publishes whole versions only."""

import os
import tempfile

from pyspark.sql import types as T

from civicspark.sources import store
from civicspark.sources.store import latest_commit, read_changed, read_latest, write_changed, write_version


def test_latest_version_wins_and_unpublished_folders_are_ignored(spark):
    path = tempfile.mkdtemp(prefix="civicspark-store-")
    assert read_latest(spark, path) is None
    write_version(spark.createDataFrame([(1,)], "x int"), path)
    write_version(spark.createDataFrame([(2,), (3,)], "x int"), path, batch_id=7)
    # a version folder without a commit record, as left by a stopped job
    spark.createDataFrame([(99,)], "x int").write.parquet(os.path.join(path, "v-9999999999999999999-stopped"))
    assert sorted(r["x"] for r in read_latest(spark, path).collect()) == [2, 3]
    assert latest_commit(spark, path)["batch_id"] == 7


def test_changes_add_up_to_the_latest_row_of_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MOST_CHANGES", 3)
    schema, expected = T.StructType.fromDDL("k int, name string, x int"), {}
    assert read_changed(spark, str(tmp_path), ["k", "name"], schema).count() == 0
    for batch in range(6):
        rows = [(k, None if k % 2 else "n", batch) for k in range(batch, batch + 3)]
        write_changed(spark.createDataFrame(rows, schema), str(tmp_path), ["k", "name"], schema, batch)
        expected.update({r[:2]: r for r in rows})
        found = read_changed(spark, str(tmp_path), ["k", "name"], schema).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected.values(), key=str)
    assert latest_commit(spark, str(tmp_path))["batch_id"] == 5
