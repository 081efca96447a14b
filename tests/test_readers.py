"""Exact repeats are counted once, in tasks that hold a bounded number of rows."""

import pytest
from pyspark.sql import functions as F

from civicspark.sources import readers


@pytest.fixture
def counts(spark):
    """Traffic counts 0 to 1999, every tenth twice and one of them 500 times, some without a count."""
    ids = [*range(2000), *range(0, 2000, 10), *[7] * 499]
    return spark.createDataFrame([(i, i % 5, None if i % 3 == 0 else float(i)) for i in ids],
                                 "count_id long, location_id long, count double")


def test_more_rows_are_compared_in_more_tasks(spark, counts, monkeypatch):
    monkeypatch.setattr(readers, "ROWS_COMPARED", 100)
    found = readers.distinct_rows(counts, "traffic_counts", counts.columns)
    held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 2000 and max(held) <= 150
    assert found.exceptAll(counts.distinct()).count() == counts.distinct().exceptAll(found).count() == 0
