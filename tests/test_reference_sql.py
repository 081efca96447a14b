"""Every job with reference SQL returns exactly what the SQL states."""

import os

import pytest

from civicspark.plans.oracles import oracle_queries
from compare import compare, job, reference

# The source-faithful checks run on the smallest scale and on the copy with
# nulls, repeated rows and repeated keys.
SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    got = job(name)(spark, root).toPandas()
    msg = compare(got, reference(root, name))
    assert msg is None, msg
