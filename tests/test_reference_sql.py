"""Each job with reference SQL must return the rows DuckDB computes from the same tables."""

import pytest

from supplyspark.jobs import JOBS
from supplyspark.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    assert_same_rows(JOBS[name](spark, source), source, REFERENCE_SQL[name])
