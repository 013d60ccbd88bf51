"""Physical-plan properties that keep the jobs scalable."""

import pytest

from supplyspark.jobs import JOBS
from supplyspark.plans import cleaning
from supplyspark.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def test_batch_jobs_run_without_python(spark, source):
    for name, job in JOBS.items():
        plan = _plan(job(spark, source))
        assert not [n for n in PYTHON_NODES if n in plan], name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_top_n_is_limited_before_the_shuffle(spark, source):
    plan = _plan(JOBS["top_customers_by_revenue"](spark, source))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keep_first_aggregates_before_the_shuffle(spark, source):
    raw = Warehouse(spark, source).raw("raw_customers")
    plan = _plan(cleaning.clean_customers(raw))
    assert "partial_min" in plan and "Window" not in plan


def test_report_filters_reach_the_scan(spark, source):
    plan = _plan(JOBS["executive_overview_monthly"](spark, source))
    assert "PushedFilters: [IsNotNull(OrderDateKey), GreaterThanOrEqual(OrderDateKey,20220101)" in plan
    assert "ReadSchema: struct<OrderDateKey:int,Quantity:int,Revenue:decimal(18,2)>" in plan
