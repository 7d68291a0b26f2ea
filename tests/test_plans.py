"""Physical plans: no cartesian products, no Python in the parsing path, and scans that
read only the needed columns with filters pushed down."""

from __future__ import annotations

import importlib
import inspect

import pytest

MODULES = [
    "quillspark.plans.traffic",
    "quillspark.plans.books",
    "quillspark.plans.crosswalk",
    "quillspark.plans.campaigns",
    "quillspark.plans.campaign_results",
    "quillspark.plans.promos",
    "quillspark.plans.subscribers",
    "quillspark.plans.deliveries",
    "quillspark.plans.title_links",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["traffic_monthly", "traffic_by_work", "traffic_file_summary", "metric_text_values"])
def test_traffic_parsing_stays_in_the_jvm(spark, sf001, name):
    from quillspark.plans import traffic

    plan = plan_of(getattr(traffic, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rows_are_dealt_out_only_on_request(spark):
    from quillspark.tables import PARSE_TASKS, spread

    rows = spark.range(10)
    assert "RoundRobinPartitioning" not in plan_of(spread(rows))
    spark.conf.set(PARSE_TASKS, "3")
    try:
        assert "RoundRobinPartitioning(3)" in plan_of(spread(rows))
    finally:
        spark.conf.unset(PARSE_TASKS)


def test_traffic_files_are_chosen_before_parsing(spark, sf001):
    from quillspark.plans import traffic

    rows = traffic.traffic_monthly(spark, sf001).select("date", "total_gv_pct")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # In a printed plan, a step stands above its inputs: records are split above the join with the files.
    split = next(i for i, line in enumerate(plan.splitlines()) if "regexp_extract_all(concat(,, record" in line)
    assert any("Join Inner" in line and "landed_at" in line for line in plan.splitlines()[split:])
    assert "change_gv_last_year" not in plan.splitlines()[0]
