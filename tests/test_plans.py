"""Physical plan checks: shuffles, broadcasts, pruning and the absence of Python UDFs."""

from __future__ import annotations

import re

import pytest

from flightfold.plans import histories
from flightfold.schemas import ARRIVALS, DEPARTURES


def _plan(spark, df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("d", [DEPARTURES, ARRIVALS], ids=lambda d: d.name)
def test_history_plan_shape(spark, sf001, static_plans, d):
    plan = _plan(spark, histories.compute_history(spark, sf001, d))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    group = [e for e in exchanges if e.startswith("poll_id") and d.far in e and d.sched in e]
    merge = [e for e in exchanges if all(k in e for k in d.merge_key) and not e.startswith("poll_id")]
    assert len(group) == 1, exchanges       # copy removal and the whole collapse share one shuffle
    assert len(merge) == 1, exchanges       # one shuffle for the newest-wins merge
    assert plan.count("BroadcastHashJoin") >= 3  # polls and both lookups join without shuffling the flights
    assert "SortMergeJoin" not in plan
    for udf_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert udf_node not in plan


def test_listing_scan_reads_only_needed_columns(spark, sf001, static_plans):
    plan = _plan(spark, histories.compute_history(spark, sf001, DEPARTURES))
    scans = re.findall(r"FileScan parquet [^\n]*listings\.parquet[^\n]*", plan)
    assert scans
    schema = re.search(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1)
    for unused in ("flight_iata", "duration", "arr_time", "arr_actual", "cs_flight_number"):
        assert unused not in schema
    polls = re.findall(r"FileScan parquet [^\n]*polls\.parquet[^\n]*", plan)
    assert "EqualTo(http_status,200)" in polls[0]
