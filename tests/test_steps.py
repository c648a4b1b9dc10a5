import pytest

from pyspark.sql import functions as F

from flightfold.plans import steps

STEP_QUERIES = [
    "collapse_codeshares", "fill_codeshare_carrier", "locate_operating_row", "filter_known_carrier",
    "join_far_airport", "join_home_airport", "join_airline", "filter_airport_direction",
    "project_flight_columns", "parse_flight_times", "local_cutoff", "stamp_observation",
    "filter_due_flights", "impute_actual_time",
]


def test_parse_rejects_are_counted_while_parsing(spark, sf001):
    from flightfold.observe import metrics
    from flightfold.plans import quality

    steps.parse_flight_times(spark, sf001).write.format("noop").mode("overwrite").save()
    counted = metrics("parse_flight_times")
    report = {r.column_name: r.rejected for r in quality.time_parse_rejects(spark, sf001).collect()}
    assert {k.removeprefix("rejected_"): v for k, v in counted.items()} == report
    assert sum(report.values()) > 0


def test_asking_for_counts_of_a_plan_that_has_not_run_does_not_block(spark):
    from flightfold.observe import metrics, observed_counts

    rows = observed_counts(spark.range(3), "unrun", {"n": F.count(F.lit(1))})
    assert metrics("unrun") is None and metrics("unknown") is None
    rows.collect()
    assert metrics("unrun") == {"n": 3}


@pytest.mark.parametrize("query", [steps.filter_due_flights, steps.impute_actual_time])
def test_listings_are_shuffled_before_their_copies_are_looked_for(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "src_pos" in line)
    # A plan prints what reads a scan above it.
    above = next(line for line in reversed(plan[:scan]) if "Exchange" in line or "Aggregate" in line)
    assert "Exchange" in above
