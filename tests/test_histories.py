from flightfold.plans import histories as H

from oracle import assert_same, duckdb_sql


def test_due_departures_enriched_matches_duckdb(spark, tables):
    assert_same(H.due_departures_enriched(spark, tables), tables, duckdb_sql("plans", "due_departures_enriched"))
