"""Transfers against every pair of flights formed in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from flightfold.plans.histories import compute_history
from flightfold.plans.transfers import count_transfers, transfer_reliability
from flightfold.schemas import ARRIVALS, DEPARTURES

MINUTE = dt.timedelta(minutes=1)


def _brute_force(arrivals, departures):
    by_home = defaultdict(list)
    for r in departures:
        by_home[r.dep_iata].append(r)
    out = defaultdict(lambda: [0, 0, 0])
    off = lambda r: (r.status or "").strip(" ").lower() == "cancelled"
    for a in arrivals:
        for b in by_home[a.arr_iata] if a.arr_iata is not None and a.arr_time else ():
            if b.dep_time and 30 * MINUTE <= b.dep_time - a.arr_time < 240 * MINUTE:
                row = out[a.arr_iata, (b.dep_time - a.arr_time) // (15 * MINUTE) * 15]
                cancelled = off(a) or off(b)
                known = cancelled or (a.arr_actual is not None and b.dep_actual is not None)
                row[0] += 1
                row[1] += known
                row[2] += known and (cancelled or b.dep_actual - a.arr_actual < 30 * MINUTE)
    return {k: (n, known, failed, failed / known if known else None) for k, (n, known, failed) in out.items()}


def _by_key(df):
    return {(r.home_iata, r.planned_min): (r.transfers, r.known, r.failed, r.failed_share) for r in df.collect()}


def test_all_pairs_are_counted(spark, tables):
    want = _brute_force(*(compute_history(spark, tables, d).collect() for d in (ARRIVALS, DEPARTURES)))
    assert _by_key(transfer_reliability(spark, tables)) == want and want


def test_ends_of_the_range_midnight_and_missing_times(spark):
    at = lambda text: text and dt.datetime.fromisoformat(f"2026-03-{text}")
    arrivals = spark.createDataFrame(
        [("JER", at("01 23:00"), at("01 23:10"), " Cancelled"), ("JER", at("01 23:00"), at("01 23:31"), None), (None, at("01 23:00"), None, None)],
        "arr_iata string, arr_time timestamp_ntz, arr_actual timestamp_ntz, status string",
    )
    planned = ["01 23:29", "01 23:30", "02 00:00", "02 02:59", "02 03:00", None]
    departures = spark.createDataFrame(
        [("JER", at(t), None if t == "02 02:59" else at(t), "landed") for t in planned],
        "dep_iata string, dep_time timestamp_ntz, dep_actual timestamp_ntz, status string",
    )
    got = _by_key(count_transfers(arrivals, departures))
    assert got == _brute_force(arrivals.collect(), departures.collect())
    assert got == {("JER", 30): (2, 2, 2, 1.0), ("JER", 60): (2, 2, 2, 1.0), ("JER", 225): (2, 1, 1, 1.0)}
