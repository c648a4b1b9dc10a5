"""The run report and the alert stream against plain Python over the same replies."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
from flightfold.functions.times import local_cutoff, parse_wall_time
from flightfold.plans.files import ingest_landed_files
from flightfold.plans.run_report import run_report
from flightfold.plans.steps import landed_flights
from flightfold.sources.tables import read_table
from flightfold.streaming.alerts import current_alerts, follow_flights, stream_flight_alerts
from flightfold.streaming.upsert import landed_file_stream


def _expected_alerts(spark, tables):
    times = ("dep_actual", "arr_actual", "dep_estimated", "arr_estimated")
    flights = landed_flights(ingest_landed_files(spark, tables), "flight_iata", "status", *times)
    flights = flights.withColumn("sched", parse_wall_time("sched_text")).withColumns({c: parse_wall_time(c) for c in times})
    replies = defaultdict(dict)
    for r in flights.where("sched is not null").collect():
        seen = replies[r.home_iata, r.direction, r.far_iata, r.sched]
        seen[r.polled_at] = min(seen.get(r.polled_at, r), r, key=lambda x: x.src_pos)
    out = set()
    for flight, seen in replies.items():
        side, said = flight[1][:3], []
        for polled_at, r in sorted(seen.items()):
            expected = r[f"{side}_actual"] or r[f"{side}_estimated"]
            late = expected is not None and expected - r.sched > dt.timedelta(minutes=15)
            alert = "cancelled" if (r.status or "").strip(" ").lower() == "cancelled" else "late" if late else None
            said.append((alert, polled_at, r.flight_iata, expected))
        for name in ("cancelled", "late"):
            if first := next((s for s in said if s[0] == name), None):
                out.add((*flight, *first, said[-1][0] == name))
    return out


def test_alerts_name_the_earliest_report_and_the_latest_state(spark, tables):
    got = [tuple(r) for r in stream_flight_alerts(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected_alerts(spark, tables) and got


def test_late_files_and_restarts_correct_alerts_and_raise_none_twice(spark, sf0001, scratch_dir):
    files = pq.read_table(f"{sf0001}/landed_files.parquet")
    source, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.mkdir(source)
    newest_first = files.sort_by([("file_name", "descending")])
    half = len(files) // 2
    # The last portion lands everything again.
    for i, portion in enumerate([newest_first[:half], newest_first[half:], files]):
        pq.write_table(portion, f"{source}/{i}.parquet")
        follow_flights(spark, landed_file_stream(spark, source), root).awaitTermination()
    assert {tuple(r) for r in current_alerts(spark, root).collect()} == _expected_alerts(spark, sf0001)
    raised = spark.read.parquet(f"{root}/raised")
    key = ["home_iata", "direction", "far_iata", "sched", "alert"]
    assert raised.where("not correction").groupBy(*key).count().where("count > 1").count() == 0
    assert raised.where("not correction").count() == current_alerts(spark, root).count()
    assert raised.where("batch_id = 2").count() == 0
