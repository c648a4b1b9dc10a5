"""The change feed against full merges, and weekly versions against merges up to their week."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from flightfold.functions.times import observation_stamp
from flightfold.plans.change_feed import ChangeFeed, changes_by_day, history_change_feed
from flightfold.plans.histories import compute_history, legacy_rows, merge_into_history, poll_rows
from flightfold.plans.upkeep import expire_history_versions, merge_weekly
from flightfold.operators.merge import with_provenance
from flightfold.schemas import ARRIVALS, DEPARTURES, WITH_CARRIER_RULES
from flightfold.sources.parts import PartStore

BOTH = (DEPARTURES, ARRIVALS)


def _rows(df, d):
    return Counter(map(tuple, df.select(*d.history_names).collect()))


def test_appends_in_any_portions_give_the_full_merge_and_repeat_nothing(spark, sf0001, scratch_dir):
    feed = ChangeFeed(spark, scratch_dir)
    feed.start({d.name: legacy_rows(spark, sf0001, d) for d in BOTH})
    new = {d.name: poll_rows(spark, sf0001, d, WITH_CARRIER_RULES) for d in BOTH}
    early = F.col("stamp") < "2026-04-15"
    feed.append({name: rows.where(early) for name, rows in new.items()})
    feed.fold()
    feed.append({name: rows.where(~early) for name, rows in new.items()})
    full = {d.name: _rows(compute_history(spark, sf0001, d), d) for d in BOTH}
    assert {d.name: _rows(feed.history(d), d) for d in BOTH} == full
    changes = {d.name: feed.changes(d).count() for d in BOTH}
    assert all(changes.values()) and sum(changes.values()) == history_change_feed(spark, sf0001).count()
    # A second run of a batch, before and after a fold, finds nothing to change.
    feed.append(new)
    feed.fold()
    feed.append(new)
    assert {d.name: feed.changes(d).count() for d in BOTH} == changes
    assert {d.name: _rows(feed.history(d), d) for d in BOTH} == full


def test_a_change_is_the_best_row_of_its_day_if_it_beats_what_is_stored(spark):
    def rows(*cells, origin=1):
        values = [("JER", "LGW", dt.datetime(2026, 3, 1, 9), name, status, stamp and dt.datetime.fromisoformat(stamp), pos) for name, status, stamp, pos in cells]
        df = spark.createDataFrame(values, "dep_iata string, arr_iata string, dep_time timestamp_ntz, airport_name string, status string, stamp timestamp_ntz, src_pos int")
        more = {n: F.lit(None).cast(t) for n, t in DEPARTURES.history_columns if n not in df.columns}
        return with_provenance(df.withColumns(more), origin=F.lit(origin))

    stored = rows(("A", "old", "2026-03-02 12:00", None), ("B", "old", None, None), origin=0)
    new = rows(
        ("A", "too early", "2026-03-01 10:00", 0), ("A", "same time", "2026-03-02 12:00", 5), ("A", "lower place", "2026-03-02 12:00", 3),
        ("B", None, "2026-03-01 10:00", 0), ("B", "later", "2026-03-01 11:00", 0), (None, "unnamed", "2026-03-01 10:00", 0),
        (None, "unnamed", "2026-03-03 10:00", 0),
    )
    got = {(r.airport_name, r.batch_date.day, r.change, r.status) for r in changes_by_day(new, stored, DEPARTURES).collect()}
    assert got == {
        ("A", 2, "update", "lower place"), ("B", 1, "update", "later"), (None, 1, "insert", "unnamed"), (None, 3, "update", "unnamed"),
    }


def test_each_version_left_is_the_merge_up_to_its_week(spark, sf0001):
    got = {(r.direction, r.week_start): (r.history_rows, r.with_actual) for r in expire_history_versions(spark, sf0001, keep=2).collect()}
    weeks = {week for _, week in got}
    polled = poll_rows(spark, sf0001, DEPARTURES, WITH_CARRIER_RULES).unionByName(poll_rows(spark, sf0001, ARRIVALS, WITH_CARRIER_RULES), True)
    runs = {r[0] for r in polled.select(F.date_trunc("week", "stamp").cast("date")).distinct().collect()}
    assert weeks == set(sorted(runs)[-2:]) and len(runs) > 2 and len(got) == 4
    for (name, week), sizes in got.items():
        d = DEPARTURES if name == "departures" else ARRIVALS
        new = poll_rows(spark, sf0001, d, WITH_CARRIER_RULES, observation_stamp("polled_at", WITH_CARRIER_RULES) < F.lit(week + dt.timedelta(days=7)))
        merged = merge_into_history(new, legacy_rows(spark, sf0001, d), d, WITH_CARRIER_RULES)
        assert tuple(merged.agg(F.count(F.lit(1)), F.count(d.actual)).first()) == sizes


def test_a_week_is_written_with_each_flight_once(spark, sf0001, scratch_dir):
    polled = {d.name: poll_rows(spark, sf0001, d, WITH_CARRIER_RULES).withColumn("_week", F.date_trunc("week", "stamp")) for d in BOTH}
    week = min(set.intersection(*({r[0] for r in rows.select("_week").distinct().collect()} for rows in polled.values())))
    new = {name: rows.where(F.col("_week") == F.lit(week)).drop("_week") for name, rows in polled.items()}
    twice = {name: rows.unionByName(rows) for name, rows in new.items()}
    merge_weekly(spark, twice, {d.name: legacy_rows(spark, sf0001, d) for d in BOTH}, PartStore(spark, f"{scratch_dir}/store"), f"{scratch_dir}/rows", 1)
    for d in BOTH:
        written = spark.read.parquet(f"{scratch_dir}/rows/{d.name}")
        assert written.count() == new[d.name].select(*d.merge_key).distinct().count() > 0
