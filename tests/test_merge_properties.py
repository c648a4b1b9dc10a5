"""Properties of the history merge: run splitting, idempotence, date-partitioned upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightfold.plans import files, histories
from flightfold.schemas import DEPARTURES, WITH_CARRIER_RULES
from flightfold.sources.parts import PartStore
from flightfold.sources.store import VersionedStore
from flightfold.sources.tables import read_table


def _rows(df, cols):
    return sorted([tuple(r) for r in df.select(*cols).collect()], key=repr)


def test_split_runs_equal_one_run(spark, sf0001, scratch_dir):
    polls = read_table(spark, sf0001, "polls")
    times = sorted(r.polled_at for r in polls.select("polled_at").distinct().collect())
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    one = f"{scratch_dir}/one"
    histories.refresh_store(spark, sf0001, one)
    split = f"{scratch_dir}/split"
    histories.refresh_store(spark, sf0001, split, polls_filter=F.col("polled_at") < F.lit(cut1))
    histories.refresh_store(
        spark, sf0001, split, polls_filter=(F.col("polled_at") >= F.lit(cut1)) & (F.col("polled_at") < F.lit(cut2))
    )
    histories.refresh_store(spark, sf0001, split, polls_filter=F.col("polled_at") >= F.lit(cut2))
    for d in ("departures", "arrivals"):
        a = VersionedStore(spark, one).read(d)
        b = VersionedStore(spark, split).read(d)
        cols = [c for c in a.columns]
        assert _rows(a, cols) == _rows(b, cols)


def test_refresh_is_idempotent_and_rejects_unknown_direction(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/twice"
    first = histories.refresh_store(spark, sf0001, root)
    second = histories.refresh_store(spark, sf0001, root)
    assert first == second
    store = VersionedStore(spark, root)
    cols = store.read("departures").columns
    assert _rows(store.read("departures", 1), cols) == _rows(store.read("departures", 2), cols)
    with pytest.raises(ValueError):
        histories.refresh_store(spark, sf0001, f"{scratch_dir}/bad", directions=("departures", "transfers"))
    assert VersionedStore(spark, f"{scratch_dir}/bad").latest() is None


def test_upsert_by_sched_date_equals_full_merge_and_keeps_untouched_dates(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/by-date"
    got = files.history_upsert_by_sched_date(spark, sf0001, store_root=root)
    want = histories.departures_history(spark, sf0001, store_root=f"{scratch_dir}/full")
    cols = DEPARTURES.history_names
    assert _rows(got, cols) == _rows(want, cols)
    # Dates of the legacy history alone, months before the polls, keep their folders.
    store = PartStore(spark, root)
    first, second = store.manifest("departures", 1), store.manifest("departures", 2)
    untouched = {date for date, run in second.items() if first.get(date) == run}
    new = histories.poll_rows(spark, sf0001, DEPARTURES, WITH_CARRIER_RULES)
    touched = {r[0] for r in new.select(F.to_date("dep_time")).distinct().collect()}
    assert untouched == set(first) - touched and untouched and touched
    files.upsert_by_sched_date(store, {"departures": new}, WITH_CARRIER_RULES)
    assert {date for date, run in store.manifest("departures").items() if first.get(date) == run} == untouched
    again = store.read("departures", files.stored_schema(DEPARTURES)).select(*cols)
    assert _rows(again, cols) == _rows(want, cols)
