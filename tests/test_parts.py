"""Histories by date: a failed run changes nothing for readers, and expiry only removes what none needs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F, types as T

from flightfold.sources.parts import PartStore

SCHEMA = T.StructType([T.StructField("flight", T.StringType())])


def _frame(spark, rows):
    return spark.createDataFrame(rows, "flight string, day string").select("flight", F.to_date("day").alias("sched_date"))


def _read(store, **options):
    return sorted((str(r.sched_date), r.flight) for r in store.read("t", SCHEMA, **options).collect())


def test_a_failed_publish_changes_nothing_for_readers(spark, scratch_dir):
    store = PartStore(spark, scratch_dir)
    assert _read(store) == []
    store.publish({"t": _frame(spark, [("a", "2026-03-01"), ("b", "2026-03-02"), ("c", None)])})
    before = _read(store)
    broken = _frame(spark, [("x", "2026-03-01"), ("y", "2026-03-02")]).withColumn("flight", F.when(F.col("flight") == "x", "x").otherwise(F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        store.publish({"t": broken})
    assert _read(store) == before == [("2026-03-01", "a"), ("2026-03-02", "b"), ("None", "c")]


def test_only_named_dates_are_opened_and_written(spark, scratch_dir):
    store = PartStore(spark, scratch_dir)
    store.publish({"t": _frame(spark, [("a", "2026-03-01"), ("b", "2026-03-02"), ("c", None)]), "u": _frame(spark, [("u", None)])})
    first = store.manifest("t")
    dates = [d for d in first if d is None or d.day == 2]
    some = store.read("t", SCHEMA, dates)
    assert len(some.inputFiles()) == 2 and "PartitionFilters: [(" in some._jdf.queryExecution().toString()
    store.publish({"t": _frame(spark, [("B", "2026-03-02"), ("d", "2026-03-03")])})
    kept = {d for d, run in store.manifest("t").items() if first.get(d) == run}
    assert {str(d) for d in kept} == {"None", "2026-03-01"}
    assert _read(store) == [("2026-03-01", "a"), ("2026-03-02", "B"), ("2026-03-03", "d"), ("None", "c")]
    assert _read(store, version=1) == [("2026-03-01", "a"), ("2026-03-02", "b"), ("None", "c")]
    assert store.read("u", SCHEMA).count() == 1


def test_expiry_keeps_shared_files_and_what_others_made(spark, scratch_dir):
    other = PartStore(spark, scratch_dir)
    other.publish({"t": _frame(spark, [("a", "2026-03-01"), ("b", "2026-03-02")])})
    store = PartStore(spark, scratch_dir)
    for name in "cdef":
        store.publish({"t": _frame(spark, [(name, "2026-03-02"), (name, f"2026-04-0{ord(name) - 98}")])})
    held = {v: _read(store, version=v) for v in (1, 4, 5)}
    assert store.expire(keep=2) == [2, 3]
    assert store.versions.complete_versions() == [1, 4, 5]
    assert {v: _read(store, version=v) for v in (1, 4, 5)} == held
    runs = os.listdir(f"{scratch_dir}/data/t")
    # Each run still holds a date of April that the newest version shows.
    assert len(runs) == 5 and store.expire(keep=2) == []
    store.publish({"t": _frame(spark, [("z", f"2026-04-0{k}") for k in range(1, 5)] + [("z", "2026-03-02")])})
    assert store.expire(keep=1) == [4, 5]
    assert len(os.listdir(f"{scratch_dir}/data/t")) == 2 and _read(store, version=1) == held[1]
