"""Runs week by week that keep only the newest versions of the histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.operators.merge import merge_latest
from flightfold.plans.files import dated, stored_schema, upsert_by_sched_date
from flightfold.plans.histories import legacy_rows, merge_into_history, poll_rows
from flightfold.schemas import ARRIVALS, DEPARTURES, WITH_CARRIER_RULES, direction
from flightfold.session import new_work_dir
from flightfold.sources.parts import PartStore

WEEK = "week_start"


def merge_weekly(
    spark: SparkSession, new_rows: dict[str, DataFrame], histories: dict[str, DataFrame], store: PartStore, work_dir: str, keep: int
) -> dict:
    """Merge observed rows one calendar week of stamp after the other, a version of both histories each.

    ``histories`` (with provenance) precede the first week. After each run only the ``keep`` newest
    versions stay. Returns the week of each version that is left. The new rows are written by week
    first, so that a run reads its own week alone, and only each key's newest of a week: polls list a
    flight again and again, and no other row of that week can win.
    """
    weeks = set()
    for name, rows in new_rows.items():
        d, monday = direction(name), F.date_trunc("week", F.col("stamp")).cast("date")
        newest = merge_latest(rows.withColumn(WEEK, monday), [*d.merge_key, WEEK], [*d.history_names, WEEK])
        newest.hint("rebalance", WEEK).write.partitionBy(WEEK).parquet(f"{work_dir}/{name}")
    by_week = {
        d.name: spark.read.schema(stored_schema(d).add(WEEK, "date")).parquet(f"{work_dir}/{d.name}") for d in (DEPARTURES, ARRIVALS)
    }
    for rows in by_week.values():
        weeks |= {r[WEEK] for r in rows.select(WEEK).distinct().collect()}
    published = {}
    for week in sorted(weeks):
        new = {name: rows.where(F.col(WEEK) == F.lit(week)).drop(WEEK) for name, rows in by_week.items()}
        if published:
            version = upsert_by_sched_date(store, new, WITH_CARRIER_RULES)
        else:
            version = store.publish({
                d.name: dated(merge_into_history(new[d.name], histories[d.name], d, WITH_CARRIER_RULES), d) for d in (DEPARTURES, ARRIVALS)
            })
        published[version] = week
        store.expire(keep)
    return {v: published[v] for v in store.versions.complete_versions() if v in published}


def expire_history_versions(spark: SparkSession, data_dir: str, keep: int = 4) -> DataFrame:
    """Size and known actual times of each history version left after weekly runs over all polls."""
    directions = (DEPARTURES, ARRIVALS)
    store = PartStore(spark, new_work_dir(spark, "weekly-histories"))
    left = merge_weekly(
        spark, {d.name: poll_rows(spark, data_dir, d, WITH_CARRIER_RULES) for d in directions},
        {d.name: legacy_rows(spark, data_dir, d) for d in directions}, store, new_work_dir(spark, "weekly-rows"), keep,
    )
    sizes = [
        store.read(d.name, stored_schema(d), version=version).agg(
            F.count(F.lit(1)).alias("history_rows"), F.count(d.actual).alias("with_actual")
        ).select(F.lit(d.name).alias("direction"), F.lit(week).alias(WEEK), "history_rows", "with_actual")
        for d in directions for version, week in left.items()
    ]
    none = spark.createDataFrame([], f"direction string, {WEEK} date, history_rows bigint, with_actual bigint")
    return reduce(DataFrame.unionByName, sizes, none)
