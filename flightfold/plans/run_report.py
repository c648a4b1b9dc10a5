"""One run over landed replies that accounts for every file, flight and unreadable time."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightfold import schemas
from flightfold.functions.times import local_cutoff, null_tokens, parse_wall_time
from flightfold.plans.files import file_history_rows
from flightfold.plans.histories import legacy_rows, merge_into_history, publish_histories
from flightfold.plans.steps import landed_flights
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction, Profile, WITH_CARRIER_RULES
from flightfold.session import new_work_dir
from flightfold.sources import landed
from flightfold.sources.tables import read_table

log = logging.getLogger(__name__)

PLACE = ("direction", "home_iata")
COUNTS = (
    "files", "rejected_files", "listings", "time_rejects", "flights", "no_time", "not_due", "no_carrier", "merged",
    "history_time_rejects", "history_rows",
)


def _unreadable(texts: list[Column]) -> Column:
    """How many of a row's texts are there but are no times."""
    return reduce(Column.__add__, [F.when(t.isNotNull() & parse_wall_time(t).isNull(), 1).otherwise(0) for t in texts])


def flight_fates(listings: DataFrame, profile: Profile) -> DataFrame:
    """Physical flights per place, and why they do or don't reach the history."""
    flights = landed_flights(listings).withColumns(
        {"sched": parse_wall_time("sched_text"), "as_of": local_cutoff("polled_at", profile)}
    )
    fate = F.when(F.col("sched").isNull(), "no_time").when(F.col("sched") > F.col("as_of"), "not_due").when(
        F.col("airline_iata").isNull(), "no_carrier").otherwise("merged")
    each = [F.count(F.when(F.col("fate") == name, 1)).alias(name) for name in ("no_time", "not_due", "no_carrier", "merged")]
    return flights.withColumn("fate", fate).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("flights"), *each)


def _history_rejects(spark: SparkSession, data_dir: str, d: Direction) -> DataFrame:
    text = read_table(spark, data_dir, "departure_history" if d is DEPARTURES else "arrival_history")
    times = [null_tokens(name) for name, kind in d.history_columns if kind == schemas.NTZ]
    rows = text.select(F.lit(d.name).alias("direction"), null_tokens(d.home).alias("home_iata"), _unreadable(times).alias("n"))
    return rows.groupBy(*PLACE).agg(F.sum("n").alias("history_time_rejects"))


def run_report(spark: SparkSession, data_dir: str, root: str | None = None, profile: Profile = WITH_CARRIER_RULES) -> DataFrame:
    """Merge all landed replies into both histories, publish them, and report counts per home airport.

    Replies are parsed once, into ``<root>/replies``; the rejected ones stay there with their reasons
    and change nothing else. The totals are logged when the run ends.
    """
    root = root or new_work_dir(spark, "reported-run")
    landed.classify_files(landed.first_landings(read_table(spark, data_dir, "landed_files"))).write.parquet(f"{root}/replies")
    replies = spark.read.parquet(f"{root}/replies")
    listings = landed.reply_listings(landed.accepted(replies))
    airports, airlines = read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "airlines")
    merged = {
        d.name: merge_into_history(file_history_rows(listings, airports, airlines, d, profile), legacy_rows(spark, data_dir, d), d, profile)
        for d in (DEPARTURES, ARRIVALS)
    }
    store, version, _ = publish_histories(spark, merged, f"{root}/histories")

    place = landed.poll_of_file(F.col("file_name"))
    files = replies.groupBy(*[place[c].alias(c) for c in PLACE]).agg(
        F.count(F.lit(1)).alias("files"), F.count("reason").alias("rejected_files")
    )
    rows = listings.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("listings"), F.sum(_unreadable([F.col(c) for c in schemas.TIME_FIELDS])).alias("time_rejects")
    )
    parts = [files, rows, flight_fates(listings, profile)]
    for d in (DEPARTURES, ARRIVALS):
        parts.append(_history_rejects(spark, data_dir, d))
        stored = store.read(d.name, version).groupBy(F.lit(d.name).alias("direction"), F.col(d.home).alias("home_iata"))
        parts.append(stored.agg(F.count(F.lit(1)).alias("history_rows")))
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    report = counts.groupBy(*PLACE).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
    report.write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    for total in report.groupBy("direction").agg(*[F.sum(c).alias(c) for c in COUNTS]).collect():
        log.info("run over landed replies: %s", total.asDict())
    return report
