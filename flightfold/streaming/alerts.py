"""Alerts on flights first reported late or cancelled, from the stream of landed replies.

The state is one row per flight, stored by scheduled date: what the latest reply said of it, and the
earliest report of either alert. Such rows combine in any order, so late, repeated and reordered
replies end in the same state. A micro-batch reads and writes only the dates it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from flightfold.functions.times import parse_wall_time
from flightfold.plans.flights import FLIGHT, home_side
from flightfold.plans.performance import normalised_status
from flightfold.plans.steps import landed_flights
from flightfold.schemas import NTZ, S, TS
from flightfold.session import new_work_dir
from flightfold.sources import landed
from flightfold.sources.parts import SCHED_DATE, PartStore
from flightfold.streaming.upsert import landed_file_stream

LATE_MINUTES = 15
ALERTS = ("cancelled", "late")
_TABLE = "flights"
_REPORT = T.StructType().add("polled_at", TS).add("file_name", S).add("flight_iata", S).add("expected", NTZ)
STATE = (
    T.StructType().add("home_iata", S).add("direction", S).add("far_iata", S).add("sched", NTZ)
    .add("latest", T.StructType().add("polled_at", TS).add("file_name", S).add("alert", S))
    .add("cancelled", _REPORT).add("late", _REPORT)
)


def flight_reports(listings: DataFrame) -> DataFrame:
    """The state that these listings of landed replies give on their own."""
    times = ("dep_actual", "arr_actual", "dep_estimated", "arr_estimated")
    flights = landed_flights(listings, "flight_iata", "status", *times).withColumns({
        "sched": parse_wall_time("sched_text"),
        "expected": F.coalesce(parse_wall_time(home_side(*times[:2])), parse_wall_time(home_side(*times[2:]))),
    }).where("sched is not null")
    spoken = F.min_by(F.struct("polled_at", "flight_iata", "status", "expected"), "src_pos")
    said = flights.groupBy(*FLIGHT, "file_name").agg(spoken.alias("s")).select(*FLIGHT, "file_name", "s.*")
    late = F.col("expected") > F.col("sched") + F.expr(f"interval {LATE_MINUTES} minutes")
    said = said.withColumn("alert", F.when(normalised_status() == "cancelled", "cancelled").when(late, "late"))
    report = F.struct("polled_at", "file_name", "flight_iata", "expected")
    return said.groupBy(*FLIGHT).agg(
        F.max(F.struct("polled_at", "file_name", "alert")).alias("latest"),
        *[F.min(F.when(F.col("alert") == name, report)).alias(name) for name in ALERTS],
    )


def alerts(state: DataFrame) -> DataFrame:
    """One row per flight and alert ever reported; ``active`` if the latest reply still reports it."""
    both = F.array(*[F.struct(F.lit(name).alias("alert"), F.col(name).alias("first")) for name in ALERTS])
    return state.select(*FLIGHT, "latest", F.explode(both).alias("a")).where("a.first is not null").select(
        *FLIGHT, "a.alert", F.col("a.first.polled_at").alias("first_polled_at"), "a.first.flight_iata", "a.first.expected",
        F.col("latest.alert").eqNullSafe(F.col("a.alert")).alias("active"),
    )


def follow_flights(spark: SparkSession, files: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start following a stream of landed files.

    ``<root>/raised/batch_id=<n>`` gets the alerts that a micro-batch raises, and with ``correction``
    those raised before whose first report turns out to be earlier. Rejected files are listed in
    ``<root>/rejected``. A batch that is run again replaces what it wrote.
    """
    store = PartStore(spark, f"{root}/state")

    def fold(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if store.versions.has_tag(tag):
            return
        landed.rejected_files(batch).write.mode("overwrite").parquet(f"{root}/rejected/batch_id={batch_id}")
        new = flight_reports(landed.decode_landed_files(batch)).withColumn(SCHED_DATE, F.to_date("sched")).persist()
        try:
            dates = {r[SCHED_DATE] for r in new.select(SCHED_DATE).distinct().collect()}
            held = store.read(_TABLE, STATE, dates)
            state = new.unionByName(held).groupBy(*FLIGHT, SCHED_DATE).agg(
                F.max("latest").alias("latest"), *[F.min(name).alias(name) for name in ALERTS]
            )
            before = alerts(held).select(*[F.col(c).alias(f"_{c}") for c in (*FLIGHT, "alert", "first_polled_at")])
            now = alerts(state)
            same = [now[c].eqNullSafe(before[f"_{c}"]) for c in (*FLIGHT, "alert")]
            known = F.col("_first_polled_at")
            raised = now.join(before, same, "left").where(known.isNull() | (F.col("first_polled_at") < known))
            raised.select(*now.columns, known.isNotNull().alias("correction")).write.mode("overwrite").parquet(
                f"{root}/raised/batch_id={batch_id}"
            )
            store.publish({_TABLE: state}, tag)
            # The version before stays for readers that are still on it.
            store.expire(keep=2)
        finally:
            new.unpersist()

    writer = files.writeStream.foreachBatch(fold).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).queryName("flight_alerts").start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts(PartStore(spark, f"{root}/state").read(_TABLE, STATE))


def stream_flight_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Follow all landed replies and return every alert that they raised."""
    root = root or new_work_dir(spark, "flight-alerts")
    follow_flights(spark, landed_file_stream(spark, data_dir, "landed_files.parquet"), root).awaitTermination()
    return current_alerts(spark, root)
