"""How far the feed can be trusted: estimates, early cutoffs, and flights that polls lost sight of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flightfold.functions.times import local_cutoff, observation_stamp, parse_wall_time
from flightfold.operators.clean import filter_known_carrier
from flightfold.plans.flights import FLIGHT, home_side
from flightfold.plans.histories import compute_history
from flightfold.plans.performance import normalised_status
from flightfold.plans.steps import physical_flights
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction, WITH_CARRIER_RULES
from flightfold.sources.tables import read_table, valid_polls

_HOUR = 3600 * 10**6


def _micros(time: str | Column) -> Column:
    """A wall-clock or UTC time as a number, so that differences keep fractions of a second."""
    return F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))


def estimate_accuracy(spark: SparkSession, data_dir: str, tolerance_min: int = 15) -> DataFrame:
    """Errors of the feed's estimated times against the actual time learned later, by hours of notice.

    One window over each flight's polls relates every forecast to the truth, which is the actual time
    in the latest poll that has one. A flight is polled for a day or two, so such a group stays small.
    """
    flights = physical_flights(
        spark, data_dir, "dep_time_utc", "arr_time_utc", "dep_actual", "arr_actual", "dep_estimated", "arr_estimated"
    )
    seen = flights.select(
        "home_iata", "direction", "far_iata", parse_wall_time("sched_text").alias("sched"), "poll_id", "polled_at", "src_pos",
        *[parse_wall_time(home_side(f"dep_{c}", f"arr_{c}")).alias(c) for c in ("time_utc", "actual", "estimated")],
    ).where(F.col("sched").isNotNull())
    values = F.struct("time_utc", "actual", "estimated")
    per_poll = seen.groupBy(*FLIGHT, "poll_id", "polled_at").agg(F.min_by(values, "src_pos").alias("v")).select(
        *FLIGHT, "poll_id", "polled_at", "v.*"
    )
    known = F.when(F.col("actual").isNotNull(), F.struct("polled_at", "poll_id"))
    truth = F.max_by(F.struct("actual", "time_utc"), known).over(Window.partitionBy(*FLIGHT))
    told = per_poll.withColumn("t", truth).where("estimated is not null and t.actual is not null and t.time_utc is not null")
    happened = _micros("t.actual") + _micros("t.time_utc") - _micros("sched")
    error = (_micros("estimated") - _micros("t.actual")) / 60e6
    forecasts = told.select(
        "home_iata", "direction", (happened - F.unix_micros("polled_at")).alias("notice"), error.alias("error")
    ).where("notice > 0")
    within = F.count(F.when(F.abs("error") <= tolerance_min, 1))
    return forecasts.groupBy("home_iata", "direction", F.floor(F.col("notice") / _HOUR).alias("notice_hours")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("avg_error_min"),
        F.percentile(F.abs("error"), F.lit(0.5)).alias("median_abs_error_min"),
        (within / F.count(F.lit(1))).alias(f"within_{tolerance_min}_share"),
    )


def premature_due_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home airport and direction: flights that one zone's clock takes as due before their true time.

    The cutoff compares an airport's wall clock with the profile's. Here the scheduled time in UTC is
    held against the moment of the poll.
    """
    flights = filter_known_carrier(physical_flights(
        spark, data_dir, "dep_time_utc", "arr_time_utc", "dep_actual", "arr_actual", "dep_estimated", "arr_estimated"
    ))
    due = flights.select(
        "home_iata", "direction", parse_wall_time("sched_text").alias("sched"),
        local_cutoff("polled_at", WITH_CARRIER_RULES).alias("as_of"), F.date_trunc("minute", "polled_at").alias("polled"),
        *[parse_wall_time(home_side(f"dep_{c}", f"arr_{c}")).alias(c) for c in ("time_utc", "actual", "estimated")],
    ).where("sched <= as_of and time_utc is not null")
    early = (_micros("time_utc") - F.unix_micros("polled")) / 60e6
    judged = due.withColumn("early", F.when(early > 0, early))
    imputed = F.col("early").isNotNull() & F.col("actual").isNull() & (F.col("estimated") < F.col("as_of"))
    return judged.groupBy("home_iata", "direction").agg(
        F.count(F.lit(1)).alias("due"), F.count("early").alias("premature"),
        (F.count("early") / F.count(F.lit(1))).alias("premature_share"), F.count(F.when(imputed, 1)).alias("premature_imputed"),
        F.percentile("early", F.lit(0.5)).alias("median_early_min"),
    )


# ------------------------------------------------------------------ flights that polls lost sight of


_OPEN = ("scheduled", "active")
_LANE = ["direction", "home_iata"]


def _open_flights(history: DataFrame, d: Direction) -> DataFrame:
    return history.where(normalised_status().isin(*_OPEN)).select(
        F.lit(d.name).alias("direction"), F.col(d.home).alias("home_iata"), F.col(d.far).alias("far_iata"),
        F.col(d.sched).alias("sched"), "dep_time", "airport_name", "airline_iata", "status", "stamp",
    )


def count_polls_between(flights: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``later_polls``: polls of the flight's lane after its stamp, from ``sched`` to a day after it.

    ``polls`` has direction, home_iata and stamp, one row per poll; a flight without a stamp gets null.
    Polls and the two ends of each flight's range are sorted together, lane by lane and day by day,
    and the polls before each end are counted as they go by. The range touches two days at most, so
    its count is a difference of two such counts, plus the first day's polls if the ends lie on
    different days. No pair of flight and poll is ever formed.
    """
    day_after = F.col("sched") + F.expr("interval 24 hours")
    seen_first = F.coalesce(F.col("stamp") >= F.col("sched"), F.lit(False))
    # At one moment, an end of rank 0 comes before polls (rank 1) and one of rank 2 after them.
    start = F.struct(
        F.lit("start").alias("end"), F.when(seen_first, F.least("stamp", day_after)).otherwise(F.col("sched")).alias("at"),
        F.when(seen_first, 2).otherwise(0).alias("rank"),
    )
    stop = F.struct(F.lit("stop").alias("end"), day_after.alias("at"), F.lit(2).alias("rank"))
    ends = flights.select(*_LANE, F.struct(*flights.columns).alias("flight"), F.explode(F.array(start, stop)).alias("e")).select(
        *_LANE, "flight", "e.*"
    )
    events = ends.unionByName(polls.select(*_LANE, F.col("stamp").alias("at"), F.lit(1).alias("rank")), allowMissingColumns=True)
    day = Window.partitionBy(*_LANE, F.to_date("at"))
    poll = F.when(F.col("rank") == 1, 1).otherwise(0)
    so_far = F.sum(poll).over(day.orderBy("at", "rank").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    counted = events.withColumns({"before": so_far, "all_day": F.sum(poll).over(day)}).where("flight is not null")
    of = lambda end, value: F.max(F.when(F.col("end") == end, F.col(value)))
    other_day = F.to_date(of("start", "at")) != F.to_date(of("stop", "at"))
    between = of("stop", "before") - of("start", "before") + F.when(other_day, of("start", "all_day")).otherwise(0)
    return counted.groupBy("flight").agg(between.alias("n")).select(
        "flight.*", F.when(F.col("flight.stamp").isNotNull(), F.col("n")).alias("later_polls")
    )


def stale_flights(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Flights still scheduled or active in the merged histories more than ``hours`` after their time.

    The present is the latest cutoff of any valid poll. ``later_polls`` tells whether polling stopped
    (0) or replies no longer updated the flight.
    """
    polls = valid_polls(read_table(spark, data_dir, "polls"))
    now = polls.agg(F.max(local_cutoff("polled_at", WITH_CARRIER_RULES))).first()[0]
    still_open = [_open_flights(compute_history(spark, data_dir, d), d) for d in (DEPARTURES, ARRIVALS)]
    overdue = F.floor((_micros(F.lit(now).cast("timestamp_ntz")) - _micros("sched")) / _HOUR)
    late = _micros(F.lit(now).cast("timestamp_ntz")) - _micros("sched") > hours * _HOUR
    stale = still_open[0].unionByName(still_open[1]).where(late)
    stamps = polls.select(*_LANE, observation_stamp("polled_at", WITH_CARRIER_RULES).alias("stamp"))
    return count_polls_between(stale, stamps).select(
        "direction", "home_iata", "far_iata", "sched", "dep_time", "airport_name", "airline_iata", "status", "stamp",
        overdue.alias("overdue_hours"), "later_polls",
    )
