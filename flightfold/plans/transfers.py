"""Changes of planes at a home airport, and how often they would have failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.plans.histories import compute_history
from flightfold.plans.performance import operated
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction

_MINUTE = 60 * 10**6


def _movements(history: DataFrame, d: Direction) -> DataFrame:
    """Flights that transfers can't tell apart, counted: home airport, times in microseconds, cancelled.

    A cancelled flight fails its transfers whatever its actual time, so that time is left out.
    """
    micros = lambda time: F.unix_micros(F.col(time).cast("timestamp"))
    rows = history.where(F.col(d.home).isNotNull() & F.col(d.sched).isNotNull()).select(
        F.col(d.home).alias("home_iata"), micros(d.sched).alias("sched"), F.when(operated(), micros(d.actual)).alias("actual"),
        (~operated()).alias("cancelled"),
    )
    return rows.groupBy("home_iata", "sched", "actual", "cancelled").agg(F.count(F.lit(1)).alias("n"))


def count_transfers(arrivals: DataFrame, departures: DataFrame, shortest: int = 30, longest: int = 240, step: int = 15) -> DataFrame:
    """Outcomes of all transfers planned ``shortest`` to under ``longest`` minutes, by planned time.

    A transfer fails if a flight was cancelled or under ``shortest`` minutes were left between the
    actual times. Departures are joined on their airport and stretch of ``longest`` minutes, of which an
    arrival's transfers touch two at most. A runway bounds the flights of a stretch, so the join
    grows with the number of flights.
    """
    stretch = lambda time: F.floor(time / (longest * _MINUTE))
    a = _movements(arrivals, ARRIVALS)
    reach = F.array_distinct(F.array(stretch(F.col("sched") + shortest * _MINUTE), stretch(F.col("sched") + longest * _MINUTE)))
    a = a.withColumn("stretch", F.explode(reach)).alias("a")
    b = _movements(departures, DEPARTURES).withColumn("stretch", stretch(F.col("sched"))).alias("b")
    planned = F.col("b.sched") - F.col("a.sched")
    pairs = a.join(b, ["home_iata", "stretch"]).where((planned >= shortest * _MINUTE) & (planned < longest * _MINUTE))
    cancelled = F.col("a.cancelled") | F.col("b.cancelled")
    left = F.col("b.actual") - F.col("a.actual")
    failed = F.when(cancelled, True).otherwise(left < shortest * _MINUTE)
    outcomes = pairs.select(
        "home_iata", (F.floor(planned / (step * _MINUTE)) * step).cast("int").alias("planned_min"),
        (F.col("a.n") * F.col("b.n")).alias("n"), failed.alias("fails"),
    )
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
    return outcomes.groupBy("home_iata", "planned_min").agg(
        F.sum("n").alias("transfers"), total(F.col("fails").isNotNull()).alias("known"), total(F.col("fails")).alias("failed")
    ).withColumn("failed_share", F.when(F.col("known") > 0, F.col("failed") / F.col("known")))


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a transfer at each home airport would have failed, by planned transfer time."""
    return count_transfers(compute_history(spark, data_dir, ARRIVALS), compute_history(spark, data_dir, DEPARTURES))
