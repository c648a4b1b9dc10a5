"""Punctuality reports over the merged histories and the per-poll flights.

A history row is *operated* unless its status, trimmed and lower-cased, is ``cancelled``
(a missing status is not a cancellation). Its delay is the whole minutes from the
scheduled to the actual home time, defined when both are known and the row was operated;
it is *on time* at 15 minutes or less. Every report is a grouped aggregate, so Spark
combines partial sums on the map side and shuffles one small row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flightfold.functions.times import parse_wall_time, whole_minutes
from flightfold.operators.clean import filter_known_carrier
from flightfold.plans.histories import compute_history
from flightfold.plans.steps import is_departure, physical_flights
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction, WITH_CARRIER_RULES
from flightfold.functions.times import local_cutoff

ON_TIME_MINUTES = 15


def normalised_status(col: str = "status") -> Column:
    return F.lower(F.trim(F.col(col)))


def operated() -> Column:
    return ~F.coalesce(normalised_status() == "cancelled", F.lit(False))


def with_delay(history: DataFrame, d: Direction) -> DataFrame:
    """Add ``operated``, ``delay_min`` and ``on_time`` to merged history rows."""
    delay = F.when(operated(), whole_minutes(d.sched, d.actual))
    return (
        history.withColumn("operated", operated())
        .withColumn("delay_min", delay)
        .withColumn("on_time", F.col("delay_min") <= ON_TIME_MINUTES)
    )


def punctuality(grouped) -> DataFrame:
    """The standard punctuality aggregates of a grouped frame with delay columns."""
    with_actual = F.count("delay_min")
    on_time = F.count(F.when(F.col("on_time"), 1))
    return grouped.agg(
        F.count(F.when(F.col("operated"), 1)).alias("flights"),
        with_actual.alias("with_actual"),
        on_time.alias("on_time"),
        F.when(with_actual > 0, on_time / with_actual).alias("on_time_share"),
        F.avg("delay_min").alias("avg_delay_min"),
    )


def departures_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_delay(compute_history(spark, data_dir, DEPARTURES), DEPARTURES)


def on_time_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time performance of departures per home airport, airline name and month."""
    rows = departures_with_delay(spark, data_dir).where(F.col("dep_time").isNotNull())
    grouped = rows.groupBy("dep_iata", "airline_name", F.trunc(F.to_date("dep_time"), "month").alias("month"))
    return punctuality(grouped)


def on_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time performance of departures per route (home airport to far airport)."""
    return punctuality(departures_with_delay(spark, data_dir).groupBy("dep_iata", "arr_iata"))


def on_time_arrivals_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time performance of arrivals per home airport and airline name."""
    rows = with_delay(compute_history(spark, data_dir, ARRIVALS), ARRIVALS)
    return punctuality(rows.groupBy("arr_iata", "airline_name"))


def delay_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average departure delay and on-time share per home airport and scheduled hour."""
    rows = departures_with_delay(spark, data_dir).where(F.col("delay_min").isNotNull())
    out = punctuality(rows.groupBy("dep_iata", F.hour("dep_time").alias("hour")))
    return out.select("dep_iata", "hour", "with_actual", "avg_delay_min", "on_time_share")


def delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per home airport.

    ``percentile_approx`` returns observed values; with the default accuracy its rank error
    is at most 1/10000 of the group size.
    """
    rows = departures_with_delay(spark, data_dir).where(F.col("delay_min").isNotNull())
    q = F.percentile_approx("delay_min", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("dep_iata").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dep_iata", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def top_delayed_routes(spark: SparkSession, data_dir: str, top: int = 10, min_flights: int = 20) -> DataFrame:
    """The ``top`` routes with the worst average departure delay among routes with enough flights."""
    rows = departures_with_delay(spark, data_dir).where(
        F.col("delay_min").isNotNull() & F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull()
    )
    routes = rows.groupBy("dep_iata", "arr_iata").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay_min").alias("avg_delay_min")
    ).where(F.col("n") >= min_flights)
    ranked = routes.orderBy(F.desc("avg_delay_min"), "dep_iata", "arr_iata").limit(top)
    order = Window.orderBy(F.desc("avg_delay_min"), "dep_iata", "arr_iata")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "dep_iata", "arr_iata", "n", "avg_delay_min"
    )


def airline_on_time_rank(spark: SparkSession, data_dir: str, min_flights: int = 30) -> DataFrame:
    """Airlines ranked by on-time share at each home airport (dense rank, best first)."""
    rows = departures_with_delay(spark, data_dir)
    per = punctuality(rows.groupBy("dep_iata", "airline_name")).where(F.col("with_actual") >= min_flights)
    w = Window.partitionBy("dep_iata").orderBy(F.desc("on_time_share"))
    return per.select(
        "dep_iata", "airline_name", "with_actual", "on_time_share", F.dense_rank().over(w).cast("int").alias("rank")
    )


def rolling_7day_on_time(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Trailing seven-day on-time share per home airport, for each day with data.

    Daily sums are computed first, so the trailing window runs over one row per airport and
    day rather than over flights.
    """
    rows = departures_with_delay(spark, data_dir).where(F.col("delay_min").isNotNull())
    daily = rows.groupBy("dep_iata", F.to_date("dep_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("on_time"), 1)).alias("ok")
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("dep_iata").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "dep_iata", "day",
        F.sum("n").over(w).alias("with_actual_7d"),
        F.sum("ok").over(w).alias("on_time_7d"),
    ).withColumn("share_7d", F.col("on_time_7d") / F.col("with_actual_7d"))


def daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded movements, cancellations and actual times per home airport, direction and day."""
    def per_day(d: Direction) -> DataFrame:
        rows = compute_history(spark, data_dir, d).where(F.col(d.sched).isNotNull())
        return rows.groupBy(F.col(d.home).alias("home_iata"), F.to_date(d.sched).alias("day")).agg(
            F.count(F.lit(1)).alias("movements"),
            F.count(F.when(normalised_status() == "cancelled", 1)).alias("cancelled"),
            F.count(d.actual).alias("with_actual"),
        ).select("home_iata", F.lit(d.name).alias("direction"), "day", "movements", "cancelled", "with_actual")

    return per_day(DEPARTURES).unionByName(per_day(ARRIVALS))


def imputed_actual_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a due flight's actual time came from its estimate, per home airport and direction."""
    flights = filter_known_carrier(
        physical_flights(spark, data_dir, "dep_actual", "arr_actual", "dep_estimated", "arr_estimated")
    )
    dep = is_departure()
    sched = parse_wall_time("sched_text")
    actual = parse_wall_time(F.when(dep, F.col("dep_actual")).otherwise(F.col("arr_actual")))
    est = parse_wall_time(F.when(dep, F.col("dep_estimated")).otherwise(F.col("arr_estimated")))
    as_of = local_cutoff("polled_at", WITH_CARRIER_RULES)
    due = flights.select("home_iata", "direction", sched.alias("sched"), actual.alias("a"), est.alias("e"), as_of.alias("as_of"))
    due = due.where(F.col("sched") <= F.col("as_of"))
    use = F.col("a").isNull() & (F.col("e") < F.col("as_of"))
    return due.groupBy("home_iata", "direction").agg(
        F.count(F.lit(1)).alias("due"),
        F.count(F.when(F.col("a").isNotNull() | use, 1)).alias("with_actual"),
        F.count(F.when(use, 1)).alias("imputed"),
    ).withColumn("imputed_share", F.col("imputed") / F.col("due"))


def punctuality_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per home airport, direction and home terminal, from both merged histories.

    Shows where on the ground delays gather; a missing terminal is its own group.
    """
    def one(d: Direction, terminal: str) -> DataFrame:
        rows = with_delay(compute_history(spark, data_dir, d), d)
        grouped = rows.groupBy(F.col(d.home).alias("home_iata"), F.col(terminal).alias("terminal"))
        return punctuality(grouped).select(
            "home_iata", F.lit(d.name).alias("direction"), "terminal",
            "flights", "with_actual", "on_time", "on_time_share", "avg_delay_min",
        )

    return one(DEPARTURES, "dep_terminal").unionByName(one(ARRIVALS, "arr_terminal"))


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late arrivals of one hour go with late departures of the next, per home airport.

    Delays are averaged per clock hour before the hours are joined, so a busy hour weighs as much as
    a quiet one and the join sees one row per hour.
    """

    def hourly(d: Direction) -> DataFrame:
        rows = with_delay(compute_history(spark, data_dir, d), d).where(F.col("delay_min").isNotNull() & F.col(d.home).isNotNull())
        hour = F.date_trunc("hour", d.sched).cast("timestamp_ntz")
        return rows.groupBy(F.col(d.home).alias("home_iata"), hour.alias("hour")).agg(F.avg("delay_min").alias(d.name))

    next_hour = hourly(DEPARTURES).withColumn("hour", F.col("hour") - F.expr("interval 1 hour"))
    pairs = hourly(ARRIVALS).join(next_hour, ["home_iata", "hour"])
    x, y = F.col("arrivals"), F.col("departures")
    x_varies, y_varies = F.min(x) < F.max(x), F.min(y) < F.max(y)
    return pairs.groupBy("home_iata").agg(
        F.count(F.lit(1)).alias("hour_pairs"), F.avg(x).alias("avg_arrival_delay_min"), F.avg(y).alias("avg_departure_delay_min"),
        F.when(x_varies & y_varies, F.corr(x, y)).alias("correlation"), F.when(x_varies, F.regr_slope(y, x)).alias("carry_over"),
    )
