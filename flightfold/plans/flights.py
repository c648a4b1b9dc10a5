"""Flight-level views across polls: the latest state of each flight and how it changed.

A physical flight is identified across polls by its home airport, direction, far airport
(null equal) and parsed scheduled home time. Each query groups the per-poll flight rows of
``physical_flights`` by that identity; aggregates such as ``max_by`` are combined on the
map side, so a flight seen by many polls is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flightfold.functions.times import local_cutoff, observation_stamp, parse_wall_time, whole_minutes
from flightfold.operators.clean import filter_known_carrier, listings_of_polls
from flightfold.operators.codeshare import fill_codeshare_carrier
from flightfold.operators.components import connected_components
from flightfold.plans.steps import is_departure, physical_flights, poll_listings
from flightfold.schemas import WITH_CARRIER_RULES
from flightfold.sources.tables import read_table, valid_polls

FLIGHT = ["home_iata", "direction", "far_iata", "sched"]


def home_side(dep_col: str, arr_col: str) -> Column:
    """The home airport's column: the first of a departure, the second of an arrival."""
    return F.when(is_departure(), F.col(dep_col)).otherwise(F.col(arr_col))


def flight_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-poll physical flights with a parsed scheduled time and the home-side times."""
    flights = physical_flights(
        spark, data_dir, "status", "dep_time_utc", "arr_time_utc", "dep_iata", "arr_iata",
        "dep_actual", "arr_actual", "dep_estimated", "arr_estimated",
    )
    as_of = local_cutoff("polled_at", WITH_CARRIER_RULES)
    actual = parse_wall_time(home_side("dep_actual", "arr_actual"))
    est = parse_wall_time(home_side("dep_estimated", "arr_estimated"))
    return flights.select(
        "poll_id", "src_pos", "home_iata", "direction", "far_iata", "polled_at", "airline_iata", "status",
        "dep_time_utc", "arr_time_utc", "dep_iata", "arr_iata",
        parse_wall_time("sched_text").alias("sched"),
        est.alias("estimated"),
        F.when(actual.isNull() & (est < as_of), est).otherwise(actual).alias("actual"),
    ).where(F.col("sched").isNotNull())


def _latest(*fields: str) -> Column:
    """The named fields of the latest observation: latest poll time, then larger poll_id."""
    return F.max_by(F.struct(*fields), F.struct("polled_at", "poll_id", -F.col("src_pos")))


def latest_observation_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every physical flight: its newest observation and how many polls saw it."""
    obs = flight_observations(spark, data_dir)
    return obs.groupBy(*FLIGHT).agg(
        _latest("airline_iata", "poll_id", "polled_at", "status", "actual").alias("l"),
        F.countDistinct("poll_id").cast("int").alias("polls_seen"),
    ).select(
        *FLIGHT, "l.airline_iata", "l.poll_id",
        observation_stamp("l.polled_at", WITH_CARRIER_RULES).alias("stamp"),
        "l.status", "l.actual", "polls_seen",
    )


def estimate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each flight's estimated home time moved between its first and last observation."""
    obs = flight_observations(spark, data_dir).where(F.col("estimated").isNotNull())
    first = F.min_by(F.col("estimated"), F.struct("polled_at", "poll_id", "src_pos"))
    last = F.max_by(F.col("estimated"), F.struct("polled_at", "poll_id", -F.col("src_pos")))
    return obs.groupBy(*FLIGHT).agg(
        F.countDistinct("poll_id").cast("int").alias("observations"),
        first.alias("first_estimate"),
        last.alias("last_estimate"),
    ).withColumn("drift_min", whole_minutes("first_estimate", "last_estimate"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence of distinct consecutive statuses each flight went through across polls.

    Unchanged statuses are dropped with a window before collecting, so only changes are
    gathered per flight.
    """
    obs = flight_observations(spark, data_dir).select(
        *FLIGHT, "polled_at", "poll_id", "src_pos", F.lower(F.trim("status")).alias("s")
    ).where(F.col("s").isNotNull())
    w = Window.partitionBy(*FLIGHT).orderBy("polled_at", "poll_id", "src_pos")
    changes = obs.withColumn("prev", F.lag("s").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("s"))
    )
    seq = changes.groupBy(*FLIGHT).agg(
        F.array_sort(F.collect_list(F.struct("polled_at", "poll_id", "src_pos", "s"))).alias("c")
    )
    statuses = F.transform("c", lambda x: x["s"])
    return seq.select(
        *FLIGHT,
        statuses.alias("statuses"),
        (F.size(statuses) - 1).cast("int").alias("changes"),
        F.element_at(statuses, -1).alias("final_status"),
    )


def codeshare_partner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing carriers selling seats on operating carriers' flights: listings and flights."""
    filled = fill_codeshare_carrier(poll_listings(spark, data_dir), "far_iata", "sched_text")
    pairs = filled.where(
        F.col("airline_iata").isNotNull() & F.col("cs_filled").isNotNull() & (F.col("airline_iata") != F.col("cs_filled"))
    ).withColumn("sched", parse_wall_time("sched_text"))
    flight = F.when(F.col("sched").isNotNull(), F.struct(*FLIGHT))
    return pairs.groupBy(F.col("airline_iata").alias("marketing_iata"), F.col("cs_filled").alias("operating_iata")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct(flight).alias("flights"),
    )


def codeshare_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights with at least one marketing partner, per home airport and month.

    All listings of a flight in all polls count, so each flight is reduced to one flag first.
    """
    filled = fill_codeshare_carrier(poll_listings(spark, data_dir), "far_iata", "sched_text")
    sold = F.coalesce(F.col("airline_iata") != F.col("cs_filled"), F.lit(False))
    flights = (
        filled.withColumn("sched", parse_wall_time("sched_text")).where("sched is not null")
        .groupBy(*FLIGHT).agg(F.max(sold).alias("partner"))
    )
    with_partner = F.count(F.when(F.col("partner"), 1))
    return flights.groupBy("home_iata", F.trunc("sched", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), with_partner.alias("with_partner"),
        (with_partner / F.count(F.lit(1))).alias("partner_share"),
    )


def block_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled block time per route from the feed's UTC times, each flight once (latest poll)."""
    obs = flight_observations(spark, data_dir)
    latest = obs.groupBy(*FLIGHT).agg(_latest("dep_iata", "arr_iata", "dep_time_utc", "arr_time_utc").alias("l"))
    block = whole_minutes(parse_wall_time("l.dep_time_utc"), parse_wall_time("l.arr_time_utc")).cast("int")
    rows = latest.select(F.col("l.dep_iata").alias("dep_iata"), F.col("l.arr_iata").alias("arr_iata"), block.alias("b"))
    rows = rows.where(F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull())
    return rows.groupBy("dep_iata", "arr_iata").agg(
        F.count("b").alias("flights"),
        F.min("b").alias("min_block"),
        F.max("b").alias("max_block"),
        F.avg("b").alias("avg_block"),
    )


def approx_daily_distinct_flights(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct physical flights per home airport and scheduled day (HyperLogLog++)."""
    obs = flight_observations(spark, data_dir)
    return obs.groupBy("home_iata", F.to_date("sched").alias("day")).agg(
        F.approx_count_distinct(F.struct("direction", "far_iata", "sched"), rsd).alias("est_flights")
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (home, far) routes per airline (HyperLogLog++)."""
    flights = filter_known_carrier(physical_flights(spark, data_dir))
    return flights.groupBy("airline_iata").agg(
        F.approx_count_distinct(F.struct("home_iata", "far_iata"), rsd).alias("routes")
    )


def approx_top_far_airports(spark: SparkSession, data_dir: str, top: int = 20, rsd: float = 0.005) -> DataFrame:
    """Far airports with the most listings, ranked by estimated counts.

    Copies of a listing count once. One sketch per far code tells them apart (``rsd`` is its
    relative standard deviation), so only sketches are shuffled, never listings; their number is
    bounded by the airports flown to.
    """
    polls = valid_polls(read_table(spark, data_dir, "polls"))
    lst = listings_of_polls(read_table(spark, data_dir, "listings"), polls)
    far = F.when(is_departure(), F.col("arr_iata")).otherwise(F.col("dep_iata"))
    counts = lst.select("poll_id", "src_pos", far.alias("far_iata")).where(F.col("far_iata").isNotNull()).groupBy("far_iata").agg(
        F.approx_count_distinct(F.struct("poll_id", "src_pos"), rsd).alias("est_listings")
    )
    topk = counts.orderBy(F.desc("est_listings"), "far_iata").limit(top)
    return topk.select(
        F.row_number().over(Window.orderBy(F.desc("est_listings"), "far_iata")).cast("int").alias("rank"),
        "far_iata", "est_listings",
    )


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into connected networks through observed routes.

    A network is named by the smallest code in it. Any shape settles, long chains too.
    """
    routes = physical_flights(spark, data_dir).where("home_iata is not null and far_iata is not null")
    found = connected_components(routes.select(F.col("home_iata").alias("a"), F.col("far_iata").alias("b"))).checkpoint()
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("iata_code"), "component", "size")
