"""Queries that expose each step of the history pipeline on its own.

They run the same operators as the history jobs, over every valid poll of both directions,
so each step can be inspected and checked separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightfold import schemas
from flightfold.functions.carriers import normalise_carrier_names as apply_carrier_rules
from flightfold.functions.times import local_cutoff as cutoff_expr
from flightfold.functions.times import observation_stamp, parse_wall_time
from flightfold.operators.clean import filter_known_carrier as known_carrier
from flightfold.operators.clean import filter_airport_direction as select_polls
from flightfold.operators.clean import listings_of_polls
from flightfold.operators.clean import project_flight_columns as keep_flight_columns
from flightfold.operators.codeshare import collapse_codeshares as collapse
from flightfold.operators.codeshare import fill_codeshare_carrier as fill_cs
from flightfold.operators.codeshare import operating_positions
from flightfold.operators.enrich import join_airline as add_airline
from flightfold.operators.enrich import join_far_airport as add_far_airport
from flightfold.operators.enrich import join_home_airport as add_home_airport
from flightfold.observe import observed_counts
from flightfold.plans.histories import due_departures_enriched
from flightfold.schemas import DEPARTURES, WITH_CARRIER_RULES
from flightfold.sources.tables import distinct_listings, first_landing, read_legacy_history, read_table, valid_polls

# What all listings of a reply share.
_OF_REPLY = ("home_iata", "direction", "polled_at")


def is_departure() -> Column:
    return F.col("direction") == "departures"


def far_code() -> Column:
    """The far airport of a listing: destination of a departure, origin of an arrival."""
    return F.when(is_departure(), F.col("arr_iata")).otherwise(F.col("dep_iata"))


def sched_text() -> Column:
    """The scheduled home time text: departure time of a departure, arrival time of an arrival."""
    return F.when(is_departure(), F.col("dep_time")).otherwise(F.col("arr_time"))


def poll_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Listings of valid polls of both directions: poll and position, the flight group's columns
    (far_iata, sched_text), both carrier codes and the listing ``columns`` asked for."""
    lst = listings_of_polls(read_table(spark, data_dir, "listings"), valid_polls(read_table(spark, data_dir, "polls")))
    return lst.select(
        "poll_id", "src_pos", "home_iata", "direction", "polled_at", "airline_iata", "cs_airline_iata",
        far_code().alias("far_iata"), sched_text().alias("sched_text"), *columns,
    )


def physical_flights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Every reply's flight groups collapsed to one row each (both directions, no cutoff).

    The collapse gathers whole listings, so only the ``columns`` named here are read and shuffled
    besides those it needs itself.
    """
    listings = poll_listings(spark, data_dir, *columns)
    return collapse(listings, "far_iata", "sched_text", per_poll=_OF_REPLY)


def landed_flights(listings: DataFrame, *columns: str) -> DataFrame:
    """The same for the decoded listings of landed files, whose names tell the replies apart."""
    own = listings.select(
        "file_name", "src_pos", *_OF_REPLY, "airline_iata", "cs_airline_iata",
        far_code().alias("far_iata"), sched_text().alias("sched_text"), *columns,
    )
    return collapse(own, "far_iata", "sched_text", poll="file_name", per_poll=_OF_REPLY)


def collapse_codeshares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight group of each reply, preferring the operating carrier's listing."""
    return physical_flights(spark, data_dir).select(
        "poll_id", "src_pos", "home_iata", "direction", "far_iata", "sched_text", "airline_iata",
        F.col("cs_filled").alias("cs_airline_iata"),
    )


def fill_codeshare_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's operating carrier, filled from its flight group's first known one."""
    return fill_cs(poll_listings(spark, data_dir), "far_iata", "sched_text").select("poll_id", "src_pos", "cs_filled")


def locate_operating_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight group: its listing count and the 1-based rank of the operating listing."""
    return operating_positions(poll_listings(spark, data_dir), "far_iata", "sched_text").select(
        "poll_id", "far_iata", "sched_text", "listings", "operating_pos"
    )


def filter_airport_direction(spark: SparkSession, data_dir: str, top_airports: int = 3) -> DataFrame:
    """Listings of departure polls for the busiest home airports.

    The airports are the ``top_airports`` home codes with the most distinct valid departure
    polls (ties by smaller code); they are chosen by a join, not collected to the driver.
    """
    polls = valid_polls(read_table(spark, data_dir, "polls"))
    departures = select_polls(polls, "departures")
    busiest = (
        departures.groupBy("home_iata").agg(F.countDistinct("poll_id").alias("n"))
        .where(F.col("home_iata").isNotNull())
        .orderBy(F.desc("n"), F.asc("home_iata"))
        .limit(top_airports)
        .select("home_iata")
    )
    chosen = select_polls(polls, "departures", busiest)
    lst = distinct_listings(listings_of_polls(read_table(spark, data_dir, "listings"), chosen))
    return lst.select("poll_id", "src_pos", "home_iata", "airline_iata", "dep_iata", "arr_iata", "dep_time")


def project_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine departure columns the history uses, for each listing of a departure poll."""
    polls = select_polls(valid_polls(read_table(spark, data_dir, "polls")), "departures")
    lst = distinct_listings(listings_of_polls(read_table(spark, data_dir, "listings"), polls))
    return keep_flight_columns(lst, DEPARTURES, "poll_id", "src_pos")


def parse_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed time text of each listing parsed value by value; rejects are counted."""
    lst = distinct_listings(read_table(spark, data_dir, "listings"))
    parsed = lst.select("poll_id", "src_pos", *[parse_wall_time(c).alias(c) for c in schemas.TIME_FIELDS],
                        *[F.col(c).alias(f"_raw_{c}") for c in schemas.TIME_FIELDS])
    rejected = {
        f"rejected_{c}": F.sum(F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), 1).otherwise(0))
        for c in schemas.TIME_FIELDS
    }
    return observed_counts(parsed, "parse_flight_times", rejected).select(
        "poll_id", "src_pos", *schemas.TIME_FIELDS
    )


def local_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's cutoff: its poll time on the London wall clock, cut to the minute."""
    polls = first_landing(read_table(spark, data_dir, "polls"))
    return polls.select("poll_id", "polled_at", cutoff_expr("polled_at", WITH_CARRIER_RULES).alias("as_of"))


def stamp_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's observation stamp: its poll time on the London wall clock, kept whole."""
    polls = first_landing(read_table(spark, data_dir, "polls"))
    return polls.select("poll_id", observation_stamp("polled_at", WITH_CARRIER_RULES).alias("stamp"))


def _home_side(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = valid_polls(read_table(spark, data_dir, "polls"))
    lst = distinct_listings(listings_of_polls(read_table(spark, data_dir, "listings"), polls))
    return lst.select(
        "poll_id", "src_pos", "direction",
        parse_wall_time(sched_text()).alias("sched"),
        parse_wall_time(F.when(is_departure(), F.col("dep_actual")).otherwise(F.col("arr_actual"))).alias("actual_raw"),
        parse_wall_time(F.when(is_departure(), F.col("dep_estimated")).otherwise(F.col("arr_estimated"))).alias("estimated"),
        cutoff_expr("polled_at", WITH_CARRIER_RULES).alias("as_of"),
    )


def filter_due_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings scheduled at or before their poll's cutoff."""
    return _home_side(spark, data_dir).where(F.col("sched") <= F.col("as_of")).select(
        "poll_id", "src_pos", "direction", "sched", "as_of"
    )


def impute_actual_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's home actual time, taken from a passed estimate when missing."""
    df = _home_side(spark, data_dir)
    use = F.col("actual_raw").isNull() & (F.col("estimated") < F.col("as_of"))
    return df.select(
        "poll_id", "src_pos",
        F.when(use, F.col("estimated")).otherwise(F.col("actual_raw")).alias("actual"),
        F.coalesce(use, F.lit(False)).alias("imputed"),
    )


def filter_known_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical flights whose kept listing has an airline code."""
    return known_carrier(physical_flights(spark, data_dir)).select("poll_id", "src_pos", "airline_iata")


def join_far_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical flight with its far airport's name (one row per matching airport row)."""
    flights = physical_flights(spark, data_dir)
    return add_far_airport(flights, read_table(spark, data_dir, "airports"), "far_iata").select(
        "poll_id", "src_pos", "far_iata", "airport_name", "country_code"
    )


def join_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical flight with a carrier code, with the airline's name and ICAO code."""
    flights = known_carrier(physical_flights(spark, data_dir))
    return add_airline(flights, read_table(spark, data_dir, "airlines")).select(
        "poll_id", "src_pos", "airline_iata", "airline_name", "airline_icao"
    )


def join_home_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical flight with its home airport's name and country."""
    flights = physical_flights(spark, data_dir)
    return add_home_airport(flights, read_table(spark, data_dir, "airports")).select(
        "poll_id", "src_pos", "home_iata", "home_name", "home_country"
    )


def normalise_carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed legacy departure history with the carrier naming rules applied."""
    hist = read_legacy_history(spark, data_dir, DEPARTURES)
    return apply_carrier_rules(hist, WITH_CARRIER_RULES).select(*DEPARTURES.history_names)


def union_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """New enriched departure rows stacked on the typed history, duplicates kept."""
    new = due_departures_enriched(spark, data_dir).drop("poll_id", "src_pos").withColumn("source", F.lit("new"))
    old = read_legacy_history(spark, data_dir, DEPARTURES).withColumn("source", F.lit("history"))
    cols = [*DEPARTURES.history_names, "source"]
    return new.select(*cols).unionByName(old.select(*cols), allowMissingColumns=True)
