"""Per-poll cleaning steps: select a direction, type the times, cut off, impute, filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from flightfold.functions.times import local_cutoff, observation_stamp, parse_wall_time
from flightfold.schemas import Direction, Profile


def listings_of_polls(listings: DataFrame, polls: DataFrame) -> DataFrame:
    """Attach the poll's home airport, direction and poll time to each listing.

    ``polls`` must hold one row per poll_id (see ``valid_polls``). The optimizer broadcasts
    it when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles both sides on poll_id otherwise; AQE revisits the choice with real sizes.
    """
    return listings.join(polls.select("poll_id", "home_iata", "direction", "polled_at"), "poll_id")


def filter_airport_direction(polls: DataFrame, direction: str, airports: DataFrame | None = None) -> DataFrame:
    """Keep polls of one direction, optionally only for the home airports in ``airports``.

    ``airports`` is a DataFrame with a ``home_iata`` column; it is applied as a semi join, so
    the set of airports never has to pass through the driver.
    """
    out = polls.where(F.col("direction") == direction)
    if airports is not None:
        out = out.join(airports.select("home_iata"), "home_iata", "left_semi")
    return out


def with_cutoff(df: DataFrame, profile: Profile) -> DataFrame:
    """Add ``as_of``, the poll's cutoff on the profile's wall clock."""
    return df.withColumn("as_of", local_cutoff("polled_at", profile))


def with_stamp(df: DataFrame, profile: Profile) -> DataFrame:
    """Add ``stamp``, the observation time of the poll."""
    return df.withColumn("stamp", observation_stamp("polled_at", profile))


def parse_time_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each feed time text column by its parsed wall-clock value."""
    return df.withColumns({c: parse_wall_time(c) for c in columns})


def filter_due(df: DataFrame, sched: str = "sched") -> DataFrame:
    """Keep rows scheduled at or before the cutoff; a null or unparsed time drops the row."""
    return df.where(F.col(sched) <= F.col("as_of"))


def impute_actual(df: DataFrame, actual: str, estimated: str) -> DataFrame:
    """Take the estimate as the actual when the actual is missing and the estimate has passed.

    "Passed" is strictly before the cutoff. Status is not looked at, so a cancelled flight can
    gain an actual time. Adds ``imputed``.
    """
    use_estimate = F.col(actual).isNull() & (F.col(estimated) < F.col("as_of"))
    return df.withColumn("imputed", F.coalesce(use_estimate, F.lit(False))).withColumn(
        actual, F.when(use_estimate, F.col(estimated)).otherwise(F.col(actual))
    )


def filter_known_carrier(df: DataFrame) -> DataFrame:
    """Drop flights whose kept listing has no airline code."""
    return df.where(F.col("airline_iata").isNotNull())


def project_flight_columns(df: DataFrame, d: Direction, *carry: str) -> DataFrame:
    """Keep the listing columns a history row is built from, plus ``carry`` columns."""
    return df.select(*carry, *d.listing_columns)
