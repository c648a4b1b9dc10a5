"""Lookup joins that add airport and airline names to physical flights.

The lookups are small, fixed-size dimension tables. No broadcast hint is forced: the
planner broadcasts them because their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join when a lookup
grows past it. Either way the flights are never shuffled for the lookup itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightfold.sources.tables import first_lookup_row


def join_far_airport(flights: DataFrame, airports: DataFrame, far: str) -> DataFrame:
    """Add ``airport_name`` and ``country_code`` of the far airport.

    Every airport row with the same code pairs with the flight, so a code listed twice gives
    two rows; a null far code matches a null lookup code. No match gives nulls.
    """
    a = airports.select(
        F.col("iata_code").alias("_ap_code"),
        F.col("name").alias("airport_name"),
        F.col("country_code"),
    )
    return flights.join(a, flights[far].eqNullSafe(a["_ap_code"]), "left").drop("_ap_code")


def join_home_airport(flights: DataFrame, airports: DataFrame, home: str = "home_iata") -> DataFrame:
    """Add ``home_name`` and ``home_country`` of the home airport (opt-in enrichment)."""
    a = airports.select(
        F.col("iata_code").alias("_home_code"),
        F.col("name").alias("home_name"),
        F.col("country_code").alias("home_country"),
    )
    return flights.join(a, flights[home].eqNullSafe(a["_home_code"]), "left").drop("_home_code")


def join_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` and ``airline_icao`` from the first lookup row of the code.

    The lookup is reduced to one row per code (lowest dim_pos) before the join, so each
    flight gets exactly one row even when a code is listed twice.
    """
    a = first_lookup_row(airlines, "name", "icao_code").select(
        F.col("iata_code").alias("_al_code"),
        F.col("name").alias("airline_name"),
        F.col("icao_code").alias("airline_icao"),
    )
    return flights.join(a, flights["airline_iata"] == a["_al_code"], "left").drop("_al_code")
