"""The history jobs: schedule polls in, merged departure and arrival histories out.

Per direction the plan is one lazy DataFrame:

    listings ⋈ valid polls          (broadcast or shuffled on poll_id, chosen by size)
    → cutoff filter                 (before the collapse: it is constant within a flight group)
    → codeshare collapse            (one shuffle, on poll and flight group)
    → known-carrier filter, time parsing, imputation
    → far airport and airline names (lookup joins, broadcast by size)
    → ∪ stored or legacy history → newest-wins merge (one shuffle, on the merge key)
    → carrier naming rules → new store version

so Spark shuffles the listings once and the merge candidates once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.functions.carriers import normalise_carrier_names
from flightfold.functions.times import parse_wall_time
from flightfold.operators.clean import (
    filter_airport_direction,
    filter_due,
    filter_known_carrier,
    impute_actual,
    listings_of_polls,
    parse_time_columns,
    with_cutoff,
    with_stamp,
)
from flightfold.operators.codeshare import collapse_codeshares
from flightfold.operators.enrich import join_airline, join_far_airport
from flightfold.operators.merge import merge_latest, union_with_history, with_provenance
from flightfold.schemas import DEPARTURES, ARRIVALS, Direction, Profile, WITH_CARRIER_RULES, WITHOUT_CARRIER_RULES, direction
from flightfold.session import new_work_dir
from flightfold.sources.store import VersionedStore
from flightfold.sources.tables import read_legacy_history, read_table, valid_polls

log = logging.getLogger(__name__)


def direction_listings(listings: DataFrame, polls: DataFrame, d: Direction) -> DataFrame:
    """Listings of valid polls of one direction, with the poll's home, direction and time."""
    return listings_of_polls(listings, filter_airport_direction(valid_polls(polls), d.name))


def due_flight_rows(
    listings: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    d: Direction,
    profile: Profile,
    poll: str = "poll_id",
) -> DataFrame:
    """The rows each poll adds to the history: due physical flights, typed and enriched.

    ``listings`` carries the poll identity ``poll``, src_pos, home_iata, polled_at and the
    listing fields. Every poll contributes its own rows. Carrier naming rules are not
    applied here. Columns: ``poll``, src_pos, home_iata, imputed, then the history columns.
    """
    df = listings.select(
        poll, "src_pos", "home_iata", "polled_at", "cs_airline_iata", *d.listing_columns
    )
    df = with_cutoff(df, profile).withColumn("_sched", parse_wall_time(d.sched))
    # The cutoff compares the group's scheduled text with the poll's cutoff, which are both
    # constant within a flight group, so filtering first removes whole groups only and
    # keeps future flights out of the collapse shuffle.
    df = filter_due(df, "_sched").drop("_sched")
    df = collapse_codeshares(df, d.far, d.sched, poll, per_poll=("home_iata", "polled_at", "as_of"))
    df = filter_known_carrier(df)
    df = parse_time_columns(df, d.time_columns)
    df = impute_actual(df, d.actual, d.estimated)
    df = join_far_airport(df, airports, d.far)
    df = join_airline(df, airlines)
    df = with_stamp(df, profile)
    return df.select(poll, "src_pos", "home_iata", "imputed", *d.history_names)


def observed_rows(rows: DataFrame, poll: str = "poll_id") -> DataFrame:
    """Tag due flight rows as observed merge candidates."""
    ident = {"poll_id": F.col("poll_id")} if poll == "poll_id" else {"file_name": F.col(poll)}
    return with_provenance(rows, origin=F.lit(1), src_pos=F.col("src_pos"), **ident)


def legacy_rows(spark: SparkSession, data_dir: str, d: Direction) -> DataFrame:
    """The legacy export of one direction, typed, as imported merge candidates."""
    return with_provenance(read_legacy_history(spark, data_dir, d), origin=F.lit(0))


def poll_rows(spark: SparkSession, data_dir: str, d: Direction, profile: Profile, polls_filter=None) -> DataFrame:
    """What all valid polls of one direction add to its history, as observed merge candidates."""
    polls = read_table(spark, data_dir, "polls")
    if polls_filter is not None:
        polls = polls.where(polls_filter)
    listings = direction_listings(read_table(spark, data_dir, "listings"), polls, d)
    return observed_rows(
        due_flight_rows(
            listings, read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "airlines"), d, profile
        )
    )


def merge_into_history(
    new_rows: DataFrame, history: DataFrame, d: Direction, profile: Profile
) -> DataFrame:
    """Merge observed rows into a history: newest observation per key wins, rules applied.

    Both inputs carry provenance; the result keeps it, so it can be stored and merged again.
    """
    rows = union_with_history(new_rows, history, d.history_names)
    merged = merge_latest(rows, d.merge_key, d.history_names)
    return normalise_carrier_names(merged, profile)


def published(df: DataFrame, d: Direction) -> DataFrame:
    """The published columns of a stored history."""
    return df.select(*d.history_names)


def compute_history(
    spark: SparkSession,
    data_dir: str,
    d: Direction,
    profile: Profile = WITH_CARRIER_RULES,
    polls_filter=None,
    history_filter=None,
) -> DataFrame:
    """Merge every valid poll of one direction into the legacy history (lazy, with provenance).

    ``polls_filter`` and ``history_filter`` are optional column predicates on the polls and
    on the typed legacy rows.
    """
    new = poll_rows(spark, data_dir, d, profile, polls_filter)
    old = legacy_rows(spark, data_dir, d)
    if history_filter is not None:
        old = old.where(history_filter)
    return merge_into_history(new, old, d, profile)


def publish_histories(
    spark: SparkSession, frames: dict[str, DataFrame], store_root: str
) -> tuple[VersionedStore, int, dict[str, int]]:
    """Publish merged histories together as one new store version."""
    store = VersionedStore(spark, store_root)
    version, counts = store.publish(frames)
    for name, n in counts.items():
        log.info("history %s version %d holds %d rows", name, version, n)
    return store, version, counts


def refresh_store(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    directions: tuple[str, ...] = ("departures", "arrivals"),
    profile: Profile = WITH_CARRIER_RULES,
    polls_filter=None,
) -> dict[str, int]:
    """Merge polls into the stored histories (or the legacy ones on a first run), publish.

    Both histories are computed before anything is published, and they are published as one
    version, so a failure at any point leaves the previous version readable and unchanged.
    Any direction other than departures and arrivals is an error.
    """
    records = [direction(name) for name in directions]
    store = VersionedStore(spark, store_root)
    frames = {}
    for d in records:
        stored = store.read(d.name)
        base = stored if stored is not None else legacy_rows(spark, data_dir, d)
        new = poll_rows(spark, data_dir, d, profile, polls_filter)
        frames[d.name] = merge_into_history(new, base, d, profile)
    _, _, counts = publish_histories(spark, frames, store_root)
    return counts


def _history_query(spark: SparkSession, data_dir: str, d: Direction, profile: Profile, store_root: str | None):
    root = store_root or new_work_dir(spark, f"{d.name}-history")
    merged = compute_history(spark, data_dir, d, profile)
    store, version, _ = publish_histories(spark, {d.name: merged}, root)
    return published(store.read(d.name, version), d)


def departures_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every departure poll into the departure history and publish it as a new version.

    Returns the published history as read back from the store.
    """
    return _history_query(spark, data_dir, DEPARTURES, WITH_CARRIER_RULES, store_root)


def arrivals_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every arrival poll into the arrival history and publish it as a new version."""
    return _history_query(spark, data_dir, ARRIVALS, WITH_CARRIER_RULES, store_root)


def departures_history_no_carrier_rules(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """The departure history merge without default name or aliases (second airport profile)."""
    return _history_query(spark, data_dir, DEPARTURES, WITHOUT_CARRIER_RULES, store_root)


def refresh_histories(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Compute both histories for all airports and polls, publish both, report their sizes."""
    root = store_root or new_work_dir(spark, "histories")
    counts = refresh_store(spark, data_dir, root)
    return spark.createDataFrame(
        [(name, counts[name]) for name in ("departures", "arrivals")], "direction string, history_rows bigint"
    )


def due_departures_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which physical flights were due to have left by each poll, with airline, destination and times."""
    rows = due_flight_rows(
        direction_listings(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "polls"), DEPARTURES),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "airlines"),
        DEPARTURES,
        WITH_CARRIER_RULES,
    )
    return rows.select("poll_id", "src_pos", *DEPARTURES.history_names)
