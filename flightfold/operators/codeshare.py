"""Codeshare collapse: one row per physical flight of a reply.

A physical flight is listed once per marketing carrier. Within one reply, listings with the
same far airport and the same scheduled text form one flight group; the group keeps the
listing of its operating carrier, else its first listing.

The collapse is one grouped aggregate: each flight group gathers its distinct listings with
``collect_set``, sorted by reply position, and the carrier fill and the choice of the kept
listing are array functions on that small array (JVM side, no Python). The partial
aggregate runs before the shuffle, so copies of a listing (replays landing again) collapse
on the map side however many there are, and Spark shuffles the listings once, on
(poll, far, scheduled text). A group is bounded by the size of one reply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

POLL = "poll_id"
POS = "src_pos"


def flight_groups(
    listings: DataFrame, far: str, sched: str, poll: str = POLL, per_poll: Sequence[str] = ()
) -> DataFrame:
    """One row per flight group with ``ls``: its distinct listings sorted by src_pos.

    ``per_poll`` names columns that are constant within a poll (home airport, poll time,
    cutoff); they are kept as group columns rather than copied into every listing.
    """
    keys = [poll, far, sched, *per_poll]
    carried = [POS, *[c for c in listings.columns if c not in keys and c != POS]]
    return listings.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct(*carried))).alias("ls"))


def _first_known_operator(ls: Column) -> Column:
    return F.get(F.filter(ls, lambda x: x["cs_airline_iata"].isNotNull()), 0)["cs_airline_iata"]


def filled_listings(groups: DataFrame) -> DataFrame:
    """Give every listing in ``ls`` a ``cs_filled``: its own operator, else the group's first known one.

    "First" follows reply order over the whole group, so the fill reaches backward as well
    as forward.
    """
    first = _first_known_operator(F.col("ls"))
    return groups.withColumn(
        "ls", F.transform("ls", lambda x: x.withField("cs_filled", F.coalesce(x["cs_airline_iata"], first)))
    )


def operating_index(ls: Column) -> Column:
    """0-based index in ``ls`` of the first listing whose airline is its filled operator, else 0.

    Null codes never match.
    """
    matches = F.transform(ls, lambda x: F.coalesce(x["airline_iata"] == x["cs_filled"], F.lit(False)))
    idx = F.array_position(matches, True)
    return F.when(idx > 0, idx - 1).otherwise(F.lit(0))


def collapse_codeshares(
    listings: DataFrame, far: str, sched: str, poll: str = POLL, per_poll: Sequence[str] = ()
) -> DataFrame:
    """One row per flight group: the kept listing, with ``cs_filled`` as its operator.

    ``listings`` must carry the poll identity column ``poll`` (poll_id, or file_name for
    landed files), src_pos, the ``far`` and ``sched`` text columns, airline_iata and
    cs_airline_iata; the other columns are carried along from the kept listing.
    """
    groups = filled_listings(flight_groups(listings, far, sched, poll, per_poll))
    kept = F.get(F.col("ls"), operating_index(F.col("ls")))
    keys = [c for c in groups.columns if c != "ls"]
    return groups.select(*keys, kept.alias("k")).select(*keys, "k.*")


def fill_codeshare_carrier(listings: DataFrame, far: str, sched: str, poll: str = POLL) -> DataFrame:
    """Each distinct listing with ``cs_filled``, one row per listing."""
    groups = filled_listings(flight_groups(listings, far, sched, poll))
    keys = [c for c in groups.columns if c != "ls"]
    return groups.select(*keys, F.explode("ls").alias("l")).select(*keys, "l.*")


def operating_positions(listings: DataFrame, far: str, sched: str, poll: str = POLL) -> DataFrame:
    """Per flight group: its listing count and the 1-based rank (in src_pos order) of the kept listing."""
    groups = filled_listings(flight_groups(listings, far, sched, poll))
    return groups.select(
        poll, far, sched,
        F.size("ls").cast("int").alias("listings"),
        (operating_index(F.col("ls")) + 1).cast("int").alias("operating_pos"),
    )
