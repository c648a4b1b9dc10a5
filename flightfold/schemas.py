"""Fixed schemas, direction records and run profiles.

Every table is read with an explicit schema so that a drifting source can never change
column types between runs. A :class:`Direction` holds the column roles of one flight
direction (which column is the home airport, the far airport, the scheduled time, ...),
so one implementation of each step serves departures and arrivals alike. A
:class:`Profile` holds what differs between airport deployments: the clock zone of the
cutoff and the carrier naming rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Text fields of one schedule listing, in feed order.
LISTING_TEXT_FIELDS = (
    "airline_iata", "flight_iata", "flight_number", "cs_airline_iata", "cs_flight_number",
    "dep_iata", "dep_terminal", "dep_time", "dep_time_utc", "dep_estimated", "dep_actual",
    "arr_iata", "arr_terminal", "arr_time", "arr_time_utc", "arr_estimated", "arr_actual",
    "status",
)
LISTING_INT_FIELDS = ("delayed", "duration")

# The eight feed time columns.
TIME_FIELDS = (
    "dep_time", "dep_time_utc", "dep_estimated", "dep_actual",
    "arr_time", "arr_time_utc", "arr_estimated", "arr_actual",
)

POLLS = _struct(
    ("poll_id", L), ("home_iata", S), ("direction", S), ("polled_at", TS),
    ("landed_at", TS), ("file_name", S), ("http_status", I),
)
LISTINGS = _struct(
    ("poll_id", L), ("src_pos", I),
    *[(f, S) for f in LISTING_TEXT_FIELDS],
    *[(f, I) for f in LISTING_INT_FIELDS],
)
AIRPORTS = _struct(("dim_pos", L), ("iata_code", S), ("name", S), ("country_code", S))
AIRLINES = _struct(("dim_pos", L), ("iata_code", S), ("name", S), ("icao_code", S))
LANDED_FILES = _struct(("file_id", L), ("file_name", S), ("landed_at", TS), ("body", S))

DEPARTURE_HISTORY_COLUMNS = (
    ("airline_name", S), ("airport_name", S), ("airline_iata", S), ("dep_iata", S),
    ("dep_terminal", S), ("dep_time", NTZ), ("dep_actual", NTZ), ("dep_estimated", NTZ),
    ("arr_iata", S), ("status", S), ("delayed", I), ("stamp", NTZ),
)
ARRIVAL_HISTORY_COLUMNS = (
    ("airline_name", S), ("airport_name", S), ("airline_iata", S), ("dep_iata", S),
    ("dep_time", NTZ), ("dep_time_utc", NTZ), ("arr_iata", S), ("arr_terminal", S),
    ("arr_time", NTZ), ("arr_time_utc", NTZ), ("arr_actual", NTZ), ("arr_estimated", NTZ),
    ("status", S), ("delayed", I), ("stamp", NTZ),
)

# Legacy history exports: every column is text.
DEPARTURE_HISTORY_TEXT = _struct(*[(n, S) for n, _ in DEPARTURE_HISTORY_COLUMNS])
ARRIVAL_HISTORY_TEXT = _struct(*[(n, S) for n, _ in ARRIVAL_HISTORY_COLUMNS])

TABLE_SCHEMAS = {
    "polls": POLLS,
    "listings": LISTINGS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "landed_files": LANDED_FILES,
    "departure_history": DEPARTURE_HISTORY_TEXT,
    "arrival_history": ARRIVAL_HISTORY_TEXT,
}

# Provenance columns kept in the stored history next to the published columns. They make
# the newest-wins merge a total order, so merging is associative and commutative: a backfill,
# a series of smaller runs and a stream over the same polls all give the same history.
#   origin    1 for a row observed from a poll, 0 for a row imported from a legacy export
#   poll_id   poll identity of an observed row (batch input)
#   file_name landed file of an observed row (file input)
#   src_pos   position of the kept listing in its reply
#   hist_file, hist_pos  file and 0-based row of an imported legacy row
PROVENANCE = _struct(
    ("origin", I), ("poll_id", L), ("file_name", S), ("src_pos", I),
    ("hist_file", S), ("hist_pos", L),
)


@dataclass(frozen=True)
class Direction:
    """Column roles of one flight direction."""

    name: str
    home: str
    far: str
    sched: str
    estimated: str
    actual: str
    # Listing columns a history row is built from, in history order.
    listing_columns: tuple[str, ...]
    # Of those, the ones holding feed times.
    time_columns: tuple[str, ...]
    history_columns: tuple[tuple[str, T.DataType], ...]
    merge_key: tuple[str, ...]
    # Number of leading columns the published export keeps.
    export_width: int

    @property
    def history_names(self) -> list[str]:
        return [n for n, _ in self.history_columns]

    @property
    def history_schema(self) -> T.StructType:
        return _struct(*self.history_columns)


DEPARTURES = Direction(
    name="departures",
    home="dep_iata",
    far="arr_iata",
    sched="dep_time",
    estimated="dep_estimated",
    actual="dep_actual",
    listing_columns=(
        "airline_iata", "dep_iata", "dep_terminal", "dep_time", "dep_actual", "dep_estimated",
        "arr_iata", "status", "delayed",
    ),
    time_columns=("dep_time", "dep_actual", "dep_estimated"),
    history_columns=DEPARTURE_HISTORY_COLUMNS,
    merge_key=("dep_iata", "arr_iata", "dep_time", "airport_name"),
    export_width=13,
)

ARRIVALS = Direction(
    name="arrivals",
    home="arr_iata",
    far="dep_iata",
    sched="arr_time",
    estimated="arr_estimated",
    actual="arr_actual",
    listing_columns=(
        "airline_iata", "dep_iata", "dep_time", "dep_time_utc", "arr_iata", "arr_terminal",
        "arr_time", "arr_time_utc", "arr_actual", "arr_estimated", "status", "delayed",
    ),
    time_columns=("dep_time", "dep_time_utc", "arr_time", "arr_time_utc", "arr_actual", "arr_estimated"),
    history_columns=ARRIVAL_HISTORY_COLUMNS,
    merge_key=("arr_iata", "dep_iata", "arr_time", "dep_time", "airport_name"),
    export_width=14,
)

DIRECTIONS = {d.name: d for d in (DEPARTURES, ARRIVALS)}


def direction(name: str) -> Direction:
    """Return the direction record for ``name``; any other direction is an error."""
    try:
        return DIRECTIONS[name]
    except KeyError:
        raise ValueError(f"unknown flight direction {name!r}; expected 'departures' or 'arrivals'") from None


# Carrier naming rules of the channel-island deployment: the name used when the airline
# lookup has none, and the fixed renames of marketing names (old name, new name).
DEFAULT_AIRLINE_NAME = "EasyJet"
AIRLINE_ALIASES = (
    ("Japan Airlines", "British Airways"),
    ("Loganair", "Blue Islands"),
    ("American Airlines", "British Airways"),
    ("Qatar Airways", "British Airways"),
)


@dataclass(frozen=True)
class Profile:
    """What differs between airport deployments of the job."""

    # Zone whose wall clock the cutoff and the observation stamp are read on.
    zone: str = "Europe/London"
    # Name given to flights whose airline has no name; None leaves them null.
    default_airline_name: str | None = DEFAULT_AIRLINE_NAME
    airline_aliases: tuple[tuple[str, str], ...] = field(default=AIRLINE_ALIASES)

    @property
    def carrier_rules(self) -> bool:
        return self.default_airline_name is not None or bool(self.airline_aliases)


WITH_CARRIER_RULES = Profile()
WITHOUT_CARRIER_RULES = Profile(default_airline_name=None, airline_aliases=())
