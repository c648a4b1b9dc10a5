"""Column expressions for feed times, cutoffs and observation stamps.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Wall-clock values are ``timestamp_ntz``: a feed time is the local clock of an airport and
must never be shifted by the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from flightfold.schemas import Profile

# Accepted time texts, after '/' in the date is read as '-': a date, optionally followed by
# ' ' or 'T', hours and minutes, optionally seconds and a fraction of a second.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(text: str | Column) -> Column:
    """Parse one feed time text into a wall-clock ``timestamp_ntz``, value by value.

    The format check runs first because Spark's cast alone is more lenient (it trims
    spaces and accepts one-digit fields and an hour without minutes). Impossible dates and
    clock values such as ``24:00`` fail the cast and give null, as does every other text.
    """
    normalised = F.translate(_col(text), "/", "-")
    return F.when(normalised.rlike(WALL_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def parse_count(text: str | Column) -> Column:
    """Parse an optionally signed run of digits into an int; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def null_tokens(text: str | Column, tokens: tuple[str, ...] = ("NA", "")) -> Column:
    """Null out the exact missing-value tokens of a text export."""
    t = _col(text)
    return F.when(~t.isin(*tokens), t)


def wall_clock(instant: str | Column, zone: str) -> Column:
    """The wall-clock reading of a UTC instant in ``zone``, as ``timestamp_ntz``.

    Casting a ``timestamp`` to ``timestamp_ntz`` reads it on the session clock, so the
    conversion starts from the session zone; the result does not depend on that zone.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(instant).cast("timestamp_ntz"))


def local_cutoff(polled_at: str | Column, profile: Profile) -> Column:
    """A poll's cutoff: its poll time on the profile's wall clock, cut to the whole minute.

    Zone offsets are whole minutes, so truncating the instant first is the same as
    truncating the wall-clock reading.
    """
    return wall_clock(F.date_trunc("minute", _col(polled_at)), profile.zone)


def observation_stamp(polled_at: str | Column, profile: Profile) -> Column:
    """When a poll's rows were observed: its poll time on the profile's wall clock, kept whole.

    The poll time rather than the job's clock keeps replayed and re-run polls deterministic.
    """
    return wall_clock(polled_at, profile.zone)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))
