"""Feed-quality and merge-audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flightfold import schemas
from flightfold.functions.times import parse_wall_time, whole_minutes
from flightfold.operators.clean import filter_known_carrier, listings_of_polls
from flightfold.operators.merge import winner_order
from flightfold.plans.histories import (
    compute_history,
    direction_listings,
    due_flight_rows,
    legacy_rows,
    observed_rows,
)
from flightfold.plans.performance import normalised_status
from flightfold.plans.steps import physical_flights
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction, WITH_CARRIER_RULES
from flightfold.sources.tables import distinct_listings, read_table, valid_polls

KNOWN_STATUSES = ("scheduled", "active", "landed", "cancelled", "diverted", "incident", "redirected")


# ------------------------------------------------------------------ feed values


def time_parse_rejects(spark: SparkSession, data_dir: str, examples: int = 5) -> DataFrame:
    """Per feed time column: texts present, texts that fail to parse, and the smallest rejects."""
    lst = distinct_listings(read_table(spark, data_dir, "listings"))
    pairs = ", ".join(f"'{c}', {c}" for c in schemas.TIME_FIELDS)
    long = lst.selectExpr(f"stack({len(schemas.TIME_FIELDS)}, {pairs}) AS (column_name, text)").where(
        F.col("text").isNotNull()
    )
    long = long.withColumn("bad", parse_wall_time("text").isNull())
    counts = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("present"), F.count(F.when(F.col("bad"), 1)).alias("rejected")
    )
    distinct_bad = long.where("bad").select("column_name", "text").distinct()
    w = Window.partitionBy("column_name").orderBy("text")
    smallest = distinct_bad.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= examples)
    ex = smallest.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "text"))), lambda x: x["text"]).alias("examples")
    )
    names = spark.createDataFrame([(c,) for c in schemas.TIME_FIELDS], "column_name string")
    return (
        names.join(counts, "column_name", "left")
        .join(ex, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
        )
    )


def status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status texts with their listing counts, normalised form and whether it is known."""
    polls = valid_polls(read_table(spark, data_dir, "polls"))
    lst = listings_of_polls(distinct_listings(read_table(spark, data_dir, "listings")), polls)
    counts = lst.groupBy("status").agg(F.count(F.lit(1)).alias("listings"))
    norm = normalised_status()
    return counts.select(
        "status", "listings", norm.alias("normalised"),
        F.coalesce(norm.isin(*KNOWN_STATUSES), F.lit(False)).alias("known"),
    )


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far airport codes of physical flights with no row in the airport lookup."""
    flights = physical_flights(spark, data_dir).where(F.col("far_iata").isNotNull())
    codes = read_table(spark, data_dir, "airports").select(F.col("iata_code").alias("far_iata"))
    unknown = flights.join(codes, "far_iata", "left_anti")
    return unknown.groupBy("far_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("poll_id").alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def unknown_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline codes of physical flights with no row in the airline lookup."""
    flights = filter_known_carrier(physical_flights(spark, data_dir))
    codes = read_table(spark, data_dir, "airlines").select(F.col("iata_code").alias("airline_iata"))
    unknown = flights.join(codes, "airline_iata", "left_anti")
    return unknown.groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("poll_id").alias("polls")
    )


def duplicate_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes listed more than once or missing, with their names in file order."""
    def dupes(name: str) -> DataFrame:
        t = read_table(spark, data_dir, name)
        g = t.groupBy("iata_code").agg(
            F.count(F.lit(1)).cast("int").alias("rows"),
            F.transform(F.array_sort(F.collect_list(F.struct("dim_pos", "name"))), lambda x: x["name"]).alias("names"),
            F.min("dim_pos").alias("first_dim_pos"),
        )
        return g.where((F.col("rows") > 1) | F.col("iata_code").isNull()).select(
            F.lit(name).alias("lookup"), "iata_code", "rows", "names", "first_dim_pos"
        )

    return dupes("airports").unionByName(dupes("airlines"))


def utc_offset_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and side, the most common local-to-UTC offset and rows that disagree."""
    polls = valid_polls(read_table(spark, data_dir, "polls"))
    lst = listings_of_polls(distinct_listings(read_table(spark, data_dir, "listings")), polls)
    dep = lst.select(
        F.col("dep_iata").alias("iata_code"), F.lit("dep").alias("side"),
        whole_minutes(parse_wall_time("dep_time_utc"), parse_wall_time("dep_time")).alias("offset"),
    )
    arr = lst.select(
        F.col("arr_iata").alias("iata_code"), F.lit("arr").alias("side"),
        whole_minutes(parse_wall_time("arr_time_utc"), parse_wall_time("arr_time")).alias("offset"),
    )
    rows = dep.unionByName(arr).where(F.col("iata_code").isNotNull() & F.col("offset").isNotNull())
    per_offset = rows.groupBy("iata_code", "side", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_offset.groupBy("iata_code", "side").agg(
        F.sum("n").alias("rows"),
        F.max_by("offset", F.struct("n", -F.col("offset"))).cast("int").alias("modal_offset_min"),
        F.max_by("n", F.struct("n", -F.col("offset"))).alias("_modal_n"),
    ).select("iata_code", "side", "rows", "modal_offset_min", (F.col("rows") - F.col("_modal_n")).alias("disagreeing"))


# ------------------------------------------------------------------ polls


def replayed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose reply landed more than once."""
    polls = read_table(spark, data_dir, "polls")
    first = F.min_by(F.struct("home_iata", "direction"), F.struct("landed_at", "file_name"))
    g = polls.groupBy("poll_id").agg(
        F.count(F.lit(1)).cast("int").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        first.alias("p"),
    )
    return g.where(F.col("landings") > 1).select(
        "poll_id", "p.home_iata", "p.direction", "landings", "first_landed_at", "last_landed_at"
    )


POLLS_PER_BUCKET = 100_000


def time_buckets(polls: DataFrame, lane: list[str], per_bucket: int = POLLS_PER_BUCKET) -> DataFrame:
    """Add ``day``: a time bucket of ``polled_at`` holding about ``per_bucket`` polls of its lane.

    Polls grow denser over a fixed time span as data grows, so the bucket width is derived
    per lane from its poll count and time span (one small aggregate) rather than fixed; a
    busy airport gets narrower buckets and no bucket outgrows one task.
    """
    t = F.unix_seconds("polled_at")
    spans = polls.groupBy(*lane).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_t0"), F.max(t).alias("_t1")
    )
    width = F.greatest(
        F.lit(1).cast("bigint"),
        F.floor((F.col("_t1") - F.col("_t0") + 1) * per_bucket / F.col("_n")).cast("bigint"),
    )
    spans = spans.select(*lane, "_t0", width.alias("_width"))
    tagged = polls.join(spans, lane)
    return tagged.withColumn("day", F.floor((t - F.col("_t0")) / F.col("_width")).cast("bigint")).drop("_t0", "_width")


def late_polls(
    spark: SparkSession, data_dir: str, late_after_minutes: int = 60, per_bucket: int = POLLS_PER_BUCKET
) -> DataFrame:
    """Replies that landed more than an hour after polling, and whether a later poll overtook them.

    "Overtaken" means that some poll of the same airport and direction with a later poll
    time landed earlier. The earliest landing among later polls is taken per polling day
    (a running minimum within the day) and, for the days after, from one summary row per
    day, so the busiest airport is spread over its days instead of one window partition.
    """
    lane = ["home_iata", "direction"]
    polls = time_buckets(read_table(spark, data_dir, "polls"), lane, per_bucket)
    key = -F.unix_micros("polled_at")
    later_same_day = Window.partitionBy(*lane, "day").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    per_day = polls.groupBy(*lane, "day").agg(F.min("landed_at").alias("day_min"))
    later_days = Window.partitionBy(*lane).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = per_day.select(*lane, "day", F.min("day_min").over(later_days).alias("_after_days"))
    lateness = F.unix_seconds("landed_at") - F.unix_seconds("polled_at")
    out = polls.select(
        "poll_id", *lane, "day", "polled_at", "landed_at",
        lateness.alias("lateness_s"),
        F.min("landed_at").over(later_same_day).alias("_later_today"),
    ).where(F.col("lateness_s") > late_after_minutes * 60)
    out = out.join(after, [*lane, "day"], "left")
    earliest_later = F.least("_later_today", "_after_days")
    return out.select(
        "poll_id", *lane, "polled_at", "landed_at", "lateness_s",
        F.coalesce(earliest_later < F.col("landed_at"), F.lit(False)).alias("overtaken"),
    )


def _with_previous(times: DataFrame, lane: list[str], order: list[str]) -> DataFrame:
    """Add ``prev``: the previous poll time in the lane, across bucket boundaries.

    ``times`` carries the time bucket ``day`` (see ``time_buckets``). Within a bucket a lag
    window finds it; the first poll of a bucket takes the last poll time of the lane's
    previous bucket, found over one summary row per bucket.
    """
    w_day = Window.partitionBy(*lane, "day").orderBy(*order)
    within = times.withColumn("_prev_today", F.lag("polled_at").over(w_day))
    days = times.groupBy(*lane, "day").agg(F.max("polled_at").alias("_last"))
    w_days = Window.partitionBy(*lane).orderBy("day")
    before = days.select(*lane, "day", F.lag("_last").over(w_days).alias("_prev_day_last"))
    joined = within.join(before, [*lane, "day"], "left")
    return joined.withColumn("prev", F.coalesce("_prev_today", "_prev_day_last")).drop("_prev_today", "_prev_day_last")


def poll_gaps(spark: SparkSession, data_dir: str, hours: int = 3, per_bucket: int = POLLS_PER_BUCKET) -> DataFrame:
    """Stretches where an airport and direction went unpolled for more than ``hours``."""
    lane = ["home_iata", "direction"]
    polls = valid_polls(read_table(spark, data_dir, "polls")).select(*lane, "polled_at").distinct()
    with_prev = _with_previous(time_buckets(polls, lane, per_bucket), lane, ["polled_at"])
    gap_s = F.unix_seconds("polled_at") - F.unix_seconds("prev")
    return with_prev.where(gap_s > hours * 3600).select(
        *lane, F.col("prev").alias("gap_start"), F.col("polled_at").alias("gap_end"),
        F.floor(gap_s / 60).cast("bigint").alias("gap_min"),
    )


def poll_sessions(
    spark: SparkSession, data_dir: str, quiet_hours: int = 2, per_bucket: int = POLLS_PER_BUCKET
) -> DataFrame:
    """Each airport's polls grouped into sessions separated by more than ``quiet_hours``.

    A poll starts a session when the previous poll of the airport is missing or more than
    ``quiet_hours`` earlier. Session numbers are running counts of starts: within a day by a
    window per time bucket, plus the starts of all earlier buckets from one row per bucket.
    """
    lane = ["home_iata"]
    polls = valid_polls(read_table(spark, data_dir, "polls")).select("poll_id", *lane, "direction", "polled_at")
    with_prev = _with_previous(time_buckets(polls, lane, per_bucket), lane, ["polled_at", "poll_id"])
    gap_s = F.unix_seconds("polled_at") - F.unix_seconds("prev")
    starts = with_prev.withColumn("_new", F.coalesce((gap_s > quiet_hours * 3600).cast("int"), F.lit(1)))
    w_day = Window.partitionBy(*lane, "day").orderBy("polled_at", "poll_id").rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("_today", F.sum("_new").over(w_day))
    per_day = starts.groupBy(*lane, "day").agg(F.sum("_new").alias("_n"))
    w_days = Window.partitionBy(*lane).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*lane, "day", F.coalesce(F.sum("_n").over(w_days), F.lit(0)).alias("_before"))
    sessions = starts.join(offsets, [*lane, "day"]).withColumn("_session", F.col("_before") + F.col("_today"))
    return sessions.groupBy(*lane, "_session").agg(
        F.min("polled_at").alias("session_start"),
        F.max("polled_at").alias("session_end"),
        F.countDistinct("poll_id").alias("polls"),
        F.countDistinct("direction").cast("int").alias("directions"),
    ).drop("_session")


# ------------------------------------------------------------------ merged histories


def far_airport_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far airport codes stored under more than one name in the merged histories."""
    rows = compute_history(spark, data_dir, DEPARTURES).select(F.col("arr_iata").alias("far_iata"), "airport_name")
    rows = rows.unionByName(
        compute_history(spark, data_dir, ARRIVALS).select(F.col("dep_iata").alias("far_iata"), "airport_name")
    ).where(F.col("far_iata").isNotNull() & F.col("airport_name").isNotNull())
    per_name = rows.groupBy("far_iata", "airport_name").agg(F.count(F.lit(1)).alias("n"))
    g = per_name.groupBy("far_iata").agg(
        F.array_sort(F.collect_list("airport_name")).alias("names"), F.sum("n").alias("rows")
    )
    return g.where(F.size("names") >= 2)


def cancelled_with_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged history flights marked cancelled that still carry an actual home time."""
    def one(d: Direction) -> DataFrame:
        rows = compute_history(spark, data_dir, d)
        return rows.where((normalised_status() == "cancelled") & F.col(d.actual).isNotNull()).select(
            F.lit(d.name).alias("direction"),
            F.col(d.home).alias("home_iata"),
            F.col(d.far).alias("far_iata"),
            F.col(d.sched).alias("sched"),
            "airport_name", "airline_iata",
            F.col(d.actual).alias("actual"),
            "stamp",
        )

    return one(DEPARTURES).unionByName(one(ARRIVALS))


def retimed_flight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged departure rows that look superseded by a re-timed observation of the same flight.

    Within a group (home, far, airline, scheduled date) the newest other row with a
    different departure time is either the group's newest row or, for rows sharing the
    newest row's time, the newest row with any other time. Both come from window aggregates
    over the group, so no pairs of rows are ever formed.
    """
    rows = compute_history(spark, data_dir, DEPARTURES).select(
        "dep_iata", "arr_iata", "airline_iata", "dep_time", "airport_name", "stamp"
    )
    rows = rows.where(
        F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull()
        & F.col("airline_iata").isNotNull() & F.col("dep_time").isNotNull()
    ).withColumn("day", F.to_date("dep_time"))
    g = Window.partitionBy("dep_iata", "arr_iata", "airline_iata", "day")
    stamped = F.col("stamp").isNotNull()
    best = F.max_by(F.struct("dep_time", "stamp"), F.when(stamped, F.struct("stamp", "dep_time"))).over(g)
    rows = rows.withColumn("b1", best)
    other = stamped & (F.col("dep_time") != F.col("b1.dep_time"))
    second = F.max_by(F.struct("dep_time", "stamp"), F.when(other, F.struct("stamp", "dep_time"))).over(g)
    rows = rows.withColumn("b2", second)
    newer = F.when(F.col("dep_time") != F.col("b1.dep_time"), F.col("b1")).otherwise(F.col("b2"))
    rows = rows.withColumn("newer", newer)
    return rows.where(F.col("newer.stamp") > F.col("stamp")).select(
        "dep_iata", "arr_iata", "dep_time", "airport_name", "stamp",
        F.col("newer.dep_time").alias("newer_dep_time"), F.col("newer.stamp").alias("newer_stamp"),
    )


def _candidates(spark: SparkSession, data_dir: str, d: Direction) -> DataFrame:
    """Merge candidates of one direction: observed rows and typed legacy rows, with provenance."""
    new = observed_rows(
        due_flight_rows(
            direction_listings(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "polls"), d),
            read_table(spark, data_dir, "airports"),
            read_table(spark, data_dir, "airlines"),
            d,
            WITH_CARRIER_RULES,
        )
    ).drop("imputed", "home_iata")
    old = legacy_rows(spark, data_dir, d)
    cols = [*d.history_names, "origin", "poll_id", "file_name", "src_pos", "hist_pos"]
    return new.select(*cols).unionByName(old.select(*cols))


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each history merge did: keys inserted, replaced and kept, per direction."""
    def one(d: Direction) -> DataFrame:
        per_key = _candidates(spark, data_dir, d).groupBy(*d.merge_key).agg(
            F.count(F.when(F.col("origin") == 1, 1)).alias("n_new"),
            F.count(F.when(F.col("origin") == 0, 1)).alias("n_hist"),
            F.max_by("origin", winner_order()).alias("winner"),
        )
        return per_key.agg(
            F.sum("n_new").alias("new_rows"),
            F.sum("n_hist").alias("history_rows"),
            F.count(F.when(F.col("n_hist") == 0, 1)).alias("inserted"),
            F.count(F.when((F.col("n_hist") > 0) & (F.col("n_new") > 0) & (F.col("winner") == 1), 1)).alias("replaced"),
            F.count(F.when(F.col("winner") == 0, 1)).alias("kept"),
        ).select(
            F.lit(d.name).alias("direction"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_rows", "history_rows", "inserted", "replaced", "kept")],
        ).withColumn("output_rows", F.col("inserted") + F.col("replaced") + F.col("kept"))

    return one(DEPARTURES).unionByName(one(ARRIVALS))


def actuals_lost_in_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose known actual departure time is erased by a newer observation without one."""
    d = DEPARTURES
    per_key = _candidates(spark, data_dir, d).groupBy(*d.merge_key).agg(
        F.max_by(F.struct("dep_actual", "stamp"), winner_order()).alias("w"),
        F.max_by("dep_actual", F.when(F.col("dep_actual").isNotNull(), winner_order())).alias("lost_actual"),
    )
    return per_key.where(F.col("w.dep_actual").isNull() & F.col("lost_actual").isNotNull()).select(
        *d.merge_key, F.col("w.stamp").alias("winner_stamp"), "lost_actual"
    )

