"""Queries over stored and exported histories and over landed reply files."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from flightfold.functions.times import null_tokens, observation_stamp
from flightfold.observe import observed_counts
from flightfold.operators.merge import merge_latest
from flightfold.operators.ordering import with_file_position, with_sorted_position
from flightfold.plans.histories import (
    compute_history,
    due_flight_rows,
    legacy_rows,
    merge_into_history,
    observed_rows,
    poll_rows,
    publish_histories,
)
from flightfold.schemas import ARRIVALS, DEPARTURES, PROVENANCE, Direction, Profile, WITH_CARRIER_RULES, direction
from flightfold.session import new_work_dir
from flightfold.sources import landed
from flightfold.sources.parts import SCHED_DATE, PartStore
from flightfold.sources.store import VersionedStore
from flightfold.sources.tables import read_legacy_history, read_table, type_history

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- legacy history scans


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy departure history with its types restored value by value."""
    return _scan_typed(spark, data_dir, DEPARTURES, "scan_history")


def scan_arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy arrival history with its types restored value by value."""
    return _scan_typed(spark, data_dir, ARRIVALS, "scan_arrival_history")


def _scan_typed(spark: SparkSession, data_dir: str, d: Direction, name: str) -> DataFrame:
    raw_name = "departure_history" if d is DEPARTURES else "arrival_history"
    text = read_table(spark, data_dir, raw_name)
    parsed_cols = [n for n, t in d.history_columns if n not in text.columns or t.simpleString() != "string"]
    keep_raw = text.select("*", *[F.col(c).alias(f"_raw_{c}") for c in parsed_cols if c in text.columns])
    typed = type_history(keep_raw, d)
    checks = {
        f"rejected_{c}": F.sum(
            F.when(null_tokens(F.col(f"_raw_{c}")).isNotNull() & F.col(c).isNull(), 1).otherwise(0)
        )
        for c in parsed_cols if c in text.columns
    }
    return observed_counts(typed, name, checks).select(*d.history_names)


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy departure history compacted to its newest observation per flight key."""
    rows = legacy_rows(spark, data_dir, DEPARTURES)
    return merge_latest(rows, DEPARTURES.merge_key, DEPARTURES.history_names).select(*DEPARTURES.history_names)


def _stored_order(d: Direction):
    return [
        F.col("dep_time").asc_nulls_last(),
        F.col("airport_name").asc_nulls_last(),
        F.col("stamp").desc_nulls_last(),
        F.col("hist_pos").asc_nulls_last(),
    ]


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed legacy departure history numbered in stored-file order.

    Departure time, far airport name, newest stamp; ties keep file order. The sort is a
    distributed range sort; positions come from per-partition offsets.
    """
    typed = read_legacy_history(spark, data_dir, DEPARTURES)
    positioned = with_sorted_position(typed, _stored_order(DEPARTURES), "sort_pos")
    return positioned.select("sort_pos", *DEPARTURES.history_names)


# ---------------------------------------------------------------- publishing


# The published CSV layout: header, nulls as NA, text kept byte for byte (no trimming).
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv_frame(history: DataFrame, d: Direction) -> DataFrame:
    """A history in the published CSV layout: leading columns, text times, sorted.

    Rows are range-sorted in parallel and checkpointed; the one-file writer then only
    streams the sorted partitions in order.
    """
    width = min(d.export_width, len(d.history_columns))
    cols = d.history_columns[:width]
    formatted = []
    for name, dtype in cols:
        if dtype.simpleString() == "timestamp_ntz":
            fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS" if name == "stamp" else "yyyy-MM-dd HH:mm:ss"
            formatted.append(F.date_format(F.col(name), fmt).alias(name))
        else:
            formatted.append(F.col(name).cast("string").alias(name))
    if "hist_pos" not in history.columns:
        history = history.withColumn("hist_pos", F.lit(None).cast("bigint"))
    order = _stored_order(d)
    ranged = history.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select(*formatted).checkpoint(eager=True)


def export_history(spark: SparkSession, history: DataFrame, d: Direction, store_root: str) -> DataFrame:
    """Publish ``history`` as one ordered CSV file in a new store version; return it read back."""
    frame = export_csv_frame(history, d)
    store = VersionedStore(spark, store_root)
    version, _ = store.publish({"csv": frame.coalesce(1)}, fmt="csv", options=CSV_EXPORT_OPTIONS)
    back = store.read("csv", version, fmt="csv", options={**CSV_EXPORT_OPTIONS, "multiLine": "true", "inferSchema": "false"})
    typed = type_history(back, d)
    width = min(d.export_width, len(d.history_columns))
    return with_file_position(typed, "export_pos").select("export_pos", *[n for n, _ in d.history_columns[:width]])


def export_history_csv(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the typed legacy departure history as one ordered CSV file; read it back."""
    root = store_root or new_work_dir(spark, "departures-export")
    return export_history(spark, read_legacy_history(spark, data_dir, DEPARTURES), DEPARTURES, root)


def write_history_versions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the typed departure history as a new numbered version; read the newest complete one."""
    root = store_root or new_work_dir(spark, "departures-versions")
    typed = read_legacy_history(spark, data_dir, DEPARTURES).select(*DEPARTURES.history_names)
    store = VersionedStore(spark, root)
    store.publish({"departures": typed})
    return store.read("departures")


# ---------------------------------------------------------------- merged-history reports


def history_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each merged history per home airport."""
    dep = compute_history(spark, data_dir, DEPARTURES).groupBy(F.col("dep_iata").alias("home_iata")).count()
    arr = compute_history(spark, data_dir, ARRIVALS).groupBy(F.col("arr_iata").alias("home_iata")).count()
    return (
        dep.select(F.lit("departures").alias("direction"), "home_iata", F.col("count").alias("rows"))
        .unionByName(arr.select(F.lit("arrivals").alias("direction"), "home_iata", F.col("count").alias("rows")))
    )


def project_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged arrival history cut to its fourteen leading columns."""
    merged = compute_history(spark, data_dir, ARRIVALS)
    return merged.select(*ARRIVALS.history_names[: ARRIVALS.export_width])


AS_OF_MOMENT = "2026-04-15 00:00:00"


def history_as_of(spark: SparkSession, data_dir: str, moment: str = AS_OF_MOMENT) -> DataFrame:
    """The merged departure history as it stood at ``moment`` (London wall clock)."""
    t = F.lit(moment).cast("timestamp_ntz")
    merged = compute_history(
        spark, data_dir, DEPARTURES,
        polls_filter=observation_stamp("polled_at", WITH_CARRIER_RULES) <= t,
        history_filter=F.col("stamp").isNull() | (F.col("stamp") <= t),
    )
    return merged.select(*DEPARTURES.history_names)


# ---------------------------------------------------------------- landed files


def ingest_landed_files(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Decode landed replies into listing rows; rejected files go to quarantine.

    Accepted rows and the quarantine list are written as one new version of the listing
    store; the accepted rows are returned as read back from it.
    """
    root = store_root or new_work_dir(spark, "listing-store")
    files = read_table(spark, data_dir, "landed_files")
    store = VersionedStore(spark, root)
    version, counts = store.publish(
        {"listings": landed.decode_landed_files(files), "quarantine": landed.rejected_files(files)}
    )
    log.info("ingested %d listing rows, quarantined %d files", counts["listings"], counts["quarantine"])
    return store.read("listings", version)


def ensure_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated and actual time texts of every decoded listing, null where omitted."""
    rows = landed.decode_landed_files(read_table(spark, data_dir, "landed_files"))
    return rows.select("file_name", "src_pos", "dep_estimated", "dep_actual", "arr_estimated", "arr_actual")


def reject_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that cannot be decoded or carry no response array, with the reason."""
    return landed.rejected_files(read_table(spark, data_dir, "landed_files"))


class RejectedFilesError(RuntimeError):
    """Raised by a strict run before publishing when files cannot be decoded."""


def file_history_rows(
    listings: DataFrame, airports: DataFrame, airlines: DataFrame, d: Direction, profile: Profile
) -> DataFrame:
    """Observed merge candidates from decoded landed files of one direction."""
    own = listings.where(F.col("direction") == d.name)
    return observed_rows(due_flight_rows(own, airports, airlines, d, profile, poll="file_name"), poll="file_name")


def set_aside_rejects(spark: SparkSession, files: DataFrame, folder: str, strict: bool = False) -> int:
    """List every file that cannot be decoded in ``folder``; return their number. A strict run then fails."""
    landed.rejected_files(files).write.parquet(folder)
    count = spark.read.parquet(folder).count()
    log.info("%d landed files cannot be decoded; they are listed in %s", count, folder)
    if count and strict:
        raise RejectedFilesError(f"{count} landed files cannot be decoded; they are listed in {folder}")
    return count


def backfill_from_landed_files(
    spark: SparkSession, data_dir: str, store_root: str | None = None, profile: Profile = WITH_CARRIER_RULES,
    strict: bool = False,
) -> DataFrame:
    """Decode every accepted landed file and merge all of them into both histories in one run.

    Rejected files change nothing in the histories. All of them are first listed in
    ``<store_root>/_quarantine``; with ``strict``, any of them makes the run fail before publishing.
    """
    files = read_table(spark, data_dir, "landed_files")
    root = store_root or new_work_dir(spark, "histories-from-files")
    set_aside_rejects(spark, files, f"{root}/_quarantine/{uuid.uuid4().hex[:12]}", strict)
    listings = landed.decode_landed_files(files)
    airports = read_table(spark, data_dir, "airports")
    airlines = read_table(spark, data_dir, "airlines")
    frames = {}
    for d in (DEPARTURES, ARRIVALS):
        new = file_history_rows(listings, airports, airlines, d, profile)
        frames[d.name] = merge_into_history(new, legacy_rows(spark, data_dir, d), d, profile)
    _, _, counts = publish_histories(spark, frames, root)
    return spark.createDataFrame(
        [(n, counts[n]) for n in ("departures", "arrivals")], "direction string, history_rows bigint"
    )


# ---------------------------------------------------------------- histories by scheduled date


def stored_schema(d: Direction) -> T.StructType:
    """The columns of a stored history: the published ones and the merge's provenance."""
    return T.StructType([*d.history_schema.fields, *PROVENANCE.fields])


def dated(history: DataFrame, d: Direction) -> DataFrame:
    return history.withColumn(SCHED_DATE, F.to_date(d.sched))


def upsert_by_sched_date(
    store: PartStore, new_rows: dict[str, DataFrame], profile: Profile, initial: dict[str, DataFrame] | None = None,
    tag: str | None = None,
) -> int:
    """Merge observed rows of one or both directions into histories stored by scheduled date.

    The merge key holds the scheduled time, so each date is merged on its own: only the dates that
    new rows touch are read and written. While the store is empty, ``initial`` (with provenance) is
    compacted and published first. All directions become visible together, in the returned version.
    """
    records = [direction(name) for name in new_rows]
    if store.versions.latest() is None and initial:
        compacted = {d.name: merge_into_history(initial[d.name].limit(0), initial[d.name], d, profile) for d in records}
        store.publish({d.name: dated(compacted[d.name], d) for d in records})
    held, merged = [], {}
    try:
        for d in records:
            # The new rows feed both the choice of dates and the merge.
            new = dated(new_rows[d.name], d).persist()
            held.append(new)
            touched = {r.sched_date for r in new.select(SCHED_DATE).distinct().collect()}
            current = store.read(d.name, stored_schema(d), touched)
            merged[d.name] = dated(merge_into_history(new, current, d, profile), d)
        return store.publish(merged, tag)
    finally:
        for new in held:
            new.unpersist()


def history_upsert_by_sched_date(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Store the legacy departure history by scheduled date, then upsert all polls."""
    store = PartStore(spark, store_root or new_work_dir(spark, "departures-by-date"))
    d, profile = DEPARTURES, WITH_CARRIER_RULES
    new = poll_rows(spark, data_dir, d, profile)
    upsert_by_sched_date(store, {d.name: new}, profile, {d.name: legacy_rows(spark, data_dir, d)})
    return store.read(d.name, stored_schema(d)).select(*d.history_names)
