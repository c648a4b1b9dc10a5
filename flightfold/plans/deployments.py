"""Whole runs as they are deployed: on a folder of files, and for airports with rules of their own."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flightfold.functions.carriers import normalised_airline_name
from flightfold.operators.merge import with_provenance
from flightfold.plans.files import file_history_rows, set_aside_rejects, stored_schema
from flightfold.plans.histories import legacy_rows, merge_into_history, poll_rows, publish_histories
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction, Profile, WITH_CARRIER_RULES, WITHOUT_CARRIER_RULES
from flightfold.sources import landed
from flightfold.sources.lookups import read_airlines_csv, read_airports_csv, read_history_csv
from flightfold.sources.parts import PartStore
from flightfold.sources.store import VersionedStore

log = logging.getLogger(__name__)


def both_directions(departures: DataFrame, arrivals: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Both histories in one layout: ``terminal``, ``actual`` and ``estimated`` are the home airport's.

    Columns named in ``carry`` come last.
    """

    def rows(history: DataFrame, d: Direction) -> DataFrame:
        side = d.home[:3]
        only_arrivals = ("dep_time_utc", "arr_time", "arr_time_utc")
        return history.select(
            F.lit(d.name).alias("direction"), "airline_name", "airport_name", "airline_iata", "dep_iata", "arr_iata",
            F.col(f"{side}_terminal").alias("terminal"), "dep_time",
            *[F.col(c) if d is ARRIVALS else F.lit(None).cast("timestamp_ntz").alias(c) for c in only_arrivals],
            F.col(d.actual).alias("actual"), F.col(d.estimated).alias("estimated"), "status", "delayed", "stamp", *carry,
        )

    return rows(departures, DEPARTURES).unionByName(rows(arrivals, ARRIVALS))


# ---------------------------------------------------------------- a folder of files


def merge_folder(
    spark: SparkSession, folder: str, store_root: str, profile: Profile = WITH_CARRIER_RULES, strict: bool = False
) -> dict[str, int]:
    """Merge all replies in ``folder`` into both histories and publish them together; return their sizes.

    The folder holds ``replies/direction=<d>/home_iata=<code>/<epoch seconds>.json``, ``airports.csv``,
    ``airlines.csv``, and ``departure_history.csv`` and ``arrival_history.csv`` (each a file or a
    folder of files), which are the histories while the store is empty. Replies that cannot be decoded
    are all listed under ``<store_root>/_quarantine`` and change nothing else; with ``strict``, any of
    them makes the run fail before publishing.

    Opening very many small files takes most of the time. They are therefore read once, into a table
    under ``<store_root>/_landed`` that goes when the run ends, and decoded once for both histories.
    """
    run = uuid.uuid4().hex[:12]
    work = f"{store_root}/_landed/{run}"
    try:
        landed.reply_files(spark, f"{folder}/replies").write.parquet(f"{work}/files")
        files = spark.read.parquet(f"{work}/files")
        set_aside_rejects(spark, files, f"{store_root}/_quarantine/{run}", strict)
        landed.decode_landed_files(files).write.parquet(f"{work}/listings")
        return _merge_listings(spark, spark.read.parquet(f"{work}/listings"), folder, store_root, profile)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _merge_listings(spark: SparkSession, listings: DataFrame, folder: str, store_root: str, profile: Profile) -> dict[str, int]:
    airports = read_airports_csv(spark, f"{folder}/airports.csv", quoted_empty=True)
    airlines = read_airlines_csv(spark, f"{folder}/airlines.csv", quoted_empty=True)
    store, merged = VersionedStore(spark, store_root), {}
    for d, name in ((DEPARTURES, "departure_history"), (ARRIVALS, "arrival_history")):
        history = store.read(d.name)
        if history is None:
            history = with_provenance(read_history_csv(spark, f"{folder}/{name}.csv", d), origin=F.lit(0))
        merged[d.name] = merge_into_history(file_history_rows(listings, airports, airlines, d, profile), history, d, profile)
    _, _, counts = publish_histories(spark, merged, store_root)
    return counts


def folder_histories(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Run :func:`merge_folder` and return both published histories."""
    merge_folder(spark, folder, store_root)
    store = VersionedStore(spark, store_root)
    return both_directions(store.read("departures"), store.read("arrivals"))


# ---------------------------------------------------------------- airports with their own rules


AIRPORT = "airport"


def airport_part(home: str | Column) -> Column:
    """The part an airport's history is stored in: its code, or a digest of text unfit for a folder name."""
    code = F.col(home) if isinstance(home, str) else home
    return F.when(code.rlike(r"^[A-Z0-9]{1,12}\z"), code).when(code.isNotNull(), F.concat(F.lit("-"), F.sha2(code, 256)))


def airport_store(spark: SparkSession, root: str) -> PartStore:
    return PartStore(spark, root, AIRPORT, T.StringType())


def merge_airports(
    spark: SparkSession, data_dir: str, rules: DataFrame, store_root: str, only: list[str] | None = None
) -> int:
    """Merge all polls into the histories, each home airport under its own carrier rules; publish.

    ``rules`` has one row per home airport: home_iata and carrier_rules (whether the default name and
    the aliases act on its rows). Airports without a row have none. With ``only``, just these airports
    are merged and stored, and the others stay as they are. Returns the new version.
    """
    store, merged = airport_store(spark, store_root), {}
    rules = rules.groupBy(F.col("home_iata").alias("_home")).agg(F.max("carrier_rules").alias("_rules"))
    for d in (DEPARTURES, ARRIVALS):
        chosen = F.lit(True) if only is None else F.col(d.home).isin(only)
        new = poll_rows(spark, data_dir, d, WITHOUT_CARRIER_RULES).where(chosen)
        history = merge_into_history(new, legacy_rows(spark, data_dir, d).where(chosen), d, WITHOUT_CARRIER_RULES)
        named = F.when(F.col("_rules"), normalised_airline_name("airline_name", WITH_CARRIER_RULES)).otherwise(F.col("airline_name"))
        ruled = history.join(rules, history[d.home].eqNullSafe(rules["_home"]), "left").withColumn("airline_name", named)
        merged[d.name] = ruled.drop("_home", "_rules").withColumn(AIRPORT, airport_part(d.home))
    return store.publish(merged)


def airport_histories(spark: SparkSession, store_root: str, only: list[str | None] | None = None) -> DataFrame:
    """Both stored histories of all airports, or of ``only`` some, whose files alone are then opened."""
    parts = None
    if only is not None:
        codes = spark.createDataFrame([(code,) for code in only], "code string")
        parts = [r.part for r in codes.select(airport_part("code").alias("part")).collect()]
    store = airport_store(spark, store_root)
    return both_directions(*(store.read(d.name, stored_schema(d), parts) for d in (DEPARTURES, ARRIVALS)))
