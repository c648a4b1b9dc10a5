"""Histories with a feed of changes: batches append what they change, and a fold merges it in later.

A batch of new rows reads the stored rows of the dates it touches and appends only the rows that beat
them, so its cost follows the batch. Readers merge the history with the changes not yet folded in.
The merge order is total, which makes every step safe to repeat: a row merged again changes nothing,
and a batch that is run again has no row left that beats the stored ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from flightfold.functions.carriers import normalise_carrier_names
from flightfold.operators.merge import PROVENANCE_NAMES, merge_latest, winner_order
from flightfold.plans.deployments import both_directions
from flightfold.plans.files import dated, stored_schema, upsert_by_sched_date
from flightfold.plans.histories import legacy_rows, merge_into_history, poll_rows
from flightfold.schemas import ARRIVALS, DEPARTURES, Direction, Profile, WITH_CARRIER_RULES, direction
from flightfold.session import new_work_dir
from flightfold.sources.parts import SCHED_DATE, PartStore
from flightfold.sources.store import VersionedStore

log = logging.getLogger(__name__)

_FOLDED = "folded-"


def changes_by_day(new_rows: DataFrame, stored: DataFrame, d: Direction) -> DataFrame:
    """What ``new_rows`` change in ``stored``, as if merged one calendar date of stamp after the other.

    Each key's best row of a day is a change if it beats the stored row and every earlier day's best.
    All days are handled in one pass: the best rows are found before the shuffle, so a key's window
    holds one row per day besides the stored ones. Adds ``batch_date`` and ``change``.
    """
    columns = list(dict.fromkeys([*d.history_names, *PROVENANCE_NAMES]))
    days = new_rows.withColumn("batch_date", F.to_date("stamp"))
    best = merge_latest(days, [*d.merge_key, "batch_date"], [*columns, "batch_date"])
    rows = best.unionByName(stored.select(*columns, F.lit(None).cast("date").alias("batch_date")))
    earlier = Window.partitionBy(*d.merge_key).orderBy(F.col("batch_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    order = winner_order()
    judged = rows.withColumn("_order", order).withColumn("_held", F.max("_order").over(earlier))
    won = judged.where("batch_date is not null and (_held is null or _order > _held)")
    return won.select(*columns, "batch_date", F.when(F.col("_held").isNull(), "insert").otherwise("update").alias("change"))


class ChangeFeed:
    """Both histories by scheduled date under ``<root>/history``, and their changes under ``<root>/feed``."""

    def __init__(self, spark: SparkSession, root: str, profile: Profile = WITH_CARRIER_RULES):
        self.spark, self.profile = spark, profile
        self.stored = PartStore(spark, f"{root}/history")
        self.feed = VersionedStore(spark, f"{root}/feed")

    def start(self, histories: dict[str, DataFrame]) -> None:
        """Publish the histories (with provenance) that the first batch meets, each merged alone."""
        merged = {name: merge_into_history(rows.limit(0), rows, direction(name), self.profile) for name, rows in histories.items()}
        self.stored.publish({name: dated(rows, direction(name)) for name, rows in merged.items()}, tag=f"{_FOLDED}0")

    def _folded(self) -> int:
        """The last append that the stored history holds."""
        tag = self.stored.versions.tag() or ""
        return int(tag.removeprefix(_FOLDED)) if tag.startswith(_FOLDED) else 0

    def changes(self, d: Direction, after: int = 0) -> DataFrame:
        """The feed of ``d``, oldest appends included, or only what was appended after append ``after``."""
        more = [T.StructField("batch_date", T.DateType()), T.StructField("change", T.StringType()), T.StructField(SCHED_DATE, T.DateType())]
        schema = T.StructType([*stored_schema(d).fields, *more])
        out = self.spark.createDataFrame([], schema)
        # One scan per append: partition folders of several appends have no common base folder.
        for version in self.feed.complete_versions():
            if version > after:
                out = out.unionByName(self.spark.read.schema(schema).parquet(self.feed.table_path(version, d.name)))
        return out

    def _rows(self, d: Direction, dates: set | None = None) -> DataFrame:
        columns = [*stored_schema(d).names, SCHED_DATE]
        recent = self.changes(d, self._folded())
        if dates is not None:
            known = F.col(SCHED_DATE).isin([day for day in dates if day is not None])
            recent = recent.where(known | F.col(SCHED_DATE).isNull() if None in dates else known)
        return self.stored.read(d.name, stored_schema(d), dates).select(*columns).unionByName(recent.select(*columns))

    def history(self, d: Direction) -> DataFrame:
        """The history as of the last append: the stored rows and later changes merged."""
        return merge_latest(self._rows(d), d.merge_key, d.history_names)

    def append(self, new_rows: dict[str, DataFrame]) -> int:
        """Append what observed rows change in either history; return the number of this append."""
        held, frames = [], {}
        try:
            for name, rows in new_rows.items():
                d = direction(name)
                # The new rows feed both the choice of dates and the comparison.
                new = dated(normalise_carrier_names(rows, self.profile), d).persist()
                held.append(new)
                dates = {r[SCHED_DATE] for r in new.select(SCHED_DATE).distinct().collect()}
                frames[name] = dated(changes_by_day(new, self._rows(d, dates), d), d)
            version, counts = self.feed.publish(frames, partition_by={name: [SCHED_DATE] for name in frames})
        finally:
            for new in held:
                new.unpersist()
        log.info("append %d changes %s", version, counts)
        return version

    def fold(self) -> None:
        """Merge all changes into the stored histories, date by date; the feed itself stays."""
        last, folded = self.feed.latest() or 0, self._folded()
        if last > folded:
            recent = {d.name: self.changes(d, folded).drop(SCHED_DATE) for d in (DEPARTURES, ARRIVALS)}
            upsert_by_sched_date(self.stored, recent, self.profile, tag=f"{_FOLDED}{last}")


def history_change_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What each day's polls changed in both histories, starting from the legacy exports."""
    feed = ChangeFeed(spark, root or new_work_dir(spark, "change-feed"))
    directions = (DEPARTURES, ARRIVALS)
    feed.start({d.name: legacy_rows(spark, data_dir, d) for d in directions})
    feed.append({d.name: poll_rows(spark, data_dir, d, feed.profile) for d in directions})
    feed.fold()
    rows = both_directions(*(feed.changes(d) for d in directions), carry=("batch_date", "change"))
    first = ["direction", "batch_date", "change"]
    return rows.select(*first, *[c for c in rows.columns if c not in first])
