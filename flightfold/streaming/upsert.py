"""Structured Streaming jobs over landed reply files.

``stream_history_upsert`` folds landed replies into a stored history, one micro-batch at a
time. Ranking windows do not run on a streaming DataFrame, so the merge runs inside
``foreachBatch`` on each batch as a plain DataFrame: decode the batch's files, build their
due flight rows, merge them with the newest stored version and publish a new version.

Because the merge order is total and the observation stamp is the poll time (see
``operators.merge``), the final history does not depend on landing order, replays, late
files or how files are split into batches: it equals the batch merge over the same files.
The stream's checkpoint records which files were processed, so a restarted job resumes
without merging a file twice; a batch that is retried after its version was published is
recognised by its tag and skipped.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from flightfold import schemas
from flightfold.plans.files import file_history_rows, upsert_by_sched_date
from flightfold.plans.histories import merge_into_history
from flightfold.schemas import Direction, Profile, WITH_CARRIER_RULES
from flightfold.sources import landed
from flightfold.sources.parts import PartStore
from flightfold.sources.store import VersionedStore
from flightfold.sources.tables import stream_files

log = logging.getLogger(__name__)


def landed_file_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed reply files as a stream of (file_id, file_name, landed_at, body) rows.

    ``folder`` holds Parquet files of landed replies; ``pattern`` selects them by name, or names a table.
    """
    reader = spark.readStream.schema(schemas.LANDED_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(reader, folder, pattern)


def stream_history_upsert(
    spark: SparkSession,
    files: DataFrame,
    d: Direction,
    airports: DataFrame,
    airlines: DataFrame,
    store_root: str,
    checkpoint: str,
    initial_history: DataFrame | None = None,
    profile: Profile = WITH_CARRIER_RULES,
    trigger: dict | None = None,
    layout: str = "versions",
) -> StreamingQuery:
    """Start folding a stream of landed files of direction ``d`` into the store at ``store_root``.

    ``initial_history`` (with provenance) is the history before the first file; it is used
    only while the store is empty. Rejected files are appended to ``<store_root>/_quarantine``
    and change nothing else. ``trigger`` defaults to processing what is available, then stop.

    ``layout="versions"`` publishes a complete new version per micro-batch. For a history too
    large to rewrite per batch, ``layout="by_date"`` keeps it in a :class:`PartStore`, where a batch
    rewrites only the dates it touches.
    """
    if layout not in ("versions", "by_date"):
        raise ValueError(f"unknown history layout {layout!r}")
    # Batch numbers count within one stream, so its checkpoint folder tells its batches from others'.
    stream = f"{d.name}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"
    quarantine = f"{store_root.rstrip('/')}/_quarantine/stream={stream}"

    def quarantine_rejects(batch: DataFrame, batch_id: int) -> None:
        # Overwritten, not appended, so a retried batch lists its rejects once.
        landed.rejected_files(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}"
        )

    def fold_by_date(batch: DataFrame, batch_id: int) -> None:
        store = PartStore(spark, store_root)
        tag = f"{stream}-batch-{batch_id}"
        if store.versions.has_tag(tag):
            log.info("%s: batch %d already published, skipped", d.name, batch_id)
            return
        quarantine_rejects(batch, batch_id)
        new = file_history_rows(landed.decode_landed_files(batch), airports, airlines, d, profile)
        initial = None if initial_history is None else {d.name: initial_history}
        version = upsert_by_sched_date(store, {d.name: new}, profile, initial, tag)
        log.info("%s: batch %d published version %d", d.name, batch_id, version)

    def fold(batch: DataFrame, batch_id: int) -> None:
        store = VersionedStore(spark, store_root)
        tag = f"{stream}-batch-{batch_id}"
        if store.has_tag(tag):
            log.info("%s: batch %d already published, skipped", d.name, batch_id)
            return
        batch = batch.persist()
        try:
            quarantine_rejects(batch, batch_id)
            listings = landed.decode_landed_files(batch)
            new = file_history_rows(listings, airports, airlines, d, profile)
            base = store.read(d.name)
            if base is None:
                base = initial_history if initial_history is not None else new.limit(0)
            merged = merge_into_history(new, base, d, profile)
            version, counts = store.publish({d.name: merged}, tag=tag)
            log.info("%s: batch %d published version %d with %d rows", d.name, batch_id, version, counts[d.name])
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(fold if layout == "versions" else fold_by_date)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(f"{d.name}_history_upsert").start()
