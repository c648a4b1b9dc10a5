"""Streaming monitors of the polling feed: file de-duplication, hourly volumes, late replies.

Each monitor is a stateful streaming aggregation in update mode. Every micro-batch writes
the rows it updated to ``<root>/updates/batch_id=<n>`` (overwritten if the batch is
retried, so a retry never double counts), and the current result is the newest update per
key. Writes stay proportional to what changed; nothing is rewritten whole per batch.
Aggregation state lives in the state store under the query's checkpoint, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightfold import schemas
from flightfold.sources import landed
from flightfold.sources.tables import stream_files

# RocksDB keeps large aggregation state off the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"


def _start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stateful query with about one state partition per core.

    Each partition of each stateful step is a database of its own, which its executor keeps open with
    its files and threads. As many of them as a shuffle has partitions can exceed the files a process
    may open. A query that resumes keeps the number it began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    shuffled = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(min(int(shuffled), max(16, spark.sparkContext.defaultParallelism))))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, shuffled)


def start_update_sink(
    spark: SparkSession, updates: DataFrame, root: str, checkpoint: str, name: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation, logging each batch's updated rows under ``root``."""
    target = f"{root.rstrip('/')}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .queryName(name)
    )
    return _start_with_state(spark, writer)


def current_result(spark: SparkSession, root: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest logged update per key (nulls equal)."""
    logged = spark.read.parquet(f"{root.rstrip('/')}/updates")
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return logged.groupBy(*key).agg(newest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in columns])


def polls_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    return stream_files(spark.readStream.schema(schemas.POLLS), folder, pattern)


# ------------------------------------------------------------------ the monitors


FILE_COLUMNS = ("file_name", "file_id", "landed_at", "landings")


def file_landings(files: DataFrame) -> DataFrame:
    """Per file name: its earliest landing (ties by smaller file_id) and its landing count."""
    first = F.min_by(F.struct("file_id", "landed_at"), F.struct("landed_at", "file_id"))
    return files.groupBy("file_name").agg(first.alias("f"), F.count(F.lit(1)).cast("int").alias("landings")).select(
        "file_name", "f.file_id", "f.landed_at", "landings"
    )


def new_file_names(files: DataFrame) -> DataFrame:
    """Each file name the first time the stream sees it (append mode, state keyed by name)."""
    return files.select("file_name", "file_id", "landed_at").dropDuplicates(["file_name"])


def start_append_sink(
    spark: SparkSession, rows: DataFrame, target: str, checkpoint: str, name: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream's new rows to Parquet files under ``target`` (exactly once, via the sink log)."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .queryName(name)
    )
    return _start_with_state(spark, writer)


HOURLY_COLUMNS = ("home_iata", "direction", "window_start", "listings", "files")


def hourly_listings(files: DataFrame) -> DataFrame:
    """Decoded listings and accepted files per home airport, direction and polling hour.

    Each file name counts once however often it lands; rejected files are skipped.
    """
    classified = landed.classify_files(files).where(F.col("reason").isNull())
    ident = landed.poll_of_file(F.col("file_name"))
    per_file = classified.select(
        "file_name",
        ident["home_iata"].alias("home_iata"),
        ident["direction"].alias("direction"),
        ident["polled_at"].alias("polled_at"),
        F.size("reply.response").cast("bigint").alias("n"),
    ).dropDuplicates(["file_name"])
    return (
        per_file.groupBy("home_iata", "direction", F.window("polled_at", "1 hour").alias("w"))
        .agg(F.sum("n").alias("listings"), F.count(F.lit(1)).alias("files"))
        .select("home_iata", "direction", F.col("w.start").alias("window_start"), "listings", "files")
    )


LATE_COLUMNS = ("home_iata", "direction", "window_start", "landings", "late", "max_lateness_s")


def late_landings(polls: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Landings per home airport, direction and polling hour: all, late ones, worst lateness."""
    lateness = F.unix_seconds("landed_at") - F.unix_seconds("polled_at")
    return (
        polls.withColumn("lateness_s", lateness)
        .groupBy("home_iata", "direction", F.window("polled_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.sum(F.when(F.col("lateness_s") > late_after_minutes * 60, 1).otherwise(0)).cast("bigint").alias("late"),
            F.max("lateness_s").cast("bigint").alias("max_lateness_s"),
        )
        .select("home_iata", "direction", F.col("w.start").alias("window_start"), "landings", "late", "max_lateness_s")
    )
