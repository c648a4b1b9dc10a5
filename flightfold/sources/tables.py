"""Readers for the landed tables, always with fixed schemas.

``data_dir`` is a folder holding one Parquet table per name (``<name>.parquet``). Readers
are lazy: filters and column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamReader

from flightfold import schemas
from flightfold.functions.times import null_tokens, parse_count, parse_wall_time
from flightfold.schemas import Direction


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_files(reader: DataStreamReader, folder: str, pattern: str) -> DataFrame:
    """The Parquet files in ``folder`` whose names match ``pattern``, as a stream.

    A pattern without wildcards names a table, which may be one file or a folder of files.
    """
    if re.search(r"[*?{\[]", pattern):
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A stream refuses the plain path of a single file, but takes a pattern that only this path matches.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]")


def first_landing(polls: DataFrame) -> DataFrame:
    """One row per poll_id: its first landing.

    A replayed reply lands again under the same poll_id; the first landing stands for the
    poll. Picking it with ``min_by`` is an aggregate, so it is combined map-side before the
    shuffle on poll_id.
    """
    first = F.min_by(
        F.struct("home_iata", "direction", "polled_at", "landed_at", "file_name", "http_status"),
        F.struct("landed_at", "file_name", "home_iata", "direction", "polled_at"),
    )
    return (
        polls.groupBy("poll_id")
        .agg(first.alias("p"))
        .select("poll_id", "p.home_iata", "p.direction", "p.polled_at", "p.landed_at", "p.file_name", "p.http_status")
    )


def valid_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id among successful replies (HTTP 200), from its first such landing."""
    return first_landing(polls.where(F.col("http_status") == 200))


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Each listing once: rows equal in (poll_id, src_pos) are copies of one listing.

    Listings are shuffled first. Otherwise each task would sort all it scans to look for copies, and
    a compressed file part of usual size takes more than ten times its size in memory.
    """
    return listings.repartition("poll_id").dropDuplicates(["poll_id", "src_pos"])


def file_place(df: DataFrame) -> Column:
    """The place of each row's file among the paths ``df`` reads, from 0.

    The reader already lists the files, so no row is read or shuffled for this.
    """
    # The listing writes file:///a where the rows' metadata says file:/a.
    paths = sorted(re.sub("^([^:/]+:)/+", r"\1/", path) for path in df.inputFiles())
    own = F.regexp_replace("_metadata.file_path", "^([^:/]+:)/+", "$1/")
    found = F.array_position(F.lit(paths), own)
    return F.when(found > 0, found - 1).otherwise(F.raise_error(F.concat(F.lit("not among the files read: "), own)).cast("bigint"))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``hist_pos``: the row's position in the export, files taken in path order.

    ``df`` must come straight from a file reader. The position is the file's place among the
    export's file paths in the high bits and the 0-based row within the file in the low 40 bits, so
    it orders rows as they appear in the export.
    """
    return df.withColumn("hist_pos", F.shiftleft(file_place(df), 40) + F.col("_metadata.row_index"))


def type_history(text: DataFrame, d: Direction) -> DataFrame:
    """Restore the types of a legacy text history, value by value.

    The exact tokens ``NA`` and the empty text are missing values. Times parse one value at
    a time, so a bad value nulls only itself; ``delayed`` becomes an int only when it is an
    optionally signed run of digits. Columns are bound by name; a column the export lacks
    is null. Provenance columns already on ``text`` are carried along.
    """
    present = set(text.columns)
    cols = []
    for name, dtype in d.history_columns:
        raw = null_tokens(name) if name in present else F.lit(None).cast("string")
        if isinstance(dtype, schemas.T.TimestampNTZType):
            cols.append(parse_wall_time(raw).alias(name))
        elif isinstance(dtype, schemas.T.IntegerType):
            cols.append(parse_count(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    extra = [c for c in text.columns if c not in {n for n, _ in d.history_columns}]
    return text.select(*cols, *extra)


def read_legacy_history(spark: SparkSession, data_dir: str, d: Direction) -> DataFrame:
    """Read a legacy history export, typed, with its file positions for tie-breaking."""
    name = "departure_history" if d.name == "departures" else "arrival_history"
    return type_history(with_file_position(read_table(spark, data_dir, name)), d)


def first_lookup_row(lookup: DataFrame, *value_columns: str) -> DataFrame:
    """Reduce a lookup to its first row (lowest dim_pos) per iata_code."""
    pick = F.min_by(F.struct(*value_columns), F.col("dim_pos"))
    return (
        lookup.groupBy("iata_code")
        .agg(pick.alias("v"), F.min("dim_pos").alias("dim_pos"))
        .select("iata_code", "dim_pos", *[F.col(f"v.{c}").alias(c) for c in value_columns])
    )
