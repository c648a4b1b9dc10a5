"""CSV readers for the airport and airline lookups and for exported histories.

Files have a header. Values are kept byte for byte: no trimming, and a quoted ``NA`` stays text (it
is a real country code), while an empty field is null. Writers differ in what a quoted empty field
means: null too, unless ``quoted_empty`` says that it is empty text. The row position in a lookup
file becomes ``dim_pos``, which decides which row a repeated code uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.operators.ordering import with_file_position
from flightfold.schemas import Direction
from flightfold.sources.tables import file_place, type_history

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


_EMPTY = "\ue000empty"  # a private character stands for quoted empty fields while reading


def _read_text_csv(spark: SparkSession, path: str, quoted_empty: bool = False) -> DataFrame:
    # No schema inference: every column is text, bound by header name afterwards.
    reader = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false")
    if not quoted_empty:
        return reader.csv(path)
    raw = reader.option("emptyValue", _EMPTY).csv(path)
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def read_history_csv(spark: SparkSession, path: str, d: Direction) -> DataFrame:
    """An exported history, typed, with each row's place in its file for tie-breaking (``hist_pos``).

    ``path`` is a CSV file or a folder of them, taken in path order. Names may hold line breaks, so
    each file is read by one task: export a large history as many files.
    """
    text = _read_text_csv(spark, path)
    place = file_place(text)
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return type_history(text.withColumn("hist_pos", F.shiftleft(place, 40) + row), d)


def read_airports_csv(spark: SparkSession, path: str, quoted_empty: bool = False) -> DataFrame:
    """Airport lookup from one CSV file: dim_pos, iata_code, name, country_code."""
    raw = _read_text_csv(spark, path, quoted_empty)
    positioned = with_file_position(raw, "dim_pos")
    return positioned.select(
        "dim_pos",
        F.col("iata_code").cast("string"),
        F.col("name").cast("string"),
        F.col("country_code").cast("string"),
    )


def read_airlines_csv(spark: SparkSession, path: str, quoted_empty: bool = False) -> DataFrame:
    """Airline lookup from one CSV file whose first column is a row index.

    The index column is dropped whatever its header (``X``, or empty, which Spark names
    ``_c0``); ``dim_pos`` is the 0-based data line instead.
    """
    raw = _read_text_csv(spark, path, quoted_empty)
    raw = raw.drop(raw.columns[0])
    positioned = with_file_position(raw, "dim_pos")
    return positioned.select("dim_pos", "iata_code", "name", "icao_code")
