"""Decoding landed JSON replies into listing rows.

A landed file is one reply of the schedule feed, ``{"response": [ {listing}, ... ]}``, stored
under ``direction=<d>/home_iata=<code>/<epoch seconds>.json``. Bodies are parsed with a fixed
schema by ``from_json`` (JVM side, no Python per row). Every listing field is read as text,
so an unexpected value type never turns a whole file into a parse failure; counts are cast
afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flightfold import schemas
from flightfold.functions.times import parse_count

CORRUPT = "_corrupt_record"
REPLY_SCHEMA = T.StructType([
    T.StructField("response", T.ArrayType(T.StructType([
        T.StructField(f, T.StringType(), True)
        for f in (*schemas.LISTING_TEXT_FIELDS, *schemas.LISTING_INT_FIELDS)
    ])), True),
    T.StructField(CORRUPT, T.StringType(), True),
])
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
FILE_NAME_PATTERN = r"direction=([^/]+)/home_iata=([^/]+)/([0-9]+)\.json$"


def reply_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The ``.json`` replies under ``folder`` as landed files, read whole, as a batch or as a stream.

    ``file_name`` is the path from its ``direction=`` folder on; a file lands when it is last changed.
    """
    reader = (spark.readStream if stream else spark.read).format("text")
    files = reader.option("wholetext", True).option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").load(folder)
    # Paths are URL-encoded, but for their plus signs.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(path, r"direction=[^/]+/home_iata=[^/]+/[0-9]+\.json$", 0)
    return files.select(
        F.xxhash64(name).alias("file_id"), name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body"),
    )


def _reject_reason(reply: Column, body: Column) -> Column:
    """Null for an accepted body, else 'invalid_json' or 'no_response'.

    A body must be one JSON document: as the only element of an array it makes one of length 1,
    while text after the document, or a document cut short, makes none.
    """
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    accepted = reply[CORRUPT].isNull() & reply["response"].isNotNull()
    return (
        F.when(~single, F.lit("invalid_json"))
        .when(~accepted, F.lit("no_response"))
        .otherwise(F.lit(None).cast("string"))
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Parse each landed file once; replace ``body`` by ``reply`` (the parsed body) and ``reason``.

    The parsed body passes through a generator, because filters and columns that follow would
    otherwise be merged with the parser and each parse the text again.
    """
    others = [c for c in files.columns if c != "body"]
    parsed = F.struct("body", F.from_json("body", REPLY_SCHEMA, _OPTIONS).alias("reply"))
    judged = files.select(*others, F.explode(F.array(parsed)).alias("_p"))
    reason = _reject_reason(F.col("_p.reply"), F.col("_p.body"))
    return judged.select(*others, F.col("_p.reply").alias("reply"), reason.alias("reason"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Landed files that cannot be decoded or carry no response array, with the reason."""
    return classify_files(files).where(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "landed_at", "reason"
    )


def first_landings(files: DataFrame) -> DataFrame:
    """One row per file_name: its earliest landing (ties by smaller file_id).

    The choice is made on names, times and ids alone. Only names that landed more than once are
    then joined to the files, so bodies stay where they are while those few names can be broadcast.
    """
    first = F.min_by("file_id", F.struct("landed_at", "file_id"))
    repeated = files.groupBy("file_name").agg(first.alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return files.join(repeated, "file_name", "left").where("_first is null or file_id = _first").select(*files.columns)


def poll_of_file(file_name: Column) -> dict[str, Column]:
    """Direction, home airport and poll time encoded in a landed file's name."""
    return {
        "direction": F.regexp_extract(file_name, FILE_NAME_PATTERN, 1),
        "home_iata": F.regexp_extract(file_name, FILE_NAME_PATTERN, 2),
        "polled_at": F.timestamp_seconds(F.regexp_extract(file_name, FILE_NAME_PATTERN, 3).cast("bigint")),
    }


def accepted_replies(files: DataFrame) -> DataFrame:
    """Accepted files, each file_name once, with poll identity and the parsed listings."""
    return accepted(classify_files(first_landings(files)))


def accepted(judged: DataFrame) -> DataFrame:
    """Of classified files, those without a reason to reject them.

    Columns: file_name, home_iata, direction, polled_at, landed_at, file_id, response.
    """
    ok = judged.where(F.col("reason").isNull())
    ident = poll_of_file(F.col("file_name"))
    return ok.select(
        "file_name",
        ident["home_iata"].alias("home_iata"),
        ident["direction"].alias("direction"),
        ident["polled_at"].alias("polled_at"),
        "landed_at",
        "file_id",
        F.col("reply.response").alias("response"),
    )


def reply_listings(replies: DataFrame) -> DataFrame:
    """One row per element of each accepted reply, ``src_pos`` its 0-based array position."""
    exploded = replies.select(
        "file_name", "home_iata", "direction", "polled_at",
        F.posexplode("response").alias("src_pos", "l"),
    )
    return exploded.select(
        "file_name", "home_iata", "direction", "polled_at",
        F.col("src_pos").cast("int").alias("src_pos"),
        *[F.col(f"l.{f}").alias(f) for f in schemas.LISTING_TEXT_FIELDS],
        *[parse_count(F.col(f"l.{f}")).alias(f) for f in schemas.LISTING_INT_FIELDS],
    )


INGEST_COLUMNS = (
    "file_name", "home_iata", "direction", "polled_at", "src_pos",
    "airline_iata", "flight_iata", "flight_number", "cs_airline_iata", "cs_flight_number",
    "dep_iata", "dep_terminal", "dep_time", "dep_time_utc", "dep_estimated", "dep_actual",
    "arr_iata", "arr_terminal", "arr_time", "arr_time_utc", "arr_estimated", "arr_actual",
    "status", "delayed", "duration",
)


def decode_landed_files(files: DataFrame) -> DataFrame:
    """Listing rows of every accepted landed file, with a fixed schema."""
    return reply_listings(accepted_replies(files)).select(*INGEST_COLUMNS)
