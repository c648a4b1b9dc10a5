"""Exact duplicates by sorting contents.

Texts are equal when they agree after white space is deleted. Sampled splitters deal the
normalised texts into ranges; within a range an external sort puts equal texts next to each
other, and each is compared in full with its neighbour. Splitters are a text's first characters, a
hash and a salt: they stay small however long the texts are, and copies of one text, however many,
are spread over several ranges. Each range leaves one row for a run of equal texts, so a second sort
without salts can put these next to each other and compare them in the same way. The digest of a text
only names its class: it decides nothing about equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightfold.llm.text import read_documents

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def _preference(length: Column, doc_id: Column) -> Column:
    """The smallest such value is the row that stays: longest text, then smallest id, null last."""
    return F.struct((-length).alias("length"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def duplicate_classes(docs: DataFrame, salts: int = 64) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the class of equal texts it belongs to.

    Returns doc_id, keep_id (the row that stays: most code points in the original text, then
    smallest doc_id), group_size, kept and text_sha256 (of the normalised text). Null texts count
    as empty; empty texts are equal. Of rows that repeat a doc_id with one text, each counts in
    group_size and each is marked kept if that id stays. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
        F.length(text).alias("length"),
    )
    dealt = ["lead", "hash", "salt"]
    ranged = rows.select(
        "*", F.substring("content", 1, 32).alias("lead"), F.xxhash64("content").alias("hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    ).repartitionByRange(*dealt)
    runs = ranged.sortWithinPartitions(*dealt, "content").groupBy(*dealt, "content").agg(
        F.min(_preference(F.col("length"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("size")
    )
    whole = ["lead", "hash"]
    sorted_runs = runs.repartitionByRange(*whole).sortWithinPartitions(*whole, "content")
    classes = (
        sorted_runs.groupBy(*whole, "content")
        .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        .where("size > 1")
        .select(F.sha2("content", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"), F.lit(True).alias("shared"))
    )
    keep = F.when(F.col("shared"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", F.sha2("content", 256).alias("text_sha256"))
        .join(classes, "text_sha256", "left")
        .select(
            "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
        )
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return duplicate_classes(read_documents(spark, data_dir))
