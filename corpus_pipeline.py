"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept and writes what it keeps:

1. ``toxicity`` drops documents that the grammar's score calls toxic;
2. ``exact_duplicates`` keeps one document of those with equal text;
3. ``near_duplicates`` keeps the smallest doc_id of each near-duplicate component;
4. ``decontamination`` drops documents that repeat a benchmark passage;
5. ``packing`` turns the rest into pieces of fixed-length token sequences.

Stages decide by doc_id, so rows that share one but differ in text stay or go together. A null id
is handled as one more id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.decontaminate import find_passages
from flightfold.llm.encoding import tokenizer_path
from flightfold.llm.exact_dedup import WHITE_SPACE, duplicate_classes
from flightfold.llm.ngram_join import near_duplicate_components
from flightfold.llm.packing import pack_documents
from flightfold.llm.text import read_documents
from flightfold.llm.toxicity import fit_on_labels, score_toxicity
from flightfold.session import new_work_dir
from flightfold.sources.tables import table_path


def _of(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """The documents whose ids are ("left_semi") or aren't ("left_anti") in ``decided``."""
    keys = decided.select(F.col("doc_id").alias("_decided")).distinct()
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_decided"]), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(docs, model, "_score").where("_score < 0.5").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row stays of each class, also where rows of a class repeat the id that stays."""
    kept = _of(docs, duplicate_classes(docs).where("kept"), "left_semi")
    content = F.xxhash64(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, ""))
    return kept.withColumn("_content", content).dropDuplicates(["doc_id", "_content"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _of(docs, near_duplicate_components(docs).where("doc_id <=> component_id"), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _of(docs, found.where("n_hit > 0"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
