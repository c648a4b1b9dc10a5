"""Near-duplicate documents: an exact Jaccard join on word n-grams, by vertical partitioning.

The global order of n-grams is cut into fragments. Each fragment sees its part of every document:

1. It tells which n-grams several different texts share. A document needs three quarters of its
   n-grams shared to have any partner, so the per-fragment counts, summed per document, leave only
   real candidates, with their shared n-grams from rare to frequent.
2. Partners must meet in the rarest n-grams of both (the prefix filter). For a candidate pair, each
   fragment counts the overlap of its own part, and the sum per pair decides exactly.

Copies of one set of n-grams are one node from the start. In a group of near copies each document is
first compared with one pivot. Later only pairs are compared that stay in different components, whose
distances to a common pivot allow a link (the Jaccard distance is a metric) and whose remaining
n-grams could still be enough, so a group costs about its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.packed import bucket_count, deal, packed_schema, per_bucket, repeated, spread
from flightfold.llm.text import WHITE_SPACE, SpanHash, lower_ascii, mix, read_documents, slices, utf8, windows, word_spans
from flightfold.operators.components import connected_components

WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))
SLICE = 1 << 20  # bytes of text held as n-grams at once


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text (sorted), their counts, and a fingerprint of each set."""
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets, WORD)
    grams, first = windows(SpanHash(data)(starts, ends), rows, width)
    text = np.searchsorted(rows, first, "right") - 1
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    size = np.bincount(text, minlength=len(column))
    total = np.r_[np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64)]
    ends = np.cumsum(size)
    return grams, size, mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row doc_id, n_shingles and node, a fingerprint that equal sets share (null if empty)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            _, size, node = _sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size.astype(np.int64)), pa.array(node, mask=size == 0)], ["doc_id", "n_shingles", "node"]
            )

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, node bigint")


def _shared_ngrams(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Nodes with enough shared n-grams to have a partner: node, n, grams (rarest first)."""
    buckets = bucket_count(docs.sparkSession)
    sent = {"low": "u4", "high": "u1", "node": "i8", "n": "u4"}  # 40 bits of an n-gram besides its bucket
    shared = {"gram": "u8", "node": "i8", "n": "u4", "df": "u4"}

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def entries():
            for batch in slices(batches, SLICE):
                grams, size, node = _sets(batch.column(1), width)
                new = np.zeros(len(size), bool)  # the first of equal sets speaks for all in this task
                for i in np.flatnonzero(size):
                    if node[i] not in seen:
                        seen.add(int(node[i]))
                        new[i] = True
                keep = np.repeat(new, size)
                grams, size, node = grams[keep], size[new], node[new]
                yield spread(grams, buckets), {
                    "low": grams.astype(np.uint32), "high": (grams >> np.uint64(32)).astype(np.uint8), "node": np.repeat(node, size), "n": np.repeat(size, size).astype(np.uint32)
                }

        yield from deal(entries())

    def find_shared(bucket: int, c: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        c["gram"] = np.uint64(bucket << 40) | (c["high"].astype(np.uint64) << np.uint64(32)) | c["low"]
        order = np.argsort(c["gram"], kind="stable")
        order = order[repeated(c["gram"][order])]
        order = order[np.lexsort((c["node"][order], c["gram"][order]))]
        gram, node = c["gram"][order], c["node"][order]
        new = np.ones(len(order), bool)  # several tasks may have sent one node
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        order = order[new]
        _, run, df = np.unique(c["gram"][order], return_inverse=True, return_counts=True)
        df = df[run]
        order, df = order[df > 1], df[df > 1]
        by_node = np.argsort(c["node"][order], kind="stable")  # packed arrays compress well in this order
        order, df = order[by_node], df[by_node]
        columns = {k: c[k][order] for k in ("gram", "node", "n")} | {"df": df.astype(np.uint32)}
        yield from deal([(spread(mix(columns["node"].view(np.uint64)), buckets), columns)])

    def gather(_: int, c: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((c["gram"], c["df"], c["node"]))
        node, first, count = np.unique(c["node"][order], return_index=True, return_counts=True)
        n = c["n"][order][first].astype(np.int64)
        grams = c["gram"][order].view(np.int64)
        keep = np.flatnonzero(100 * count >= percent * n)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(node[keep]), pa.array(n[keep]),
                pa.array([grams[first[i] : first[i] + count[i]] for i in keep], pa.list_(pa.int64())),
            ],
            ["node", "n", "grams"],
        )

    packed = docs.mapInArrow(fragments, packed_schema(sent))
    by_node = per_bucket(packed, sent, find_shared, packed_schema(shared))
    return per_bucket(by_node, shared, gather, "node bigint, n bigint, grams array<bigint>")


def overlaps(pairs: DataFrame, sets: DataFrame, fragments: int = 4) -> DataFrame:
    """``pairs`` (a, b) with the sizes of both sets and of their intersection.

    Each fragment of the n-gram order counts the part of the overlap that lies in it.
    """
    parts = sets.select("node", "n", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1))).alias("part"), "grams").withColumn(
        "grams", F.filter("grams", lambda g: F.pmod(g, F.lit(fragments)) == F.col("part"))
    )
    a = parts.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "part", F.col("grams").alias("grams_a"))
    b = parts.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "part", F.col("grams").alias("grams_b"))
    partial = pairs.join(a, "a").join(b, ["b", "part"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")
    )
    return partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))


def link_components(sets: DataFrame, percent: int) -> DataFrame:
    """Components of nodes whose sets have a Jaccard similarity of ``percent`` / 100 or more."""
    alone = F.col("n") - F.size("grams")  # n-grams that no other set has come first in the order
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    prefix = sets.where(length > 0).select(
        "node", "n", alone.alias("alone"), F.posexplode(F.slice("grams", F.lit(1), length.cast("int"))).alias("at", "gram")
    ).checkpoint()
    linked = 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))

    # The set with the fewest n-grams of its own is nearest to what a group's copies have in common.
    pivots = prefix.groupBy("gram").agg(F.min_by("node", F.struct("alone", "node")).alias("a"))
    pairs = prefix.join(pivots, "gram").where("a != node").select("a", F.col("node").alias("b")).distinct()
    compared = overlaps(pairs, sets).withColumn("linked", linked).withColumn(
        "distance", 1 - F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))
    ).checkpoint()
    links = compared.where("linked").select("a", "b")
    component = connected_components(links).checkpoint()

    # Pairs that share a rare n-gram but not a component yet, unless a common pivot excludes them.
    to_pivot = compared.select(F.col("a").alias("pivot"), F.col("b").alias("node"), "distance")
    rows = (
        prefix.join(pivots.withColumnRenamed("a", "pivot"), "gram").join(component, "node", "left")
        .join(to_pivot, ["pivot", "node"], "left")
        .select(
            "gram", "node", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left"),
            F.coalesce("component", "node").alias("component"), F.coalesce("distance", F.lit(0.0)).alias("distance"),
        )
    )
    mixed = rows.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rows = rows.join(mixed.select("gram"), "gram")
    a, b = (rows.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "gram")) for side in "ab")
    apart = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
    near = F.abs(F.col("distance_a") - F.col("distance_b")) <= 1 - percent / 100 + 1e-9
    # At the first n-gram two sets share, what is left of either bounds their overlap.
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    rest = a.join(b, "gram").where(apart & near & enough)
    rest = rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    more = overlaps(rest, sets).where(linked).select("a", "b")
    return connected_components(links.unionByName(more))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The component of near-duplicate rows each row of ``docs`` (doc_id, text) belongs to.

    A row's set holds its distinct runs of ``width`` words (A-Z as a-z, split at ASCII white space);
    fewer words are one run. Rows link when the sets' Jaccard similarity is ``percent`` / 100 or more.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach. Rows without
    words (null, empty or blank texts) link with nothing and keep their own id. A null doc_id is
    never smallest unless all of a component are null. Rows that repeat are returned each; other
    columns are ignored. Sets are told apart by 64-bit hashes of n-grams and of sets.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = ngram_sets(rows, width).checkpoint()
    sets = _shared_ngrams(rows, width, percent).checkpoint()
    components = link_components(sets, percent)
    classes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    placed = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = placed.join(least, "component").select("node", "component_id")
    return described.join(of_node, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate component, at five words and similarity 0.75."""
    return near_duplicate_components(read_documents(spark, data_dir))
