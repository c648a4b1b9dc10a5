"""Cross-entropy difference of documents under two matched n-gram models.

A target model (documents known to be good) and a background model (all documents) predict each word
from the one before it. Both use one vocabulary, the same smoothing and the same order, so the
difference of their losses says how much more a text is like the target than like the corpus.

A word's loss needs the counts of its pair, of the word and of the word before. The last is a term of
its own, so each term finds its counts in the group of one word, which scores its documents on the
spot. The most common words have no groups, which would grow with the corpus: their counts and those of
pairs among them reach every task, and a pair with another word goes to that word's group. A
row's own words never count for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.decontaminate import WORD
from flightfold.llm.packed import bucket_count, deal, packed_schema, per_bucket, spread
from flightfold.llm.text import SpanHash, ids, lower_ascii, mix, read_documents, slices, utf8, word_spans
from flightfold.sources.tables import table_path

START = np.uint64(1)  # stands before a text's first word
COMMON = 1022  # words without groups; any other word is less than a thousandth of the corpus
# What an entry says of its word: it follows the other, precedes a common one, or is followed by any
# word. Or the entry holds what is known of a document already.
FOLLOWS, PRECEDES, GOES_ON, KNOWN = range(4)
_SENT = {"word": "u8", "other": "u8", "doc": "i8", "n": "u4", "in_target": "u1", "kind": "u1", "target": "f4", "background": "f4"}
_PARTS = {"doc": "i8", "n": "u4", "target": "f4", "background": "f4"}
_SIDES = ("background", "target")


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(batch.column(1))
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets, WORD)
    return SpanHash(data)(starts, ends), rows


def _flags(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(2).to_numpy(zero_copy_only=False)


def common_words(rows: DataFrame, most: int = COMMON) -> tuple[int, np.ndarray]:
    """The number of different words, and the most common ones with ``START``, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, n = np.unique(_words(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counted = rows.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).persist()
    try:
        top = counted.orderBy(F.desc("n"), "word").limit(most).toArrow()["word"].to_numpy()
        return counted.count(), np.unique(np.r_[START, top.astype(np.int64).view(np.uint64)])
    finally:
        counted.unpersist()


@dataclass
class CommonCounts:
    """Counts of pairs among common words, by side, first and next word; the last number is any other word."""

    words: np.ndarray
    pairs: np.ndarray
    different: int

    def __post_init__(self):
        self.total = self.pairs.sum((1, 2))
        self.first = self.pairs.sum(2)
        self.single = (self.pairs.sum(1) + 1) / (self.total[:, None] + max(1, self.different))


def number(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each word's place among the common ones, or their number."""
    at = np.searchsorted(common, words)
    return np.where(common[np.minimum(at, len(common) - 1)] == words, at, len(common))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries made and run within remove their shuffle files at their end, which hold all texts."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def common_counts(flagged: DataFrame, different: int, common: np.ndarray) -> CommonCounts:
    """Count pairs of ``common`` words in the background and the target."""
    size = len(common) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size * size), np.int64)
        for batch in slices(batches):
            words, offsets = _words(batch)
            at = number(words, common)
            before = np.r_[0, at[:-1]][: len(at)]
            before[offsets[:-1][np.diff(offsets) > 0]] = number(START, common)
            pair = before * size + at
            sums[0] += np.bincount(pair, minlength=size * size)
            sums[1] += np.bincount(pair[np.repeat(_flags(batch), np.diff(offsets))], minlength=size * size)
        pair = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(sums[0][pair]), pa.array(sums[1][pair])], ["pair", "n", "t"])

    with shuffles_dropped(flagged.sparkSession):
        counted = flagged.mapInArrow(count, "pair bigint, n bigint, t bigint").groupBy("pair")
        table = counted.agg(F.sum("n").alias("n"), F.sum("t").alias("t")).toArrow()
    pairs = np.zeros((2, size * size))
    pairs[:, table["pair"].to_numpy()] = table["n"].to_numpy(), table["t"].to_numpy()
    return CommonCounts(common, pairs.reshape(2, size, size), different)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, first word, next word and count of each row's different pairs, in order of row and first word."""
    words, offsets = _words(batch)
    names, at = np.unique(np.r_[START, words], return_inverse=True)
    start, at = at[0], at[1:]
    before = np.r_[start, at[:-1]][: len(at)]
    before[offsets[:-1][np.diff(offsets) > 0]] = start
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    key, n = np.unique((row * len(names) + before) * len(names) + at, return_counts=True)
    key, after = np.divmod(key, len(names))
    row, first = np.divmod(key, len(names))
    return row, names[first], names[after], n


def _entries(batch: pa.RecordBatch, common: CommonCounts, weight: float) -> dict[str, np.ndarray]:
    """What the groups of words get, and each document's losses from common words alone."""
    row, first, after, n = _pairs(batch)
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (first[1:] != first[:-1])][: len(row)])
    gone_on = np.add.reduceat(n, new) if len(new) else n
    a, b, rare = number(first, common.words), number(after, common.words), len(common.words)
    known, led = (a < rare) & (b < rare), a[new] < rare
    texts, in_target = np.unique(row), _flags(batch)
    found = {}
    for k, name in enumerate(_SIDES):
        share = in_target if k else np.ones(batch.num_rows)
        pair = common.pairs[k, a[known], b[known]] - n[known] * share[row[known]]
        loss = np.bincount(row[known], -n[known] * np.log(pair + weight * common.single[k, b[known]]), batch.num_rows)
        lead = common.first[k, a[new][led]] - gone_on[led] * share[row[new][led]]
        found[name] = (loss + np.bincount(row[new][led], gone_on[led] * np.log(lead + weight), batch.num_rows))[texts]
    follows, precedes, goes_on = b == rare, (a == rare) & (b < rare), new[~led]
    parts = [
        (FOLLOWS, after[follows], np.where(a < rare, a.astype(np.uint64), first)[follows], row[follows], n[follows]),
        (PRECEDES, first[precedes], b[precedes].astype(np.uint64), row[precedes], n[precedes]),
        (GOES_ON, first[goes_on], np.zeros(len(goes_on), np.uint64), row[goes_on], gone_on[~led]),
        (KNOWN, mix(ids(batch.column(0))[texts].view(np.uint64)), np.zeros(len(texts), np.uint64), texts,
         np.bincount(row[known], n[known], batch.num_rows)[texts]),
    ]
    kind = np.repeat(np.arange(4, dtype=np.uint8), [len(p[1]) for p in parts])
    word, other, row, n = (np.concatenate([p[i] for p in parts]) for i in range(1, 5))
    out = {"word": word, "other": other, "doc": ids(batch.column(0))[row], "n": n.astype(np.uint32), "in_target": in_target[row].astype(np.uint8), "kind": kind}
    for name in ("target", "background"):
        out[name] = np.r_[np.zeros(len(kind) - len(texts)), found[name]].astype(np.float32)
    return out


def _sorted(entries: Iterator[dict[str, np.ndarray]], common: int, most: int = 2_000_000) -> Iterator[dict[str, np.ndarray]]:
    """About ``most`` entries at a time in the order that packs best: by word, those with two uncommon words last."""
    parts, size = [], 0
    for entry in entries:
        parts.append(entry)
        size += len(entry["word"])
        if size >= most:
            yield _in_order(parts, common)
            parts, size = [], 0
    if parts:
        yield _in_order(parts, common)


def _in_order(parts: list[dict[str, np.ndarray]], common: int) -> dict[str, np.ndarray]:
    whole = {name: np.concatenate([p[name] for p in parts]) for name in _SENT}
    order = np.lexsort((whole["doc"], whole["word"], whole["other"] >= common))
    return {name: values[order] for name, values in whole.items()}


def score_documents(docs: DataFrame, target: DataFrame, weight: float = 20.0) -> DataFrame:
    """Losses per word of each row of ``docs`` (doc_id, text) under both models.

    ``target`` has the doc_ids of the target corpus, of any number; all of them count.
    ``weight`` is the smoothing towards single-word frequencies. Returns doc_id, n_words,
    target_loss, background_loss (mean negative log-probability of a word) and score, their
    difference: lower is closer to the target. Texts without words (null, empty) have losses and a
    score of 0. Rows that repeat a doc_id share the mean over all their words,
    and each counts as another document for the others. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    flags = target.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct().withColumn("target", F.lit(True))
    flagged = rows.join(flags, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    buckets = bucket_count(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(common_counts(flagged, *common_words(rows)))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = (_entries(batch, common.value, weight) for batch in slices(batches, 2 << 20))
        yield from deal((spread(mix(e["word"]), buckets), e) for e in _sorted(sent, len(common.value.words)))

    def losses(_: int, c: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        kind, model = c["kind"], common.value
        follows, precedes, counted = kind == FOLLOWS, kind == PRECEDES, kind != KNOWN
        _, word = np.unique(c["word"], return_inverse=True)
        _, pair = np.unique(mix(mix(c["word"]) + c["other"]) + kind, return_inverse=True)
        doc, of = np.unique(c["doc"], return_inverse=True)
        sums = {"doc": doc, "n": np.bincount(of, c["n"] * (kind != GOES_ON)).astype(np.uint32)}
        sign = np.where(kind == GOES_ON, 1.0, -1.0) * counted
        for k, name in enumerate(_SIDES):
            own = c["n"] * (c["in_target"] if k else 1.0)
            single = np.ones(len(kind))
            single[follows] = ((np.bincount(word, own * follows)[word] + 1) / (model.total[k] + model.different))[follows]
            single[precedes] = model.single[k, c["other"][precedes].astype(np.int64)]
            others = np.bincount(pair, own)[pair] - own
            sums[name] = np.bincount(of, c[name] + sign * c["n"] * np.log(others + weight * single)).astype(np.float32)
        yield from deal([(spread(mix(doc.view(np.uint64)), buckets), sums)])

    def totals(_: int, c: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        doc, of = np.unique(c["doc"], return_inverse=True)
        n = np.bincount(of, c["n"])
        mean = [np.bincount(of, c[k]) / n for k in ("target", "background")]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (doc, n.astype(np.int64), *mean)], ["key", "n_words", "target_loss", "background_loss"])

    parts = per_bucket(flagged.mapInArrow(entries, packed_schema(_SENT)), _SENT, losses, packed_schema(_PARTS))
    scored = per_bucket(parts, _PARTS, totals, "key bigint, n_words bigint, target_loss double, background_loss double")
    keys = rows.select("doc_id", F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min)).alias("key"))
    filled = keys.join(scored, "key", "left").drop("key").fillna(0, ["n_words", "target_loss", "background_loss"])
    return filled.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def good_documents(labels: DataFrame) -> DataFrame:
    """The doc_ids labelled as of good quality."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against the labelled good ones and the whole corpus."""
    target = good_documents(spark.read.parquet(table_path(data_dir, "labels")))
    return score_documents(read_documents(spark, data_dir), target)
