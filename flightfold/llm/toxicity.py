"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insults (stems learned from labelled documents), threats, people addressed,
negations and verbs of reported speech. Small transducers each handle one construction: they pass
symbols on, rewrite some, and give arcs a weight. Their composition reads a clause once; the sum of
its weighted matches over all clauses, and how dense they are, make a document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightfold.llm.text import SpanHash, lower_ascii, mix, read_documents, slices, utf8, word_spans
from flightfold.sources.tables import table_path

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
BREAK = np.isin(np.arange(256), list(b".!?;:\n"))
STEMS = (4, 5, 6, 7)  # bytes; a shorter word is its own stem

# Words of English, German, French and Spanish with a part in the grammar.
WORDS = {
    "threat": "kill hurt beat destroy burn stab töten schlagen tuer frapper matar golpear",
    "target": "you your he she they them du dich ihr euch tu toi vous ils elles tú ti usted ellos ellas",
    "negation": "not never no nobody nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says wrote claimed quoted called sagte schrieb behauptete dit écrit dijo escribió",
}
SYMBOLS = ("other", "insult", *WORDS)

Arc = tuple[int, str, float]  # next state, symbol passed on, weight


@dataclass
class Transducer:
    """``step`` gives the arc for a state and a symbol; state 0 begins."""

    step: Callable[[int, str], Arc]

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds this one's output to ``other``; weights multiply."""
        states: list[tuple[int, int]] = [(0, 0)]
        numbers, arcs = {(0, 0): 0}, {}
        for at, (a, b) in enumerate(states):
            for symbol in (*SYMBOLS, "match"):
                a_next, passed, weight = self.step(a, symbol)
                b_next, out, more = other.step(b, passed)
                if (a_next, b_next) not in numbers:
                    numbers[a_next, b_next] = len(states)
                    states.append((a_next, b_next))
                arcs[at, symbol] = numbers[a_next, b_next], out, weight * more
        return Transducer(lambda state, symbol: arcs[state, symbol])


def _insult(state: int, symbol: str) -> Arc:
    return (0, "match", 1.0) if symbol == "insult" else (0, symbol, 1.0)


def _threat(state: int, symbol: str) -> Arc:
    """A threat matches when someone is named within three words after it."""
    if symbol == "threat":
        return 3, "other", 1.0
    return (0, "match", 1.0) if symbol == "target" and state else (max(0, state - 1), symbol, 1.0)


def _scope(opens: str, words: int, weight: float) -> Callable[[int, str], Arc]:
    """Matches within so many words after the symbol ``opens`` get ``weight``."""

    def step(state: int, symbol: str) -> Arc:
        if symbol == opens:
            return words, symbol, 1.0
        return max(0, state - 1), symbol, weight if state and symbol == "match" else 1.0

    return step


GRAMMAR = (
    Transducer(_insult).then(Transducer(_threat)).then(Transducer(_scope("target", 4, 1.5)))
    .then(Transducer(_scope("negation", 3, 0.4))).then(Transducer(_scope("report", 12, 0.6)))
)


def clause_weight(symbols: list[str]) -> float:
    """The weighted matches of one clause."""
    state, total = 0, 0.0
    for symbol in symbols:
        state, out, weight = GRAMMAR.step(state, symbol)
        total += weight * (out == "match")
    return total


def _spans(column: pa.Array) -> tuple[SpanHash, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets, LETTER)
    clauses = np.r_[0, np.cumsum(BREAK[data])][starts]
    return SpanHash(data), starts, ends, rows, clauses


def _stems(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of stems, the words that have one and where it ends."""
    short = np.flatnonzero(ends - starts < STEMS[0])
    yield short, ends[short]
    for size in STEMS:
        long = np.flatnonzero(ends - starts >= size)
        yield long, starts[long] + size


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


@dataclass
class ToxicityModel:
    """Learned insult stems (sorted hashes) and the weights of a document's features."""

    stems: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text 1, log(1 + matches) and log(1 + matches per hundred words)."""
        hashes, starts, ends, rows, clauses = _spans(texts)
        kind = np.zeros(len(starts), np.int64)
        whole = hashes(starts, ends)
        for k, words in enumerate(WORDS.values(), SYMBOLS.index("threat")):
            data = np.frombuffer(words.encode(), np.uint8)
            own_starts, own_ends, _ = word_spans(data, np.array([0, len(data)]), LETTER)
            kind[_is_in(whole, np.sort(SpanHash(data)(own_starts, own_ends)))] = k
        for some, stem_ends in _stems(starts, ends):
            kind[some[_is_in(hashes(starts[some], stem_ends), self.stems)]] = SYMBOLS.index("insult")
        total = np.zeros(len(texts))
        some = np.flatnonzero((kind == SYMBOLS.index("insult")) | (kind == SYMBOLS.index("threat")))
        row_of = np.searchsorted(rows, some, "right") - 1
        for row, clause in sorted(set(zip(row_of.tolist(), clauses[some].tolist()))):
            low, high = np.searchsorted(clauses, [clause, clause + 1])
            low, high = max(low, rows[row]), min(high, rows[row + 1])
            total[row] += clause_weight([SYMBOLS[k] for k in kind[low:high]])
        words = np.maximum(np.diff(rows), 1)
        return np.stack([np.ones(len(texts)), np.log1p(total), np.log1p(100 * total / words)], 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _learn_stems(texts: pa.Array, toxic: np.ndarray, least: float, odds: float) -> np.ndarray:
    """Stems that many different toxic texts have and clean ones hardly.

    Copies of one text share most words. Support therefore counts different smallest word hashes,
    which near copies tend to share, not texts.
    """
    stems, text_of, sign = [], [], np.zeros(len(texts), np.uint64)
    for at in range(0, len(texts), 200):
        hashes, starts, ends, rows, _ = _spans(texts.slice(at, 200))
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows)) + at
        smallest = np.full(len(texts), np.iinfo(np.uint64).max)
        np.minimum.at(smallest, row, mix(hashes(starts, ends) + np.uint64(1)))
        sign[at : at + 200] = smallest[at : at + 200]
        for some, stem_ends in _stems(starts, ends):
            pairs = np.unique(np.stack([hashes(starts[some], stem_ends), row[some].astype(np.uint64)], 1), axis=0)
            stems.append(pairs[:, 0])
            text_of.append(pairs[:, 1].astype(np.int64))
    if not stems:
        return np.zeros(0, np.uint64)
    names, stem = np.unique(np.concatenate(stems), return_inverse=True)
    text = np.concatenate(text_of)
    bad = toxic[text]
    clean = np.bincount(stem[~bad], minlength=len(names))
    support = np.unique(np.stack([stem[bad].astype(np.uint64), sign[text[bad]]], 1), axis=0)[:, 0].astype(np.int64)
    support = np.bincount(support, minlength=len(names))
    ratio = (support + 0.5) / (toxic.sum() + 1) / ((clean + 0.5) / ((~toxic).sum() + 1))
    return names[(support >= max(4, least * toxic.sum())) & (ratio >= odds)]


def fit_toxicity(labelled: DataFrame, least: float = 0.002, odds: float = 20.0) -> ToxicityModel:
    """Learn from all rows (text, toxic 0/1), which come to the driver: give it a bounded sample.

    A stem needs ``least`` of the toxic texts (four at least: fewer happen by chance) and to be
    ``odds`` times as common there as in clean ones. Rows without a label are left out. Without
    rows of both labels every score is under 0.5.
    """
    table = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")
    ).toArrow().combine_chunks()
    if len(set(table["toxic"].to_pylist())) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.array([-3.0, 0, 0]))
    texts, toxic = table["text"].combine_chunks(), table["toxic"].to_numpy() == 1
    model = ToxicityModel(_learn_stems(texts, toxic, least, odds))
    x = np.concatenate([model.features(texts.slice(at, 200)) for at in range(0, len(texts), 200)])
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * model.weights
        curve = (x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3)
        model.weights = model.weights - np.linalg.solve(curve, slope)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the score ``name``, from the whole ``text`` alone (0 to 1).

    Null texts count as empty and get the score of a text without matches. A column of that name is
    replaced.
    """

    def scores(texts: pa.Array) -> pa.Array:
        out = [model.score(b.column(1)) for b in slices([pa.RecordBatch.from_arrays([texts, texts], ["a", "b"])])]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(name, F.arrow_udf(scores, "double")(F.coalesce("text", F.lit(""))))


def held_out(doc_id: str) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> ToxicityModel:
    """Learn from labelled documents that are not held out, at most ``sample`` ids of each label.

    The ids are the first in the order of a hash. Only they are joined with the documents.
    """
    known = labels.where(~held_out("doc_id")).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    some = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    model = fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
