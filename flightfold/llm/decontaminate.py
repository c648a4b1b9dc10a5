"""Benchmark passages in training texts, found through one FM-index per shard of the corpus.

A shard is a few megabytes of documents inside a task. Its words become numbers of the benchmark's
vocabulary; words that no benchmark item has cannot be part of a match, so only runs of known
words long enough for a phrase enter the index. Phrases are looked up by backward search through
the ranks of a wavelet matrix, their places come from sampled suffix positions, and overlapping
places are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.text import SpanHash, lower_ascii, read_documents, slices, utf8, word_spans
from flightfold.sources.tables import table_path

WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True
_SAMPLED = 8
_END, _GAP, _FIRST = 0, 1, 2  # symbols of the indexed text: its end, between runs, the first word


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets, WORD)
    return SpanHash(data)(starts, ends), rows, starts, ends


@dataclass
class Phrases:
    """Windows of benchmark words as numbers, grouped by length, and the items they are from."""

    vocabulary: np.ndarray  # sorted hashes
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # length: words (windows x length), item of each
    items: list[str]

    @classmethod
    def of(cls, item_ids: list[str], texts: pa.Array, width: int) -> Phrases:
        hashes, rows, _, _ = _words(texts)
        vocabulary, words = np.unique(hashes, return_inverse=True)
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for i, (at, end) in enumerate(zip(rows[:-1], rows[1:])):
            if n := min(width, end - at):
                cut = np.lib.stride_tricks.sliding_window_view(words[at:end], n)
                found.setdefault(int(n), []).append((cut, np.full(len(cut), i)))
        by_length = {n: tuple(map(np.concatenate, zip(*parts))) for n, parts in found.items()}
        return cls(vocabulary, by_length, item_ids)


class _Wavelet:
    """Ranks of symbols in a sequence, by one bit of the symbols per level."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self._levels = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (sequence >> bit) & 1
            self._levels.append((bit, np.r_[0, np.cumsum(ones)], len(ones) - int(ones.sum())))
            sequence = np.r_[sequence[ones == 0], sequence[ones == 1]]
        self._base = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self._levels:
            before = ones[at]
            at = np.where((symbol >> bit) & 1, zeros + before, at - before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._down(symbol, at) - self._base[symbol]


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes, by prefixes of doubling length."""
    rank, reach, n = np.unique(text, return_inverse=True)[1], 1, len(text)
    while True:
        key = rank * np.int64(n + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        changes = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        if changes[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = changes
        reach *= 2


class FmIndex:
    """Finds word sequences in ``text``, whose last symbol is the only 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = _suffix_order(text)
        self._last = text[order - 1]
        self._before = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self._ranks = _Wavelet(self._last, symbols)
        self._sampled = order % _SAMPLED == 0
        self._sample_at = np.cumsum(self._sampled) - 1
        self._samples = order[self._sampled]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of each row of ``words``: the rows found, and where."""
        live = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self._last))
        for symbol in words.T[::-1]:
            symbol = symbol[live]
            low = self._before[symbol] + self._ranks.rank(symbol, low)
            high = self._before[symbol] + self._ranks.rank(symbol, high)
            some = high > low
            live, low, high = live[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return np.repeat(live, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back until one whose position was kept."""
        out, waiting = np.zeros(len(row), np.int64), np.arange(len(row))
        for steps in range(_SAMPLED):
            done = self._sampled[row]
            out[waiting[done]] = self._samples[self._sample_at[row[done]]] + steps
            waiting, row = waiting[~done], row[~done]
            symbol = self._last[row]
            row = self._before[symbol] + self._ranks.rank(symbol, row)
        return out


def _matches(hashes: np.ndarray, rows: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Per word whether a phrase covers it; pairs of row and item, as row * items + item."""
    hit = np.zeros(len(hashes) + 1, np.int64)
    if not len(hashes) or not phrases.by_length:
        return hit[:-1] > 0, np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == hashes
    # Runs of known words that end with their row and are as long as the shortest phrase.
    breaks = ~known[1:] | ~known[:-1]
    inner = rows[(rows > 0) & (rows < len(hashes))]
    breaks[inner - 1] = True
    run = np.r_[0, np.cumsum(breaks)]
    keep = np.flatnonzero(known & (np.bincount(run)[run] >= min(phrases.by_length)))
    if not len(keep):
        return hit[:-1] > 0, np.zeros(0, np.int64)
    new = np.r_[0, np.cumsum(np.diff(run[keep]) != 0)]
    at = np.arange(len(keep)) + new  # one gap before each later run
    text = np.full(at[-1] + 2, _GAP)
    text[at], text[-1] = place[keep] + _FIRST, _END
    source = np.zeros(len(text), np.int64)
    source[at] = keep
    index = FmIndex(text, len(phrases.vocabulary) + _FIRST)
    pairs = []
    for n, (words, items) in phrases.by_length.items():
        which, where = index.find(words + _FIRST)
        first = source[where]
        np.add.at(hit, first, 1)
        np.add.at(hit, first + n, -1)
        row = np.searchsorted(rows, first, "right") - 1
        pairs.append(np.unique(row * len(phrases.items) + items[which]))
    return np.cumsum(hit[:-1]) > 0, np.unique(np.concatenate(pairs))


def phrase_blocks(benchmark: DataFrame, width: int, most_bytes: int = 16 << 20) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``most_bytes`` of text each."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // most_bytes
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield Phrases.of(part["item_id"].to_pylist(), part["text"].combine_chunks(), width)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where texts repeat ``width`` consecutive words of a benchmark item, or all of a shorter one.

    Words are runs of ASCII letters, digits and any other characters beyond ASCII; A-Z count as
    a-z. Returns for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside a
    match), items (their sorted ids as strings) and spans (byte ranges to remove, merged). Null and
    wordless texts and items match nothing; a null item_id reads "null"; rows that repeat are
    searched each. An empty benchmark finds nothing. The benchmark reaches tasks in blocks of
    bounded size.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in phrase_blocks(benchmark, width)]
    schema = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: bigint, end: bigint>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, rows, starts, ends = _words(batch.column(1))
            hit, found = np.zeros(len(hashes), bool), [set() for _ in range(batch.num_rows)]
            for block in blocks:
                phrases = block.value
                words, pairs = _matches(hashes, rows, phrases)
                hit |= words
                for pair in pairs.tolist():
                    found[pair // len(phrases.items)].add(phrases.items[pair % len(phrases.items)])
            total = np.r_[0, np.cumsum(hit)]
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            offsets = utf8(batch.column(1))[1]
            for row in np.flatnonzero(np.diff(total[rows])):
                edges = np.flatnonzero(np.diff(np.r_[0, hit[rows[row] : rows[row + 1]], 0])) + rows[row]
                spans[row] = [
                    {"start": int(starts[a] - offsets[row]), "end": int(ends[b - 1] - offsets[row])}
                    for a, b in zip(edges[::2], edges[1::2])
                ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(rows)), pa.array(np.diff(total[rows])),
                    pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items of which it repeats ten words in a row."""
    found = find_passages(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
