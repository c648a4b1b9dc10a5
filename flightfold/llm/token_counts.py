"""Token counts of whole texts through a two-tier lookup on the map side.

The first tier is a table of frequent pieces and their token counts, broadcast to all tasks; its size
is a parameter. Pieces it lacks are encoded once per worker, which remembers them. No piece of text is
ever shuffled: the table comes from a bounded sample of texts, and every count from the whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.encoding import TokenCounter, cut_pieces, tokenizer_path
from flightfold.llm.text import read_documents, slices


def frequent_pieces(docs: DataFrame, most: int, sample: int = 2000, chars: int = 4000) -> list[str]:
    """The ``most`` most frequent pieces in the first ``chars`` characters of ``sample`` texts.

    Any table gives the same counts, so a bounded sample is enough to make it a fast one.
    """
    texts = docs.select(F.substring("text", 1, chars).alias("text")).where("text is not null").take(sample)
    seen = Counter(cut_pieces(pa.array([row.text for row in texts], pa.string()))[0].to_pylist())
    return [piece for piece, _ in seen.most_common(most) if len(piece) <= 40]


def _sentencepiece_counts(path: str):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    return lambda texts: [len(i) for i in library.encode(texts, num_threads=1)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, table_size: int = 65_536) -> DataFrame:
    """Tokens of each row's whole ``text``: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer`` is a tokenizers .json file or a sentencepiece .model file on every worker. No
    special tokens are added and nothing is truncated. Null texts count as empty: 0 tokens. Rows
    that repeat are counted each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    by_piece = tokenizer.endswith(".json")
    table: dict[str, int] = {}
    if by_piece:
        pieces = frequent_pieces(rows, table_size)
        table = dict(zip(pieces, TokenCounter(tokenizer, {}).encode(pieces)))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounter.of_worker(tokenizer, shared.value).encode if by_piece else _sentencepiece_counts(tokenizer)
        for batch in slices(batches):
            texts = pc.fill_null(batch.column(1), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts(texts.to_pylist()), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document for a context of 1024 tokens."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_path())
