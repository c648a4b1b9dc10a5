"""Token-id files: all documents' ids in doc_id order, compressed in blocks that stand alone.

The files are Parquet, so Spark writes and commits them on any storage. A row is one block of whole
documents: ``ids`` holds their token ids from the range coder (own model, own checksum), and
``shard`` and ``before`` place it in the corpus. Any block can be read without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flightfold.llm.encoding import TokenEncoder, tokenizer_path
from flightfold.llm.range_coder import decode_block, encode_block
from flightfold.llm.text import read_documents, slices
from flightfold.session import new_work_dir

BLOCK = "shard int, before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
END = b"\x00\x00\x00\x00"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, block_ids: int = 1 << 20) -> None:
    """Write the token ids of each row's whole ``text``, each followed by id 0, to a new folder.

    Rows go in the order of doc_id (null last), equal ones by a hash of the text; a null text counts as empty. A block is
    closed by the document that brings it to ``block_ids`` ids. Other columns are ignored; an empty
    table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = TokenEncoder.of_worker(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            nonlocal before, size
            ids = encode_block(np.frombuffer(b"".join(parts), "<u4").astype(np.int64))
            row = {
                "shard": [shard], "before": [before], "n_ids": [size], "doc_ids": [list(doc_ids)],
                "lengths": [[len(p) // 4 for p in parts]], "ids": [ids],
            }
            before, size = before + size, 0
            doc_ids.clear()
            parts.clear()
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row.values(), kinds)], list(row))

        for batch in slices(batches):
            texts = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                doc_ids.append(doc_id)
                parts.append(ids + END)
                size += len(ids) // 4 + 1
                if size >= block_ids:
                    yield block()
        if parts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: doc_id, start (ids of all before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit and end with id 0. A damaged block is an error.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")  # one row per shard
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, lengths, block = (batch.column(i)[row] for i in range(4))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = decode_block(block.as_py()).astype("<u4").tobytes()
                cut = [ids[4 * a : 4 * b] for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first.as_py() + ends - lengths), pa.array(lengths), pa.array(cut, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(shards, "shard").select(F.col("first") + F.col("before"), "doc_ids", "lengths", "ids")
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in a new work folder and describe what they hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), tokenizer_path(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
