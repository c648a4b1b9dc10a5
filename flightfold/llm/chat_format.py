"""Conversations as token ids with a loss mask, assembled token by token.

A turn is ``<|turn|>role<|text|>text<|end|>``. The three marks are reserved ids after the
tokenizer's own, spliced between separately encoded segments, so no text can produce them. In the
written form a ``<|`` inside a role or text gets a backslash before its bar (and one more if it has
some), which also keeps the tokenizer's special strings from being read as such; reading back
removes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightfold.llm.encoding import TokenEncoder
from flightfold.llm.text import slices

MARKS = ("<|turn|>", "<|text|>", "<|end|>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _assembled(segments: Sequence[tuple[bytes, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """The segments' ids in a row, and the mask of those that are trained on.

    The mask is the running sum of +1 where a trained segment begins and -1 where it ends.
    """
    ids = np.frombuffer(b"".join(s for s, _ in segments), "<u4").astype(np.int32)
    ends = np.cumsum([len(s) // 4 for s, _ in segments])
    trained = np.array([t for _, t in segments])
    steps = np.zeros(len(ids) + 1, np.int32)
    np.add.at(steps, np.r_[0, ends[:-1]][trained], 1)
    np.add.at(steps, ends[trained], -1)
    return ids, np.cumsum(steps[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text), its turns in order.

    Returns conv_id, formatted (the written form), ids and loss_mask (true on the tokens of
    ``trained_role``'s texts, not on marks). Null roles and texts count as empty; a null turn comes
    first, equal turns follow by role and text, rows that repeat stay; rows without conv_id form one
    conversation. Other columns are ignored and an empty table gives no rows. ``tokenizer`` is a
    byte-level tokenizers .json file. A task reads its conversations as one sorted stream and holds
    one at a time.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("role", F.lit("")).alias("role"), "turn",
    )
    dealt = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "text", "role")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.of_worker(tokenizer)
        size = encoder.library.get_vocab_size()
        turn, text_mark, end = (np.array([size + i], "<u4").tobytes() for i in range(3))
        current: tuple[int | None, list, list] | None = None
        done: list[tuple] = []

        def close() -> None:
            if current:
                done.append((current[0], "".join(current[2]), *_assembled(current[1])))

        def batch_of() -> pa.RecordBatch:
            rows, done[:] = list(done), []
            kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["conv_id", "formatted", "ids", "loss_mask"]
            )

        for batch in slices(batches):
            texts = [escape(t) for t in batch.column(1).to_pylist()]
            roles = batch.column(2).to_pylist()
            written = [escape(r) for r in roles]
            for conv_id, role, name, text, name_ids, text_ids in zip(
                batch.column(0).to_pylist(), roles, written, texts, encoder.encode(written), encoder.encode(texts)
            ):
                if current is None or current[0] != conv_id:
                    close()
                    current = (conv_id, [], [])
                trained = role == trained_role
                current[1].extend(
                    [(turn, False), (name_ids, False), (text_mark, False), (text_ids, trained), (end, False)]
                )
                current[2].extend([MARKS[0], name, MARKS[1], text, MARKS[2]])
            yield batch_of()
        close()
        yield batch_of()

    return dealt.mapInArrow(assemble, "conv_id bigint, formatted string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Roles and texts from ids and loss_mask alone; it undoes ``format_conversations``.

    Returns conv_id, turns (role, text), loss_text (all text under the mask, unescaped) and
    formatted_chars (code points of the written form).
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    names = ["conv_id", "turns", "loss_text", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = TokenEncoder.of_worker(tokenizer).library
        size = library.get_vocab_size()

        def texts(segments: list[np.ndarray]) -> list[str]:
            return library.decode_batch([s.tolist() for s in segments], skip_special_tokens=False)

        for batch in batches:
            turns, losses, chars = [], [], []
            for ids, mask in zip(batch.column(1), batch.column(2)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                marks = np.flatnonzero(ids >= size)
                inside = [(a + 1, b) for a, b in zip(marks[:-1], marks[1:]) if ids[b] != size]
                written = texts([ids[a:b] for a, b in inside])
                plain = [unescape(t) for t in written]
                trained = texts([ids[a:b][mask[a:b]] for a, b in inside if mask[a:b].any()])
                turns.append([{"role": r, "text": t} for r, t in zip(plain[::2], plain[1::2])])
                losses.append("".join(map(unescape, trained)))
                chars.append(sum(map(len, written)) + sum(len(MARKS[m]) for m in (ids[marks] - size).tolist()))
            kinds = [pa.int64(), pa.list_(turn), pa.string(), pa.int64()]
            columns = [batch.column(0), *map(pa.array, (turns, losses, chars), kinds[1:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "conv_id bigint, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars bigint"
    return formatted.select("conv_id", "ids", "loss_mask").mapInArrow(read, schema)


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format every conversation, read it back, and describe by digests what came back."""
    back = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars",
    )
