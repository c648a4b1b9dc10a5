"""Fill-in-the-middle training texts, cut at token boundaries through a learned rank index.

The offsets of all boundaries of a batch rise almost in a straight line. The index keeps that line
in pieces, each within a fixed error of every offset it covers, and one byte per boundary for what
the line misses. The offset of the i-th boundary is then a prediction plus its stored residual:
exact, and found without scanning.

A text is cut in three at two boundaries and written with markers, so that a model sees the parts
before and after the gap first and learns to write the middle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.text import read_documents, slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class RankIndex:
    """The i-th of rising ``offsets``, from straight pieces and one byte of residual for each."""

    _ERROR = 127
    _FIRST_PIECE = 1024

    def __init__(self, offsets: np.ndarray):
        last = max(len(offsets) - 1, 1)
        offsets = np.r_[offsets, offsets[-1:]] if len(offsets) == 1 else offsets
        starts = np.arange(0, last, self._FIRST_PIECE)
        ends = np.minimum(starts + self._FIRST_PIECE, last)
        self._residuals = np.zeros(last + 1, np.int8)
        fitted = []
        while len(starts):
            # Lines through the first and last offset of each piece; those that miss by too much are halved.
            sizes = ends - starts
            rows = np.repeat(np.arange(len(starts)), sizes)
            firsts = np.cumsum(sizes) - sizes
            steps = np.arange(len(rows)) - firsts[rows]
            base, rise = offsets[starts], offsets[ends] - offsets[starts]
            missed = offsets[starts[rows] + steps] - (base[rows] + rise[rows] * steps // sizes[rows])
            good = np.maximum.reduceat(np.abs(missed), firsts) <= self._ERROR
            fits = good[rows]
            self._residuals[(starts[rows] + steps)[fits]] = missed[fits]
            fitted.append((starts[good], sizes[good], base[good], rise[good]))
            halves = starts[~good] + sizes[~good] // 2
            starts, ends = np.r_[starts[~good], halves], np.r_[halves, ends[~good]]
        order = np.argsort(np.concatenate([f[0] for f in fitted]))
        self._starts, self._sizes, self._bases, self._rises = (np.concatenate(c)[order] for c in zip(*fitted))
        self._last, self._end = last, int(offsets[last])

    def at(self, ranks: np.ndarray) -> np.ndarray:
        piece = np.searchsorted(self._starts, ranks, "right") - 1
        line = self._bases[piece] + self._rises[piece] * (ranks - self._starts[piece]) // self._sizes[piece]
        return np.where(ranks >= self._last, self._end, line + self._residuals[ranks])


def _boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where tokens start: at each run of letters A-Z and a-z, and at each other character."""
    letter = _LETTER[data]
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(start)


def fill_in_middle(docs: DataFrame, seed: str = "1:", fim_share: int = 90, spm_share: int = 20) -> DataFrame:
    """Each row's whole ``text`` with its middle moved to the end.

    Returns doc_id, n (tokens of the text: runs of letters A-Z and a-z, or single characters), form,
    prefix_chars, middle_chars and output. ``fim_share`` percent of texts are cut, and
    ``spm_share`` percent of these give the suffix first (form spm, else psm). Both cuts and the
    form follow from a hash of ``seed`` and doc_id (a null id hashes as no digits). Texts that are
    null, empty or contain a marker stay as they are (form plain, null counts of characters).
    Rows that repeat are handled each; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draws[2] % 100 >= fim_share)
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_share, "spm").otherwise("psm")
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), form.alias("form"), draws[0].alias("a"), draws[1].alias("b"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        for batch in slices(batches):
            data, offsets = utf8(batch.column(1))
            starts = _boundaries(data, offsets)
            first = np.searchsorted(starts, offsets)
            n = np.diff(first)
            index = RankIndex(np.r_[starts, len(data)])
            draws = np.sort([batch.column(k).to_numpy() % (n + 1) for k in (3, 4)], axis=0)
            ends = index.at(first[:-1] + draws)
            chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            prefix, middle = chars[ends[0]] - chars[offsets[:-1]], chars[ends[1]] - chars[ends[0]]
            forms = batch.column(2).to_pylist()
            whole, out = memoryview(data), []
            for form, a, b, c, d in zip(forms, offsets[:-1].tolist(), *ends.tolist(), offsets[1:].tolist()):
                if form == "plain":
                    out.append(whole[a:d].tobytes())
                elif form == "psm":
                    out.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
                else:
                    out.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
            uncut = np.array([form == "plain" for form in forms])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), batch.column(2), pa.array(prefix, mask=uncut), pa.array(middle, mask=uncut),
                 pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return rows.mapInArrow(cut, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: str = "output", form: str = "form"):
    """The original text as a column, rebuilt from a written text and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text rebuilt from it."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
