"""Token ids of whole texts from the tokenizers library, at the cost of its distinct words.

Byte-level tokenizers split a text before they merge anything, and always split at certain places:
before a space and a visible character, where letters end, and after a single line break. Each piece
between such places therefore has its own ids whatever surrounds it: the library encodes each distinct
piece about once per worker, and a text's ids are its pieces' ids in a row. Texts or tokenizers for
which this does not hold go to the library whole.

Pieces are cut, compared and put together as Arrow arrays, so a piece costs a few array operations and
a remembered one little more than its bytes.
"""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightfold.llm.text import utf8

_BYTES = np.arange(256)
_ASCII_LETTER = np.isin(_BYTES, list(range(65, 91)) + list(range(97, 123)))
_OTHER_ASCII = ~_ASCII_LETTER & (_BYTES < 128)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
# White space beyond ASCII begins with one of the bytes left out here, as do some visible characters.
_BEGINS_VISIBLE = _VISIBLE | (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])
_LONGEST = 64  # bytes of a piece worth remembering


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_pieces(texts: pa.Array, whole: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All texts' pieces in a row, and the n + 1 offsets of each text's pieces in them.

    Texts flagged in ``whole`` are one piece each.
    """
    data, offsets = utf8(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        letter = _ASCII_LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
        cut[:-2] = (data[:-1] == 32) & _BEGINS_VISIBLE[data[1:]]
        cut[offsets[1:][offsets[1:] > 0] - 1] = False  # what follows there is another text
        cut[1:-1] |= letter[:-1] & _OTHER_ASCII[data[1:]]
        cut[2:-1] |= _VISIBLE[data[:-2]] & (data[1:-1] == 10) & _ASCII_LETTER[data[2:]]
    for row in [] if whole is None else np.flatnonzero(whole).tolist():
        cut[offsets[row] : offsets[row + 1]] = False
    cut[offsets] = True
    starts = np.flatnonzero(cut).astype(np.int32)  # the last one is the end
    pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, offsets)


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Lists of unsigned 32-bit ids from all their ids in a row."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(ids, pa.uint32()))


class PieceMemory:
    """Encodes texts piece by piece and remembers what each distinct piece gave.

    ``_whole`` encodes texts on their own. Beyond ``most_bytes`` of pieces, the worker forgets those
    that it has not met again since the last such time.
    """

    _kind = pa.list_(pa.uint32())  # of what is kept of a piece's ids
    _shared: ClassVar[dict] = {}

    def __init__(self, most_bytes: int = 16 << 20):
        self._by_piece = True
        self._special: list[str] = []
        self._most_bytes = most_bytes
        self._remember(pa.array([], pa.string()), pa.array([], self._kind), np.zeros(0, bool))

    @classmethod
    def of_worker(cls, path: str, *first_only) -> PieceMemory:
        """This process's encoder for ``path``, so that tasks inherit what earlier ones learned."""
        if (cls, path) not in cls._shared:
            cls._shared[cls, path] = cls(path, *first_only)
        return cls._shared[cls, path]

    def _whole(self, texts: pa.Array) -> pa.Array:
        raise NotImplementedError

    def _remember(self, pieces: pa.Array, values: pa.Array, met: np.ndarray) -> None:
        if pieces.nbytes + values.nbytes > self._most_bytes:
            again = pa.array(met)
            pieces, values, met = pieces.filter(again), values.filter(again), np.zeros(met.sum(), bool)
        self._pieces, self._values, self._met = pieces, values, met

    def _of_pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """What is kept of each piece, and the offsets of each text's pieces."""
        column = pa.array(texts, pa.string())
        whole = np.full(len(texts), not self._by_piece)
        for special in self._special:
            whole |= pc.match_substring(column, special).to_numpy(zero_copy_only=False)
        pieces, rows = cut_pieces(column, whole)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        place = pc.fill_null(pc.index_in(distinct, value_set=self._pieces), -1).to_numpy().copy()
        unknown = place < 0
        self._met[place[~unknown]] = True
        new = distinct.filter(pa.array(unknown))
        learned = self._whole(new)
        place[unknown] = len(self._pieces) + np.arange(len(new))
        values = pa.concat_arrays([self._values, learned])
        out = values.take(pa.array(place[coded.indices.to_numpy()]))
        short = pc.less_equal(pc.binary_length(new), _LONGEST)
        new = new.filter(short)
        self._remember(
            pa.concat_arrays([self._pieces, new]), pa.concat_arrays([self._values, learned.filter(short)]),
            np.r_[self._met, np.zeros(len(new), bool)],
        )
        return out, rows

    def encode(self, texts: list[str]) -> list:
        """The ids of each text."""
        lists, rows = self._of_pieces(texts)
        ids = lists.flatten().to_numpy().tobytes()
        return [ids[a:b] for a, b in pairwise((4 * lists.offsets.to_numpy().astype(np.int64)[rows]).tolist())]


class TokenEncoder(PieceMemory):
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens.

    Special strings inside a text are handled as the library does by default.
    """

    def __init__(self, path: str, most_bytes: int = 16 << 20):
        from tokenizers import Tokenizer

        super().__init__(most_bytes)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        spec = json.loads(self.library.to_str())
        split = spec.get("pre_tokenizer") or {}
        self._by_piece = bool(
            split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
            and not spec.get("normalizer") and not spec.get("truncation") and not spec.get("padding")
        )
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._words = Tokenizer(self.library.model)
        self._begins = np.array([(self.library.id_to_token(i) or "").startswith("Ġ") for i in range(self.library.get_vocab_size())])

    def _whole(self, texts: pa.Array) -> pa.Array:
        """Splitting costs the library as much as merging, so words that need none go to its model in a row."""
        word = pc.match_substring_regex(texts, "^ [A-Za-z]+$") if self._by_piece else pa.array(np.zeros(len(texts), bool))
        words = pc.replace_substring(texts.filter(word), " ", "Ġ").to_pylist()  # as the model writes a space
        in_a_row = self._words.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids if words else []
        in_a_row = np.array(in_a_row, np.uint32)
        ids = [e.ids for e in self.library.encode_batch_fast(texts.filter(pc.invert(word)).to_pylist(), add_special_tokens=False)]
        lengths = np.r_[np.diff(np.r_[np.flatnonzero(self._begins[in_a_row]), len(in_a_row)]), np.array(list(map(len, ids)), np.int64)]
        lists = id_lists(np.r_[in_a_row, np.fromiter(chain.from_iterable(ids), np.uint32)], lengths)
        return lists.take(pa.array(np.argsort(np.argsort(~word.to_numpy(zero_copy_only=False), kind="stable"))))


class TokenCounter(TokenEncoder):
    """As TokenEncoder, but gives the number of ids of each text.

    ``frequent`` holds counts of pieces that are known from the start.
    """

    _kind = pa.int64()

    def __init__(self, path: str, frequent: dict[str, int], most_bytes: int = 16 << 20):
        super().__init__(path, most_bytes)
        self._remember(pa.array(frequent, pa.string()), pa.array(frequent.values(), self._kind), np.ones(len(frequent), bool))

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pc.list_value_length(super()._whole(texts)).cast(self._kind)

    def encode(self, texts: list[str]) -> list[int]:
        counts, rows = self._of_pieces(texts)
        return np.diff(np.r_[0, np.cumsum(counts.to_numpy())][rows]).tolist()
