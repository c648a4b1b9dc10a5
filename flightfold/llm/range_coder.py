"""An adaptive context-mixing range coder for token ids.

A block's ids are cut into equal lanes that are coded side by side, one id of each lane per step,
so a step is a few array operations over all lanes. All lanes of a block share one model, which
starts empty and learns after each step, in the same way when coding and when decoding:

* order 2 and order 1: the id that last followed the two or one ids before, with a confidence;
* order 0: how often each id has occurred.

The confidences choose adaptive weights that split the range between the order-2 prediction, the
order-1 prediction and the order-0 distribution. An id costs one coding step when it was
predicted and two otherwise.
"""

from __future__ import annotations

import zlib

import numpy as np

_WINDOW, _LEAST = 60, 28  # bits of the coder's interval; it is widened by 32 bits below 2 ** 28
_LOW = (1 << _LEAST) - 1
_ORDER2, _SLOTS, _WEIGHTS = 18, 20, 12  # bits: order-2 contexts, order-0 total, total of the weights
_LANES, _STEPS = 4096, 256
MAGIC = b"IDRC0001"


class _Model:
    def __init__(self, lanes: int, symbols: int):
        self._before = np.zeros((2, lanes), np.int64)
        self._guess2, self._sure2 = np.zeros(1 << _ORDER2, np.int64), np.zeros(1 << _ORDER2, np.int64)
        self._guess1, self._sure1 = np.zeros(symbols, np.int64), np.zeros(symbols, np.int64)
        self._hits = np.tile(np.array([1, 1, 1]), (32, 1))
        self._counts, self._symbols, self._step = np.zeros(symbols, np.int64), symbols, 0
        self._rebuild()

    def _rebuild(self) -> None:
        free = (1 << _SLOTS) - self._symbols
        self.widths = 1 + self._counts * free // max(1, int(self._counts.sum()))
        self.starts = np.cumsum(self.widths) - self.widths
        self.slots = np.repeat(np.arange(self._symbols), self.widths)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per lane the two predictions, and where their shares of the weights end."""
        a, b = self._before
        self._context = ((a * 0x2545F491 + b * 0x9E3779B1) >> 7) & ((1 << _ORDER2) - 1)
        guess2, guess1 = self._guess2[self._context], self._guess1[b]
        self._state = (self._sure2[self._context] * 4 + self._sure1[b]) * 2 + (guess1 == guess2)
        ends = 1 + np.cumsum(self._hits, 1)[:, :2] * ((1 << _WEIGHTS) - 3) // self._hits.sum(1)[:, None]
        ends[:, 1] += 1
        return guess2, guess1, ends[:, 0][self._state], ends[:, 1][self._state]

    def learn(self, ids: np.ndarray, kind: np.ndarray) -> None:
        """``kind``: 0 where the order-2 prediction held, 1 where order 1 did, else 2."""
        self._hits += np.bincount(self._state * 3 + kind, minlength=96).reshape(32, 3)
        for guess, sure, context in ((self._guess2, self._sure2, self._context), (self._guess1, self._sure1, self._before[1])):
            old, confidence = guess[context], sure[context]
            held, weak = old == ids, confidence <= 1
            guess[context] = np.where(weak, ids, old)
            sure[context] = np.where(held, np.minimum(confidence + 1, 3), np.maximum(confidence - 1, 1))
        self._before = np.stack([self._before[1], ids])
        self._counts += np.bincount(ids[kind == 2], minlength=self._symbols)
        self._step += 1
        if self._step % 16 == 0 or self._step in (1, 2, 4, 8):
            self._rebuild()


def _encode_lanes(ids: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Code ``ids`` (steps x lanes): 32-bit words of all lanes in a row, and how many each has."""
    steps, lanes = ids.shape
    model = _Model(lanes, symbols)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, 1 << _WINDOW)
    words, used = np.zeros((lanes, 2 * steps + 3), np.int64), np.ones(lanes, np.int64)  # word 0 takes no carry

    def narrow(lane: np.ndarray | slice, start: np.ndarray, share: np.ndarray, bits: int) -> None:
        unit = width[lane] >> bits
        low[lane] += unit * start
        width[lane] = unit * share
        over = np.flatnonzero(low >> _WINDOW)
        low[over] -= 1 << _WINDOW
        words[over, used[over] - 1] += 1  # may exceed 32 bits until the carries are settled
        full = np.flatnonzero(width <= _LOW)
        words[full, used[full]] = low[full] >> _LEAST
        low[full] = (low[full] & _LOW) << 32
        width[full] <<= 32
        used[full] += 1

    for now in ids:
        guess2, guess1, end2, end1 = model.predict()
        kind = np.where(now == guess2, 0, np.where(now == guess1, 1, 2))
        start = np.choose(kind, (0, end2, end1))
        narrow(slice(None), start, np.choose(kind, (end2, end1, 1 << _WEIGHTS)) - start, _WEIGHTS)
        rest = np.flatnonzero(kind == 2)
        narrow(rest, model.starts[now[rest]], model.widths[now[rest]], _SLOTS)
        model.learn(now, kind)
    lane = np.arange(lanes)
    words[lane, used] = low >> _LEAST
    words[lane, used + 1] = (low & _LOW) << (32 - _LEAST)
    used += 2
    for k in range(words.shape[1] - 1, 0, -1):
        words[:, k - 1] += words[:, k] >> 32
        words[:, k] &= 0xFFFFFFFF
    return words[:, 1:][np.arange(1, words.shape[1]) < used[:, None]].astype("<u4"), used - 1


def _decode_lanes(words: np.ndarray, used: np.ndarray, steps: int, symbols: int) -> np.ndarray:
    lanes = len(used)
    words = np.r_[words.astype(np.int64), 0]
    at = np.cumsum(used) - used
    code = (words[at] << _LEAST) | (words[at + 1] >> (32 - _LEAST))
    # What each widening by 32 bits brings in: the words, read from where the window ends.
    words = ((words[:-1] << _LEAST) | (words[1:] >> (32 - _LEAST))) & 0xFFFFFFFF
    at += 1
    model, width = _Model(lanes, symbols), np.full(lanes, 1 << _WINDOW)
    out = np.zeros((steps, lanes), np.int64)

    def place(lane: np.ndarray | slice, bits: int) -> np.ndarray:
        unit = width[lane] >> bits
        return (code[lane].view(np.uint64) // unit.view(np.uint64)).view(np.int64)

    def narrow(lane: np.ndarray | slice, start: np.ndarray, share: np.ndarray, bits: int) -> None:
        unit = width[lane] >> bits
        code[lane] -= unit * start
        width[lane] = unit * share
        full = np.flatnonzero(width <= _LOW)
        code[full] = (code[full] << 32) | words[at[full]]
        width[full] <<= 32
        at[full] += 1

    for step in range(steps):
        guess2, guess1, end2, end1 = model.predict()
        where = place(slice(None), _WEIGHTS)
        kind = (where >= end2) * 1 + (where >= end1)
        start = np.choose(kind, (0, end2, end1))
        narrow(slice(None), start, np.choose(kind, (end2, end1, 1 << _WEIGHTS)) - start, _WEIGHTS)
        now = np.where(kind == 0, guess2, guess1)
        rest = np.flatnonzero(kind == 2)
        now[rest] = found = model.slots[place(rest, _SLOTS)]
        narrow(rest, model.starts[found], model.widths[found], _SLOTS)
        out[step] = now
        model.learn(now, kind)
    return out


def encode_block(ids: np.ndarray) -> bytes:
    """One block: magic, sizes, words per lane, words, and a checksum of all that."""
    lanes = max(1, min(_LANES, len(ids) // _STEPS))
    steps = -(-len(ids) // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[: len(ids)] = ids
    symbols = int(padded.max(initial=0)) + 1
    if symbols > 1 << (_SLOTS - 1):
        raise ValueError(f"ids must be below {1 << (_SLOTS - 1)}")
    words, used = _encode_lanes(padded.reshape(lanes, steps).T, symbols)
    head = np.array([len(ids), lanes, steps, symbols], "<u4").tobytes()
    body = MAGIC + head + used.astype("<u4").tobytes() + words.tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; ValueError if it isn't one or is damaged."""
    if block[:8] != MAGIC or zlib.crc32(memoryview(block)[:-4]) != int.from_bytes(block[-4:], "little"):
        raise ValueError("not an intact block of token ids")
    n, lanes, steps, symbols = np.frombuffer(block, "<u4", 4, 8).tolist()
    used = np.frombuffer(block, "<u4", lanes, 24).astype(np.int64)
    words = np.frombuffer(block, "<u4", int(used.sum()), 24 + 4 * lanes)
    return _decode_lanes(words, used, steps, symbols).T.reshape(-1)[:n]
