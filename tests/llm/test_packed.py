"""Packed arrays keep every value whatever its type, order and number."""

import numpy as np
import pytest

from flightfold.llm.packed import _packed, _unpacked


@pytest.mark.parametrize("kind", ["u1", "u4", "i8", "u8", "f4"])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 5000])
def test_values_return_unchanged(kind, count):
    raw = np.random.default_rng(count).integers(0, 256, count * np.dtype(kind).itemsize, np.uint8)
    for values in (raw.view(kind), np.sort(raw.view(kind)), np.zeros(count, kind)):
        assert _unpacked(_packed(values), kind).tobytes() == values.tobytes()


def test_runs_and_slow_growth_take_little_room():
    assert len(_packed(np.repeat(np.int64(-(1 << 62)), 8000))) < 100
    assert len(_packed(np.arange(0, 80_000, 10, np.uint32))) < 100
