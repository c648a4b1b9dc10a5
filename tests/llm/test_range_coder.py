from __future__ import annotations

import numpy as np
import pytest

from flightfold.llm.range_coder import decode_block, encode_block


@pytest.mark.parametrize("size", [0, 1, 255, 300, 5000, 200_000])
def test_ids_come_back(size):
    draw = np.random.default_rng(size)
    for ids in (
        draw.integers(0, 50_257, size), np.zeros(size, np.int64), np.full(size, 300_000), draw.zipf(1.3, size) % 50_257,
        np.tile(draw.integers(0, 9000, 97), size // 97 + 1)[:size],
    ):
        assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_repeated_ids_take_little_room():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 1000), 500)
    assert len(encode_block(ids)) < len(ids) / 2


def test_damage_is_noticed():
    block = bytearray(encode_block(np.arange(1000)))
    block[60] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block))
