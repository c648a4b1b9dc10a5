"""The piecewise encoder gives exactly the library's ids."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from flightfold.llm.encoding import TokenEncoder, cut_pieces, tokenizer_path

# Made-up texts that mix every kind of boundary.
PARTS = ["a", "the", "it's", "don't", "12", "é", "日本", "!", "...", "'", "'s", " ", "  ", "\n", "\t", "\r\n", " ",
         "　", " ", "\x1c", "\x85", "<|endoftext|>", "_", "😀", "\x00", "​", " x", ". ", "<|"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    draw = random.Random(3)
    texts = ["", " ", "  a", *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(5000))]
    encoder = TokenEncoder(tokenizer_path(name), most_bytes=20_000)
    for at in range(0, len(texts), 97):
        some = texts[at : at + 97]
        got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(some)]
        assert got == [encoder.library.encode(t, add_special_tokens=False).ids for t in some]


def test_words_are_learned_once_whatever_follows_them():
    texts = pa.array(["in the end.", "In the end, the\nend", "", "the  end"])
    pieces, rows = cut_pieces(texts)
    assert [pieces[a:b].to_pylist() for a, b in pairwise(rows.tolist())] == [
        ["in", " the", " end", "."], ["In", " the", " end", ",", " the", "\n", "end"], [], ["the", " ", " end"]
    ]


def test_remembered_words_take_few_bytes():
    draw = random.Random(4)
    words = {"".join(draw.choices("abcdefgh", k=8)) for _ in range(20_000)}
    encoder = TokenEncoder(tokenizer_path())
    before = pa.total_allocated_bytes()
    encoder.encode([" " + " ".join(words)])
    assert pa.total_allocated_bytes() - before < 60 * len(words)


def test_encoding_gives_memory_back():
    """A process of its own, which stays after its texts are done, as workers do."""
    script = """
import pyarrow as pa
from flightfold.llm.encoding import TokenEncoder, tokenizer_path
from flightfold.llm.text import slices

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * 4096 >> 20

batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(["a bc d " * 500_000] * 8)], ["doc_id", "text"])
encoder = TokenEncoder(tokenizer_path())
before = resident()
for part in slices([batch]):
    encoder.encode(part.column(1).to_pylist())
print(resident() - before)
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True, env=env)
    assert int(done.stdout) < 16
