from __future__ import annotations

import pytest
import tiktoken

from flightfold.llm.byte_bpe import SPLIT_PATTERN, MergeTree, decode_ids, encode_texts, read_ranks
from flightfold.llm.encoding import tokenizer_path
from llm.conftest import ODD

# Runs that move every token when their start changes, and characters that few tables know.
SEAMS = ["a" * 5000, "ab" * 999 + "b", "日本語" * 700, " " * 77 + "x" * 33 + "\n" * 9, "=" * 401 + "-" * 77, "࢏՘a \x85 1٣"]


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(docs, name):
    path = tokenizer_path(name)
    library = tiktoken.Encoding("expected", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = [*ODD, *enumerate(SEAMS, 100)]
    named = docs([(*r, "clash") for r in rows], "doc_id bigint, text string, ids string")
    got = sorted(map(tuple, decode_ids(encode_texts(named, path), path).collect()), key=repr)
    want = [(d, library.encode_ordinary(t or ""), bytearray((t or "").encode())) for d, t in rows]
    assert got == sorted(want, key=repr)


def test_any_join_gives_what_merging_gives():
    ranks = {bytes([c]): c for c in b"abc"} | {t: 200 + k for k, t in enumerate([b"ab", b"bc", b"abab", b"ca", b"aba", b"bcab", b"cc"])}
    tree = MergeTree(ranks, most_known=50)
    for number in range(3**7):
        data = bytes(b"abc"[number // 3**k % 3] for k in range(7))
        assert tree.encode(data) == tree.merge(data) == tree._merge_many(data)
        assert tree.join(tree.merge(data[:3]), tree.merge(data[3:])) == tree.merge(data)


def test_no_rows(docs):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    assert decode_ids(encode_texts(docs([]), path), path).count() == 0
