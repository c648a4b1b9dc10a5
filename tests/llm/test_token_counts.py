from __future__ import annotations

import pytest

from flightfold.llm.encoding import tokenizer_path
from flightfold.llm.token_counts import count_tokens
from llm.conftest import ODD


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(odd, name):
    path = tokenizer_path(name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        size = lambda t: len(library.encode(t))
    got = sorted(map(tuple, count_tokens(odd, path, limit=5, table_size=4).collect()), key=repr)
    want = [(d, len((t or "").encode()), size(t or "")) for d, t in ODD]
    assert got == sorted(((*w, w[2] > 5) for w in want), key=repr)


def test_no_rows(docs):
    assert count_tokens(docs([]), tokenizer_path()).count() == 0
