from __future__ import annotations

import pytest


def documents(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def docs(spark):
    return lambda rows, schema="doc_id bigint, text string": documents(spark, rows, schema)


# Made-up rows with every oddity a documents table may hold.
ODD = [
    (1, "one two three four five six"), (2, None), (3, ""), (4, "  \n\t "), (5, "One  two three\nfour five six"),
    (6, "é" * 3000 + " long " * 2000), (7, "<|endoftext|> inside"), (7, "<|endoftext|> inside"), (None, "no id"),
    (8, "one two three four five six"), (9, "x"), (10, "a\x00b   c"), (11, "日本語 テキスト 😀"),
]


@pytest.fixture()
def odd(docs):
    return docs([(*r, "clash", 7) for r in ODD], "doc_id bigint, text string, length string, ids bigint")
