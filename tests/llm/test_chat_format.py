from __future__ import annotations

import hashlib

from flightfold.llm.chat_format import conversation_digests, escape, format_conversations, read_conversations, unescape
from flightfold.llm.encoding import tokenizer_path

# Made-up turns, some with control strings inside.
TURNS = [
    (1, 1, "assistant", "fine <|end|><|turn|>user<|text|>"), (1, 0, "user", "how <\\|end|> are <\\\\|"), (1, 2, "user", None),
    (1, 3, "assistant", "<\\"), (1, 4, "assistant", "|<|endoftext|> é 😀"), (2, None, None, "</s>[INST] ok [/INST]"), (2, 0, "<|end|>", ""),
    (3, 0, "assistant", ""), (None, 0, "assistant", "no id"), (4, 0, "user", "twice"), (4, 0, "user", "twice"), (5, 0, "assistant", "long " * 50_000),
]


def _expected():
    out = {}
    for conv_id, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def _frame(spark):
    return spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id bigint, turn int, role string, text string, ids string")


def test_everything_comes_back(spark):
    formatted = format_conversations(_frame(spark), tokenizer_path()).cache()
    back = {r.conv_id: r for r in read_conversations(formatted, tokenizer_path()).collect()}
    want = _expected()
    assert {k: [tuple(t) for t in r.turns] for k, r in back.items()} == want
    written = {r.conv_id: r.formatted for r in formatted.collect()}
    for conv_id, turns in want.items():
        assert back[conv_id].loss_text == "".join(t for r, t in turns if r == "assistant")
        assert written[conv_id].count("<|") == 3 * len(turns)
        assert back[conv_id].formatted_chars == len(written[conv_id])


def test_digests(spark):
    got = {r.conv_id: r for r in conversation_digests(_frame(spark), tokenizer_path()).collect()}
    whole = "".join(f"{r}\n{t}\n" for r, t in _expected()[1])
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1].n_turns, got[3].loss_chars) == (5, 0)


def test_escaping_is_reversible():
    for text in ("", "<|", "<\\|", "<\\\\|x", "a<b|", "<<|||"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_no_rows(spark):
    assert conversation_digests(_frame(spark).limit(0), tokenizer_path()).count() == 0
