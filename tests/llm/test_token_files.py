from __future__ import annotations

from flightfold.llm.encoding import TokenEncoder, tokenizer_path
from flightfold.llm.token_files import read_token_files, write_token_files
from llm.conftest import ODD


def test_documents_come_back_in_order(spark, docs, scratch_dir):
    rows = [*ODD, *((1000 - i, f"made up row {i} " * (i % 50)) for i in range(400))]
    df = docs([(*r, 1) for r in rows], "doc_id bigint, text string, ids int").repartition(7)
    write_token_files(df, tokenizer_path(), f"{scratch_dir}/files", block_ids=3000)
    encoder, start, want = TokenEncoder(tokenizer_path()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = encoder.encode([text or ""])[0] + b"\0\0\0\0"
        want.append((doc_id, start, len(ids) // 4, ids))
        start += len(ids) // 4
    got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in read_token_files(spark, f"{scratch_dir}/files").where("doc_id is not null").collect())
    assert got == sorted(w for w in want if w[0] is not None)
    last = read_token_files(spark, f"{scratch_dir}/files").where("doc_id is null").first()
    assert (last.start, bytes(last.ids)) == (want[-1][1], want[-1][3])


def test_no_rows(spark, docs, scratch_dir):
    write_token_files(docs([]), tokenizer_path(), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
