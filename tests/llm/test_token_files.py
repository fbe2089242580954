"""Range coder and token files: exact round trips."""

import zlib

import numpy as np
import pytest

from conftest import data_dir
from headway.llm import queries, range_coder, token_files
from headway.llm.tokens import read_tokenizer
from odd import odd_docs
from test_tokens import library_ids


@pytest.mark.parametrize("n", [0, 1, 999, 1000, 1001, 7777])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50000, n), rng.zipf(1.3, n) % 60000, np.zeros(n, int), rng.integers(0, range_coder.LARGEST, n), np.tile(np.arange(37), n // 37 + 1)[:n]):
        blocks = range_coder.encode(ids.astype(np.uint32), 1000)
        assert len(blocks) == -(-n // 1000) and (range_coder.decode(blocks, n, 1000) == ids).all()
    if n:
        assert sum(map(len, blocks)) < n + 40 * len(blocks)  # a repeating sequence is predicted
        alone = range_coder.decode(blocks[:1], min(n, 1000), 1000)  # blocks do not need each other
        assert (alone == ids[:1000]).all()


def test_files_give_back_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SECTION", 100)
    docs = odd_docs(spark)
    token_files.write_token_files(docs, read_tokenizer("word_bpe_49k.json"), str(tmp_path / "t"), end_id=1)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).collect()
    want = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    start = 0
    for r, (has_id, doc_id, text) in zip(sorted(rows, key=lambda r: r.start), want, strict=True):
        ids = np.array([*library_ids("word_bpe_49k.json", text), 1], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc_id if has_id else None, start, len(ids), ids.tobytes())
        start += len(ids)
    token_files.write_token_files(docs.limit(0), read_tokenizer("word_bpe_49k.json"), str(tmp_path / "e"), end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_documents_of_the_tables(spark):
    folder = f"{data_dir()}/sf0.001"
    rows = {r.doc_id: r for r in queries.stored_token_ids(spark, folder).collect()}
    start = 0
    for d in sorted(queries.table(spark, folder, "documents").collect(), key=lambda d: d.doc_id):
        ids = np.array([*library_ids("word_bpe_49k.json", d.text), 1], "<u4")
        r = rows[d.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
