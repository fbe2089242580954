"""Encoding, packing and counting against the tokenizer libraries themselves."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from conftest import data_dir
from headway.llm import queries
from headway.llm.packing import pack_documents, piece_lengths, write_buckets
from headway.llm.token_counts import count_tokens, read_cache
from headway.llm.tokens import Encoder, encoder, read_tokenizer
from odd import odd_docs


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_is_the_librarys(name):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    e = encoder(read_tokenizer(name))
    assert e._words is not None

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "The", "'s", "é", "é", "́", "Σ", "12", "!?", ",", ".", "Ab", "<|endoftext|>", " ", "\x1c", "漢"]), max_size=12).map("".join))
    def check(text):
        assert np.frombuffer(e.encode(text), "<u4").tolist() == t.encode(text, add_special_tokens=False).ids

    check()


def test_words_are_put_together_from_known_letters(monkeypatch):
    e = Encoder(read_tokenizer("word_bpe_49k.json"))
    asked, whole = [], e._words.encode
    monkeypatch.setattr(e._words, "encode", lambda text: asked.append(text) or whole(text))
    text = "Déjà déjà, DÉJÀ$$ (déjà) déjà's"
    assert np.frombuffer(e.encode(text), "<u4").tolist() == library_ids("word_bpe_49k.json", text)
    assert set(asked) == {",", "$$", "(déjà)", "'s"}


def test_sentencepiece_files_are_encoded_too():
    assert len(encoder(read_tokenizer("piece_bpe_32k.model")).encode("The cat sat on the mat.")) > 0


def test_piece_lengths_add_up():
    for n in range(1, 5000, 7):
        p = piece_lengths(n, 1024)
        assert sum(p) == n and p == sorted(p, reverse=True) and all(x & (x - 1) == 0 and x <= 1024 for x in p)


def test_pieces_rebuild_every_document(spark, tmp_path):
    docs = odd_docs(spark)
    rows = pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    got = Counter()
    by_start = sorted((r for r in rows), key=lambda r: r.sequence_id)
    ids = []
    for r in by_start:  # pieces of a document follow each other
        assert r.start == len(ids) and r.length == len(r.ids) // 4 == 1 << r.bucket
        ids += np.frombuffer(bytes(r.ids), "<u4").tolist()
        if len(ids) == r.doc_tokens:
            got[(r.doc_id, tuple(ids))] += 1
            ids = []
    want = Counter((r.doc_id, (*library_ids("byte_bpe_50k.json", r.text), 0)) for r in docs.collect())
    assert got == want
    write_buckets(pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), longest=64), str(tmp_path / "b"))
    assert spark.read.parquet(str(tmp_path / "b")).count() == len(rows)


def test_sequences_of_the_tables(spark):
    folder = f"{data_dir()}/sf0.001"
    text = {r.doc_id: r.text for r in queries.table(spark, folder, "documents").collect()}
    pieces = defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
    for doc_id, t in text.items():
        ids = np.array([*library_ids("byte_bpe_50k.json", t), 0], "<u4")
        p = sorted(pieces[doc_id], key=lambda r: r.start)
        assert sum(r.length for r in p) == len(ids) == p[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in p)


def test_counts_come_from_the_cache(spark, tmp_path):
    docs = odd_docs(spark)
    path, tok = str(tmp_path / "cache"), read_tokenizer("byte_bpe_50k.json")
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library_ids("byte_bpe_50k.json", r.text))) for r in docs.collect())
    for _ in range(2):
        rows = count_tokens(docs, tok, path).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == want
        assert all(r.over_limit == (r.n_tokens > 512) for r in rows)
        # The second run finds every content in the cache and encodes none. One row of the
        # documents is repeated whole, so its text was stored twice.
        assert read_cache(spark, path).count() - 1 == len({r.text or "" for r in docs.collect()})
    count_tokens(docs, read_tokenizer("word_bpe_49k.json"), path)
    assert read_cache(spark, path).select("tokenizer").distinct().count() == 2
    assert count_tokens(docs.limit(0), tok, path).count() == 0
