"""The random fields: exact inference, held-out accuracy, and the operators built on them."""

import hashlib
import itertools
import re

import numpy as np

from conftest import data_dir
from headway.llm import language, queries, secret_scan
from headway.llm.chain import best_labels, cut, marginals
from odd import odd_docs


def test_inference_matches_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 4])
    scores, t = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(3, 3))
    p, _ = marginals(scores, lengths, t)
    best = best_labels(scores, lengths, t)
    for end, n in zip(np.cumsum(lengths), lengths):
        s = scores[end - n : end]
        paths = list(itertools.product(range(3), repeat=int(n)))
        value = [sum(s[i, y] for i, y in enumerate(path)) + sum(t[a, b] for a, b in itertools.pairwise(path)) for path in paths]
        weight = np.exp(value) / np.exp(value).sum()
        want = np.array([[sum(w for w, path in zip(weight, paths) if path[i] == y) for y in range(3)] for i in range(n)])
        assert np.allclose(p[end - n : end], want) and tuple(best[end - n : end]) == paths[int(np.argmax(value))]
    assert cut(np.array([0, 5, 10, 11]), 5).tolist() == [5, 5, 5, 5, 5, 1]


def test_held_out_languages(spark):
    folder = f"{data_dir()}/sf0.01"
    lang = {r.doc_id: r.lang for r in queries.table(spark, folder, "documents").collect()}
    rows = [r for r in queries.document_languages(spark, folder).collect()]
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(lang) and len(held_out) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == lang[r.doc_id] for r in held_out) > 0.97 * len(held_out)


def test_languages_of_odd_rows(spark):
    docs = odd_docs(spark)
    model = language.train(docs)
    rows = language.identify(docs, model).collect()
    assert len(rows) == docs.count() and {r.lang_pred for r in rows} == {"en", "und"}
    assert all(r.lang_pred == "und" for r in rows if r.doc_id in (1, 2, 4))
    assert language.train(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_base_secrets(spark):
    folder = f"{data_dir()}/sf0.01"
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    text = {r.doc_id: r.text for r in queries.table(spark, folder, "documents").collect()}
    rows = queries.document_secrets(spark, folder).collect()
    assert len(rows) == len(text) and sum(r.n_assign for r in rows)
    for r in rows:
        t = text[r.doc_id]
        a = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        b = [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        c = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        spans = [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(a + b + c)]
        assert (r.n_assign, r.n_access, r.n_hex) == (len(a), len(b), len(c))
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(filter(None, spans)) <= set(r.spans.split(","))


def test_field_finds_secrets_without_a_known_name(spark):
    # All credentials here are made up for the test.
    value = lambda i: hashlib.sha256(str(i).encode()).hexdigest().upper()[:28] + "x" * (i % 2)
    prose = "the cat sat on the mat and looked at 42 birds in 1999"
    taught = spark.createDataFrame([(i, f'{prose} password = "{value(i)}" {prose}' if i % 2 else prose) for i in range(400)], "doc_id long, text string")
    model = secret_scan.train(taught)
    unseen = f'{prose} credential = "{value(1001)}" {prose}'
    docs = spark.createDataFrame([(1, unseen), (2, prose), (3, None), (4, "")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_scan.scan(docs, model).collect()}
    at = unseen.index(value(1001))
    assert spans == {1: f"tagged:{at}:{at + len(value(1001))}", 2: "", 3: "", 4: ""}
    odd = odd_docs(spark)
    assert secret_scan.scan(odd, model).count() == odd.count() and secret_scan.train(odd) is None


def test_all_of_a_text_without_spaces_is_read(spark):
    """Made-up texts: underscores for the first 41 characters, then words of one language joined by them."""
    german, english = "der Hund und die Katze sind nicht im Haus", "the dog and the cat are not in the house"
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(german, "de"), (english, "en")] * 30)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    joined = [(i, "_" * 41 + t.replace(" ", "_")) for i, t in enumerate((german, english))]
    got = language.identify(spark.createDataFrame(joined, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["de", "en"]


def test_the_field_is_taught_by_rare_secrets(spark):
    """One made-up key among 8,000 documents, of which 3,000 are looked at."""
    docs = spark.range(8000).selectExpr("id doc_id", "if(id = 7001, 'token = \"aB3xK9mQ2vL7\" in settings', 'plain words only') text")
    assert secret_scan.train(docs) is not None
