"""The filter audit equals a plain simulation of every order, on odd rows too."""

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from headway.llm.filter_audit import audit_filters, counts
from odd import ODD_TEXTS, odd_docs

ORDERS = ["".join(p) for p in permutations("ABCDE")]
LABELS = "doc_id long, quality int, toxic int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_counts_of_the_byte_pass():
    texts = [t for t in ODD_TEXTS if t is not None] + ["É A#b A#b", " x", "\x1cy \x0bZ", "a\x85b"]
    for part in (pa.array(texts), pa.array(["left out", *texts]).slice(1), pa.array(texts, pa.large_string())):
        got = counts(part)
        want = [
            (len(words(t)), len(set(words(t))), len(re.findall("[A-Z]", t)), len(t), len(re.findall(r"[#$%&*|]", t))) for t in texts
        ]
        assert list(zip(*(got[k].tolist() for k in ("words", "distinct", "capitals", "points", "symbols")))) == want
    assert counts(pa.array([], pa.string()))["words"].tolist() == []


def simulated(docs, labels):
    """Apply the filters document by document, order by order."""
    first, marks = {}, {}
    for d in docs:
        if d.doc_id is not None:
            first[d.text or ""] = min(first.get(d.text or "", d.doc_id), d.doc_id)
    for r in (x for x in labels if x.doc_id is not None):
        good, toxic = marks.get(r.doc_id, (False, False))
        marks[r.doc_id] = (good or r.quality == 1, toxic or r.toxic == 1)
    want, shapley = {}, Counter()
    for d in docs:
        text = d.text or ""
        w = words(text)
        failed = {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": d.doc_id is not None and first[text] < d.doc_id,
        }
        good, toxic = marks.get(d.doc_id, (False, False))
        for order in ORDERS:
            gone = False
            for step, name in enumerate(order, 1):
                row = want.setdefault((d.lang or "", order, step), [0] * 6)
                if failed[name]:
                    row[2 if gone else 1] += 1
                    row[3] += sum(failed.values()) == 1
                    if not gone:
                        row[4] += good
                        row[5] += toxic
                        shapley[d.lang or "", name] += 1
                    gone = True
                elif not gone:
                    row[0] += 1
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_every_order_equals_a_simulation(spark):
    docs = odd_docs(spark)
    copies = docs.limit(0).unionByName(spark.createDataFrame(
        [(100 + i, "Made up copy " * 80, "de" if i % 3 else "en", "s", 0, "x") for i in range(12)], docs.schema))
    docs = docs.unionByName(copies)
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (3, 1, 1), (101, 1, None), (105, None, 1), (None, 1, 1)], LABELS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert got == simulated(docs.collect(), labels.collect())


def test_no_documents(spark):
    docs = odd_docs(spark)
    assert audit_filters(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0
    assert audit_filters(docs, spark.createDataFrame([], LABELS)).where("good_lost + toxic_lost > 0").count() == 0
