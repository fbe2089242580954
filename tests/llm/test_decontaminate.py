"""Benchmark passages planted in made-up documents, whole and paraphrased."""

import random
import re

from conftest import data_dir
from headway.llm import queries
from headway.llm.decontaminate import common_length, drop_contaminated, find_leaks
from odd import odd_docs


def test_common_length_matches_the_table_method():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
            row = new
        assert common_length(a, b) == row[-1]


def test_copies_of_the_tables_are_found(spark):
    folder = f"{data_dir()}/sf0.01"
    norm = lambda x: " ".join(re.findall(r"\w+", x.lower()))
    docs = {r.doc_id: norm(r.text) for r in queries.table(spark, folder, "documents").collect()}
    items = {r.item_id: norm(r.text) for r in queries.table(spark, folder, "benchmark").collect()}
    want = {(i, j) for i, text in docs.items() for j, item in items.items() if item in text}
    assert want and {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()} == want


def test_paraphrases_odd_rows_and_blocks(spark, monkeypatch):
    monkeypatch.setattr("headway.llm.decontaminate.BLOCK_PASSAGES", 7)
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    common = ["the", "of", "and", "to"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else word() for _ in range(n))
    items = [(i, f"{prose(30)}? {prose(6)}") for i in range(20)]
    docs = [(i, f"{prose(rng.randrange(200))} {prose(100)}") for i in range(200)]
    changed = items[3][1].split()
    for k in range(2, 26, 6):  # some words replaced, the answer whole
        changed[k] = word()
    docs += [(900, f"{prose(333)} {items[5][1].upper()} {prose(50)}"), (901, f"{prose(70)} {' '.join(changed)}")]
    documents = spark.createDataFrame(docs, "doc_id long, text string").unionByName(odd_docs(spark).select("doc_id", "text"))
    benchmark = spark.createDataFrame([*items, items[0], (50, None), (51, ""), (None, word())], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == {(900, 5), (901, 3)}
    assert drop_contaminated(documents, benchmark).count() == documents.count() - 2
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_passages_copied_all_over_the_corpus(spark):
    # Made-up texts: a third of the documents hold one passage, half of these with the same words changed.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    common = ["the", "of", "and", "to"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else word() for _ in range(n))
    items = [(i, f"{prose(30)}? {prose(6)}") for i in range(5)]
    changed = items[0][1].split()
    for k in range(2, 28, 4):
        changed[k] = word()
    held = {0: items[0][1], 3: " ".join(changed)}
    docs = [(i, f"{prose(rng.randrange(60))} {held.get(i % 6, '')} {prose(60)}") for i in range(600)]
    docs[1] = (1, f"{prose(40)} {items[2][1]}")
    want = {(i, 0) for i in range(0, 600, 3)} | {(1, 2)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for n in (600, 10, 1):  # few and short documents too
        found = find_leaks(spark.createDataFrame(docs[:n], "doc_id long, text string"), benchmark).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(x for x in want if x[0] < n)
    only_changed = spark.createDataFrame([d for d in docs if d[0] % 6 == 3], "doc_id long, text string")
    assert find_leaks(only_changed, benchmark).count() == 100


def test_a_longer_stretch_without_the_answer_hides_no_paraphrase(spark):
    # Made-up words: 40 of a passage, the last 10 its answer.
    own, filler = ([f"{kind}{k}" for k in range(n)] for kind, n in (("own", 40), ("filler", 300)))
    without = own[:28] + filler[:12]  # 70 % of the words
    paraphrase = filler[12:26] + own[14:]  # 65 %, with the answer
    text = " ".join([*without, *filler[26:], *paraphrase])
    docs = spark.createDataFrame([(1, text), (2, " ".join(without)), (3, " ".join(paraphrase))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, f"{' '.join(own[:30])}? {' '.join(own[30:])}")], "item_id long, text string")
    assert sorted((r.doc_id, r.common, r.answer) for r in find_leaks(docs, benchmark).collect()) == [(1, 0.65, True), (3, 0.65, True)]
