"""Like lines against a brute-force comparison of all pairs."""

import random

from conftest import data_dir
from headway.llm import queries
from headway.llm.line_dedup import drop_repeated_lines, probably_in
from odd import odd_docs
from test_simhash import linked


def plain_shingles(line):
    words = line.split(" ")
    if len(line) > 24 * len(words):
        return {line[i : i + 12] for i in range(max(1, len(line) - 11))}
    return {" ".join(words[i : i + 4])[: max(12, len(w))] for i, w in enumerate(words)}


def plain(rows):
    """Texts after removal, comparing every two lines."""
    places = [(i, p, x.strip(" ").lower()) for i, text in rows for p, x in enumerate((text or "").split("\n")) if x.strip(" ")]
    lines = sorted({x for _, _, x in places})
    sets = [plain_shingles(x) for x in lines]
    like = [(a, b) for a in range(len(lines)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    component = dict(zip(lines, linked(like, len(lines))))
    keep = {}
    for i, p, x in sorted(places):
        keep.setdefault(component[x], (i, p))
    gone = {(i, p) for i, p, x in places if keep[component[x]] != (i, p)}
    return {i: None if text is None else "\n".join(x for p, x in enumerate(text.split("\n")) if (i, p) not in gone) for i, text in rows}


def test_made_up_copies_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    seeds = [rng.choices(vocabulary, k=rng.randint(1, 60)) for _ in range(12)]

    def line():
        words = list(rng.choice(seeds)) if rng.random() < 0.8 else rng.choices(vocabulary, k=20)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    rows = [(i, "\n".join(line() if rng.random() < 0.9 else rng.choice(["", "  ", "---"]) for _ in range(rng.randint(1, 8)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == plain(rows)


def test_documents_of_the_tables(spark):
    folder = f"{data_dir()}/sf0.001"
    rows = [(r.doc_id, r.text) for r in queries.table(spark, folder, "documents").collect()]
    got = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, folder).collect()}
    want = plain(rows)
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_odd_rows(spark):
    docs = odd_docs(spark)
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert sum(r.text == "The cat sat on the mat." for r in got.collect()) == 2  # its row is there twice
    assert sum(r.text is None for r in got.collect()) == sum(r.text is None for r in docs.collect())
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_like_no_other_are_dropped_early(spark):
    lines = spark.range(-5000, 5000).selectExpr("xxhash64(id) AS id", "id AS line")
    kept = {r.line for r in probably_in(lines, lines.where("line % 100 = 0").select("id")).collect()}
    assert kept >= set(range(-5000, 5000, 100)) and len(kept) < 110
    assert probably_in(lines, lines.limit(0).select("id")).count() == 0
