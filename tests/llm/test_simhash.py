"""SimHash fingerprints and links against a plain version."""

import random
from collections import defaultdict

import numpy as np
import xxhash

from conftest import data_dir
from headway.llm import queries, simhash
from odd import odd_docs


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(prints):
    """Smallest id reachable over links of 2 or fewer bits, by doc id."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 2 and component[j] < component[i]:
                    component[i] = component[j]
                    changed = True
    return component


def test_documents_of_the_tables(spark):
    folder = f"{data_dir()}/sf0.001"
    prints = {r.doc_id: plain_fingerprint(r.text) for r in queries.table(spark, folder, "documents").collect()}
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints and len(rows) == len(prints)
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints)


def test_odd_rows(spark):
    docs = odd_docs(spark)
    rows = simhash.near_duplicates(docs).collect()
    assert sorted(r.fingerprint for r in rows) == sorted(f"{plain_fingerprint(r.text):016x}" for r in docs.collect())
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {1}
    kept = simhash.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    # One row per component: rows under a shared id are told apart, repeated rows are not.
    prints = {i: plain_fingerprint(r.text) for i, r in enumerate(docs.collect())}
    left = [plain_fingerprint(r.text) for r in kept.collect()]
    assert len(left) == len(set(plain_components(prints).values())) and len(set(left)) == len(left)
    assert {"another text under the same id", "no id", "The cat sat on the mat."} <= {r.text for r in kept.collect()}
    assert simhash.keep_first_of_each(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_text_of_its_own_stays_whatever_shares_its_id(spark):
    # Made-up rows: id 2 has a copy of text 1 and a text of its own; a copy without an id goes.
    rows = [(1, "a b c d", 0), (2, "a b c d", 1), (2, "some other words here", 2), (None, "a b c d", 3), (None, "x y z", 4), (None, "x y z", 4)]
    kept = simhash.keep_first_of_each(spark.createDataFrame(rows, "doc_id long, text string, _of int")).collect()
    assert sorted(r._of for r in kept) == [0, 2, 4]


def linked(links, n):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(i) for i in range(n)]


def test_plane_comparison_finds_every_pair():
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = [rng.choice(seeds) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for _ in range(300)]
    group = sorted(rng.randrange(4) for _ in values)
    for radius in (0, 1, 2, 3, 5):
        found = {(int(i), int(i) + s) for at, s in simhash.close_pairs(np.array(values, np.uint64), np.array(group), radius) for i in at}
        want = {(i, j) for i in range(300) for j in range(i + 1, 300) if group[i] == group[j] and (values[i] ^ values[j]).bit_count() <= radius}
        assert found == want
        links = simhash.spanning_links(np.array(values, np.uint64), np.array(group), radius)
        assert len(links) < 300 and linked(links, 300) == linked(want, 300)


def test_large_groups_are_regrouped_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 5)
    rng = random.Random(2)
    values = sorted({(0x1234 << 48) ^ sum(1 << rng.randrange(40) for _ in range(rng.randrange(6))) for _ in range(250)})
    nodes = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    links = [(r.src, r.dst) for r in simhash.fingerprint_links(nodes, 2).collect()]
    want = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2]
    assert linked(links, len(values)) == linked(want, len(values))
