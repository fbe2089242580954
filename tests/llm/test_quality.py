"""Text statistics against plain counting, and boilerplate across documents."""

import re
from collections import Counter

from conftest import data_dir
from headway.llm import queries
from headway.llm.quality import QualityRules, apply_rules, judge_documents
from odd import odd_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    for docs in (queries.table(spark, f"{data_dir()}/sf0.01", "documents"), odd_docs(spark)):
        rows = judge_documents(docs).collect()
        got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
        want = Counter()
        for r in docs.collect():
            p = plain(r.text)
            want[(r.doc_id, *p, p[0] < 10 or 100 * p[4] > 20 * p[0])] += 1
        assert got == want
        assert all(r.kept is False or not r.base_failed for r in rows)


def test_boilerplate_goes_but_its_first_holder_keeps_it(spark):
    # Made-up documents: a notice on every page of host a, its own words on most.
    own = " ".join(f"ownword{k}" for k in range(20))
    notice = " ".join(f"notice{k}" for k in range(15))
    rows = [(i, f"{own} {i}\n {notice.upper()}" if i % 5 else f"{notice}\nfew words {i}", "en", "a" if i < 20 else None, 0) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    rules = QualityRules(min_line_documents=10, max_line_share=0.5)
    kept = {r.doc_id: r for r in apply_rules(docs, rules).collect()}
    assert set(kept) == {i for i in range(25) if i % 5 or i == 0 or i >= 20}
    assert kept[0].text == rows[0][1] and kept[3].text == f"{own} 3" and kept[3].n_chars == len(kept[3].text)
    assert kept[21].text == rows[21][1]  # few documents of that host
    assert apply_rules(docs.limit(0), rules).count() == 0


def test_default_rules_clean_hosts_of_every_size(spark):
    # Made-up documents: each host has a notice on every page and a line that two pages share.
    own = lambda host, i: " ".join(f"{host}{i}word{k}" for k in range(20))
    rows = [(1000 * n + i, f"{own(n, i)}\nshared {i // 2}\nAll rights reserved", "en", f"host{n}", 0) for n in (4, 30, 200) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in apply_rules(docs).collect()}
    assert kept == {i: text if i % 1000 == 0 else text.removesuffix("\nAll rights reserved") for i, text, *_ in rows}


def test_odd_rows_pass_through(spark):
    docs = odd_docs(spark)
    assert apply_rules(docs, QualityRules(min_words=0, max_repeat_percent=100)).count() == docs.count()
