"""Alignment of two tokenizers equals comparing all their tokens' byte ranges."""

import hashlib
import re
from collections import Counter

from headway.llm.alignment import align_documents, byte_level
from headway.llm.tokens import read_tokenizer
from odd import odd_docs


def spans(tokens):
    """(start, end, id) of tokens given as (id, bytes)."""
    out, at = [], 0
    for i, data in tokens:
        out.append((at, at + len(data), i))
        at += len(data)
    return out


def brute_force(docs):
    import os

    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    level = byte_level()
    found, counts = [], Counter()
    for d in docs:
        a = [(i, bytes(level[c] for c in first.id_to_token(i))) for i in first.encode(" " + (d.text or ""), add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(d.text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not d.text or any(b"".join(x[1] for x in t) != (" " + d.text).encode() for t in (a, b)):
            found.append((d.doc_id, [], [], [], []))
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [[",".join(str(i) for s, e, i in t if low <= s and e <= high) for t in (a, b)] for low, high in zip([0, *cuts], cuts)]
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        found.append((d.doc_id, a, b, groups, links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return sorted((
        (i, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "")
        for i, a, b, groups, links in found
    ), key=repr)


def test_alignment_of_odd_texts(spark):
    docs = odd_docs(spark)
    # Texts of 5,000 words and more would take the comparison of all pairs too long.
    docs = docs.where("text is null or length(text) < 5000")
    more = ["a▁b is not given back", "<s> and </s> and <unk>", "two  spaces, three   here ", "\n\nlines\n of text\t", "naïve café 🙂 x", "The cat sat on the mat."]
    docs = docs.unionByName(spark.createDataFrame([(200 + i, t, "en", "s", 0, "x") for i, t in enumerate(more * 3)], docs.schema))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = align_documents(docs, read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model"))
    assert sorted((tuple(r) for r in got.select(*columns).collect()), key=repr) == brute_force(docs.collect())
    none = align_documents(docs.limit(0), read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model"))
    assert none.count() == 0
