"""Language identification word by word, with a conditional random field.

Each word is described by its affixes, its character trigrams and the languages that a
lexicon knows it from; learned transitions say how readily a text switches language. A text
may mix languages: forward-backward gives every word a probability per language, and the
language with the most words wins.

The model is fitted on a bounded sample of labelled documents. As a document's label says
nothing of single words, switches are learned from sequences spliced from two documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from headway.llm.batches import slices, texts
from headway.llm.chain import WordScores, cut, fit, marginals, slots

UNKNOWN = "und"
SPLICE = 24  # words of each half of a training sequence


LONGEST = 40  # characters that are described together; scripts without spaces have no words of that length


def words_of(text: str) -> list[str]:
    """The words of a text but for numbers; what is longer than a word can be is cut into several."""
    return [w[i : i + LONGEST] for w in text.split() if not w.isdigit() for i in range(0, len(w), LONGEST)]


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, str]
    weights: np.ndarray = field(repr=False)
    transitions: np.ndarray = field(repr=False)


def describe(word: str, lexicon: dict[str, str]) -> list[str]:
    """Features of a word; one without letters has none but the constant."""
    w = "".join(filter(str.isalpha, word.lower()))
    if not w:
        return ["1"]
    padded = f"^{w}$"
    return ["1", "=" + lexicon.get(w, "?"), *("<" + w[:n] for n in (1, 2, 3)), *(">" + w[-n:] for n in (1, 2, 3)), *(padded[i : i + 3] for i in range(len(padded) - 2))]


def train(labelled: DataFrame, per_language: int = 250, per_document: int = 6) -> LanguageModel | None:
    """Fit a model on up to ``per_language`` documents of each language; None without any.

    Up to ``per_document`` stretches of 24 words are taken from the start of each, which bounds
    the sample; its words' languages are counted over the whole documents.

    The documents are those with the smallest hash of id and text, so the same table gives
    the same model. ``labelled`` has doc_id, text and lang; rows without text or lang are skipped.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    total = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not total:
        return None
    # Only about twice the wanted documents of each language take part in the ranking.
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)).alias("draw")
    most = F.create_map(*[F.lit(x) for lang, n in total.items() for x in (lang, int(min(1, (2 * per_language + 20) / n) * (1 << 30)))])
    near = known.select("*", draw).where(F.col("draw") <= most[F.col("lang")])
    rank = F.row_number().over(W.partitionBy("lang").orderBy("draw", "text"))
    chosen = near.select("lang", "text", "draw", rank.alias("rank")).where(F.col("rank") <= per_language).orderBy("lang", "draw", "text").collect()

    languages = sorted(total)
    seen: dict[str, Counter] = defaultdict(Counter)
    pieces = []
    for r in chosen:
        words = words_of(r.text)
        for w in words:
            seen["".join(filter(str.isalpha, w.lower()))][r.lang] += 1
        pieces += [(languages.index(r.lang), words[k : k + SPLICE]) for k in range(0, min(len(words), per_document * SPLICE), SPLICE)]
    lexicon = {w: c.most_common(1)[0][0] for w, c in seen.items() if w and c.total() >= 5 and c.most_common(1)[0][1] >= 0.8 * c.total()}
    if not pieces:
        return None
    mixed = np.random.default_rng(0).permutation(len(pieces))
    words, labels, lengths = [], [], []
    for i, j in enumerate(mixed):  # every piece is followed by one of its own language or any other
        halves = [pieces[i], pieces[i] if i % 2 else pieces[j]]
        lengths.append(sum(len(ws) for _, ws in halves))
        for label, ws in halves:
            words += ws
            labels += [label] * len(ws)
    each = {w: slots(describe(w, lexicon)) for w in set(words)}
    weights, transitions = fit([each[w] for w in words], np.array(labels), np.array(lengths), len(languages))
    return LanguageModel(languages, lexicon, weights.astype(np.float32), transitions)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document row: doc_id, lang_pred, and score, the mean probability of that language over the words.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything
    without a model. Only the text is looked at.
    """
    languages = pa.array([*(model.languages if model else []), UNKNOWN])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(lambda w: describe(w, model.lexicon), model.weights) if model else None
        for batch in slices(batches, max_bytes=8 << 20):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            letters = np.array([any(map(str.isalpha, "".join(t))) for t in words])
            best, score = np.full(len(words), len(languages) - 1), np.zeros(len(words))
            if scores is not None and letters.any():
                length = np.array([len(t) for t in words])
                p, _ = marginals(scores.scores(words), cut(length), model.transitions.astype(np.float32))
                ends = np.cumsum(length)
                sums = np.array([p[e - n : e].mean(axis=0) for e, n in zip(ends[letters], length[letters])])
                best[letters], score[letters] = sums.argmax(axis=1), np.minimum(1, sums.max(axis=1))
            yield pa.record_batch([batch.column("doc_id"), languages.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
