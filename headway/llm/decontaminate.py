"""Benchmark passages in the corpus, found by latent semantic retrieval.

Benchmark passages become TF-IDF vectors whose word weights come from all documents. A
randomised SVD turns them into a latent space with a dimension for each piece of a passage, so
cosines are in effect those of the vectors themselves. Every stretch of every document is
projected into it and compared with the passages by cosine; what comes near is a candidate.
Candidates are then checked word by word: the longest common subsequence of the passage and
the text around, over words that are not common everywhere, must cover most of the passage.
A looser match (a paraphrase) also counts if it gives away the answer, the passage's last
sentence, in full.

A passage copied all over the corpus makes its own words common. Passages with few other words
are therefore searched and checked by all their words.

The benchmark is taken in blocks of bounded size, and each block is searched in all
documents; the documents are never shuffled. Their words are looked up once per block and
stored as numbers, from which word weights and candidates are computed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import binary_array, content_key, free_names, slices
from headway.session import fresh_dir

BLOCK_PASSAGES = 256
STEP = 32  # words; a stretch is two steps long and starts at every step
PIECE = 48  # words of a passage that are searched as one
LEAST_STEPS = 1000  # in fewer steps of text, a word's share is taken of this many
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
TO_SPACE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
MATCHES = "doc_id long, content long, item_id long, common double, answer boolean"


@dataclass(frozen=True)
class Matching:
    """Limits of a match. Words in over ``max_share`` of all steps of text say nothing, unless
    a passage could be copied without any other word.

    min_cosine and min_overlap (of the passage's weight) make a candidate; ``exact`` is the
    share of the passage's words found in order that proves a copy, ``paraphrase`` the share
    that does so together with the answer."""

    max_share: float = 0.01
    min_cosine: float = 0.2
    min_overlap: float = 0.35
    exact: float = 0.75
    paraphrase: float = 0.6


def words_of(text: str) -> list[bytes]:
    """Words in lower case, parted by white space and ASCII punctuation."""
    return text.lower().encode().translate(TO_SPACE).split()


def answer_of(text: str) -> str:
    """The last sentence or line."""
    return re.split(r"[.?!:]\s+|\n", text.strip())[-1] if text else ""


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; a bit of one wide integer per element of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        if hit := free & where.get(x, 0):
            free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


def word_numbers(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document as numbers of the vocabulary (32-bit; -1 for other words), stored."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            flat = np.fromiter((n for w in words for n in map(vocabulary.get, w, repeat(-1))), "<i4")
            ends = 4 * np.cumsum([len(w) for w in words])
            yield pa.record_batch([batch.column("doc_id"), batch.column("content"), binary_array(flat.tobytes(), ends.tolist())], ["doc_id", "content", "numbers"])

    path = fresh_dir(docs.sparkSession, "word-numbers")
    plain = docs.select("doc_id", content_key().alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    plain.mapInArrow(number, "doc_id long, content long, numbers binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of a batch, the step each lies in, and where each document begins; a free step parts documents."""
    each = [np.frombuffer(x, "<i4") for x in batch.column("numbers").to_pylist()]
    lengths = np.array([len(x) for x in each])
    begins = np.cumsum(lengths) - lengths
    first = np.cumsum(lengths // STEP + 2) - (lengths // STEP + 2)
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    return np.concatenate(each), np.repeat(first, lengths) + place // STEP, np.append(begins, lengths.sum())


def step_shares(numbered: DataFrame, size: int) -> np.ndarray:
    """For each word of the vocabulary, the share of all steps of text that hold it; one that none holds counts as held once."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(size, np.int64), 0
        for batch in slices(batches, "numbers"):
            number, step, _ = steps(batch)
            total += len(np.unique(step))
            known = number >= 0
            held += np.bincount(np.unique(step[known] * size + number[known]) % size, minlength=size)
        yield pa.record_batch([pa.array(np.append(np.flatnonzero(held), -1)), pa.array(np.append(held[held > 0], total))], ["word", "n"])

    found = {r.word: r.n for r in numbered.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return np.array([found.get(i, 1) for i in range(size)]) / max(LEAST_STEPS, found.get(-1, 0))


def latent_space(a: np.ndarray, rank: int, rounds: int = 2, seed: int = 0) -> np.ndarray:
    """Right singular vectors of ``a`` (words x rank) by randomised SVD with power iterations."""
    sketch = np.random.default_rng(seed).normal(size=(a.shape[1], min(rank, *a.shape)))
    for _ in range(rounds):
        sketch = np.linalg.qr(a.T @ (a @ sketch))[0]
    _, strength, rotation = np.linalg.svd(a @ sketch, full_matrices=False)
    return sketch @ rotation[strength > 1e-6 * strength.max(initial=0)].T


@dataclass(frozen=True)
class View:
    """Passages as some of their words show them: which words count, and the latent space of these."""

    counts: np.ndarray  # by word; the last entry is for -1, other words
    project: np.ndarray
    passages: np.ndarray  # a row per piece
    owner: np.ndarray  # the passage of each piece


def view(items: list[tuple[int, list[int], list[int]]], chosen: np.ndarray, weight: np.ndarray) -> View:
    """The chosen passages by the words that have a weight."""
    pieces = [(i, items[i][1][k : k + PIECE]) for i in chosen for k in range(0, max(1, len(items[i][1]) - PIECE // 2), PIECE)]
    held = np.unique([x for i in chosen for x in items[i][1] + items[i][2]])
    counts = np.append(np.isin(np.arange(len(weight)), held) & (weight > 0), False)
    a = np.array([np.bincount(p, minlength=len(weight)) * weight for _, p in pieces])
    space = latent_space(a, len(a))
    project = np.vstack([weight[:, None] * space, np.zeros(space.shape[1])])
    return View(counts, project.astype(np.float32), (a @ space).astype(np.float32), np.array([i for i, _ in pieces]))


def views(items: list[tuple[int, list[int], list[int]]], share: np.ndarray, rules: Matching) -> list[View]:
    """Passages by their telling words, and by all words those that a copy could match without a telling one."""
    telling = share <= rules.max_share
    n, length = np.array([(telling[words].sum(), len(words)) for _, words, _ in items]).T
    by_all = (n < 5) | (n <= (1 - rules.paraphrase) * length)
    # By all words, rare ones weigh little more than others: they may be what the copies changed.
    weights = np.where(telling, -np.log(share), 0), 1 - np.log(np.maximum(share, 10 * rules.max_share))
    return [view(items, np.flatnonzero(chosen), weight) for chosen, weight in zip((n >= 5, by_all), weights) if chosen.any()]


def search(numbered: DataFrame, items: list[tuple[int, list[int], list[int]]], share: np.ndarray, rules: Matching) -> DataFrame:
    """Matches of a block of passages (id, words, words of the answer) in all documents."""
    seen = views(items, share, rules)

    def judge(text: np.ndarray, item: tuple[int, list[int], list[int]], counts: np.ndarray) -> tuple[float, bool]:
        around = text[counts[text]].tolist()
        passage, answer = ([x for x in words if counts[x]] for words in item[1:])
        return common_length(passage, around) / len(passage), bool(answer) and common_length(answer, around) == len(answer)

    def near_passages(v: View, number: np.ndarray, step: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where a stretch begins that comes near a passage, and which."""
        at = np.flatnonzero(v.counts[number])
        if not len(at):
            return
        first = np.flatnonzero(np.diff(step[at], prepend=-1))
        part = np.add.reduceat(v.project[number[at]], first, axis=0)
        follows = np.flatnonzero(np.diff(step[at][first]) == 1)
        stretch = part.copy()
        stretch[follows] += part[follows + 1]
        near = stretch @ v.passages.T
        norms = np.maximum(np.linalg.norm(v.passages, axis=1), 1e-9)
        length = np.maximum(np.linalg.norm(stretch, axis=1), 1e-9)
        close = (near >= rules.min_overlap * norms**2) & (near >= rules.min_cosine * norms * length[:, None])
        for row, piece in zip(*np.nonzero(close)):
            yield at[first[row]], v.owner[piece]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "numbers", 1 << 20):
            number, step, begins = steps(batch)
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for v in seen:
                for place, i in near_passages(v, number, step):
                    doc = int(np.searchsorted(begins, place, "right")) - 1
                    reach = STEP + len(items[i][1])
                    text = number[max(begins[doc], place - reach) : min(begins[doc + 1], place + STEP + reach)]
                    common, answer = judge(text, items[i], v.counts)
                    if common >= (rules.paraphrase if answer else rules.exact):
                        best[doc, i] = max(best.get((doc, i), (0.0, False)), (common, answer))
            hits = [(doc, items[i][0], common, answer) for (doc, i), (common, answer) in best.items()]
            if hits:
                docs, ids, common, answer = zip(*hits)
                keys = [batch.column(c).take(pa.array(docs, pa.int64())) for c in ("doc_id", "content")]
                yield pa.record_batch([*keys, pa.array(ids, pa.int64()), pa.array(common), pa.array(answer)], ["doc_id", "content", "item_id", "common", "answer"])

    return numbered.mapInArrow(find, MATCHES)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: Matching = Matching()) -> DataFrame:
    """A row per document row and benchmark item that it holds.

    Columns: doc_id, content (tells apart texts that share an id), item_id, common (share of
    the passage's words found in order) and answer (its last sentence is there in full).
    Null or empty texts match nothing, on either side; repeated benchmark rows count once.
    """
    spark = docs.sparkSession
    passages = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-passages.count() // BLOCK_PASSAGES)
    stored = fresh_dir(spark, "benchmark")
    passages.repartition(max(1, blocks), "item_id", "text").write.parquet(stored)
    result = spark.createDataFrame([], MATCHES)
    held: list = []
    for row in [*spark.read.parquet(stored).toLocalIterator(), None]:
        if row:
            held.append((row.item_id, words_of(row.text), words_of(answer_of(row.text))))
        if held and (row is None or len(held) == BLOCK_PASSAGES):
            vocabulary: dict[bytes, int] = {}
            items = [(i, *([vocabulary.setdefault(w, len(vocabulary)) for w in part] for part in both)) for i, *both in held if both[0]]
            held = []
            if items:
                numbered = word_numbers(docs, vocabulary)
                result = result.unionByName(search(numbered, items, step_shares(numbered, len(vocabulary)), rules))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rules: Matching = Matching()) -> DataFrame:
    """The documents that hold no benchmark item; a document that holds one goes as a whole."""
    path = fresh_dir(docs.sparkSession, "leaks")
    of, content = free_names(docs, "_id", "_content")
    find_leaks(docs, benchmark, rules).select(F.col("doc_id").alias(of), F.col("content").alias(content)).distinct().write.parquet(path)
    leaks = docs.sparkSession.read.parquet(path).hint("shuffle_hash")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col(of)) & (content_key() == F.col(content)), "left_anti")
