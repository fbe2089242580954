"""Where two tokenizers agree: aligned groups of tokens, and how usual their links are.

Texts are shuffled by their full text, so each distinct one is tokenized and aligned once,
however many documents hold it. Within texts the same words come again and again, so they are
cut where no token of either vocabulary can cross, and each such stretch is aligned once per
worker and looked up afterwards.

A link joins two tokens whose bytes overlap. Counts of linked id pairs are gathered per block
of texts and added up over the corpus; each block then gets back the counts of its own pairs
only. So neither the pairs of a text nor a table of all pairs ever travels as a whole.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.llm.tokens import TokenizerFile
from headway.session import fresh_dir

CACHED = 600_000  # stretches remembered per worker before it starts anew
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_level() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, other bytes for those from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def byte_tokenizer(file: TokenizerFile) -> Callable[[str], list[tuple[int, bytes]]]:
    """Ids and bytes of a byte-level BPE file; the strings of special tokens are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file.data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    value = byte_level()
    known = {i: bytes(map(value.__getitem__, token)) for token, i in json.loads(file.data)["model"]["vocab"].items() if set(token) <= value.keys()}
    return lambda text: [(i, known[i]) for i in tokenizer.encode(text, add_special_tokens=False).ids]


def piece_tokenizer(file: TokenizerFile) -> tuple[Callable[[str], list[tuple[int, bytes]]], re.Pattern]:
    """Ids and bytes of a sentencepiece file, for texts without the space before them, and where to cut texts.

    Both tokenizers start anew at a single space between words, at a line break between words
    and after it, and where a mark follows a letter. Letters that some piece holds with a mark
    after them are excepted.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=file.data)
    written = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    if any("▁" in p.lstrip("▁") or "\n" in p for p in written):
        raise ValueError(f"{file.name} has pieces that cross words")
    joined = "".join(sorted({c for p in written for c in re.findall(r"([^\W\d_])(?=[^\w\s▁])", p)}))
    cuts = re.compile(rf"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)|(?<=[^\W\d_{re.escape(joined)}])(?=[^\w\s])")
    before = pieces.encode("\n")
    known = [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    ]

    def encode(text: str) -> list[tuple[int, bytes]]:
        # The file's own space is wanted only where the text has one.
        ids = pieces.encode(text[1:]) if text[0] == " " else pieces.encode("\n" + text)[len(before):]
        return [(i, known[i]) for i in ids]

    return encode, cuts


def align(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[str, int, list[tuple[int, int]]]:
    """The groups as text, their number, and the linked id pairs, for tokens of equal bytes."""
    groups, links = [], []
    i = j = from_i = from_j = 0
    end_a, end_b = len(a[0][1]), len(b[0][1])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        both = end_a == end_b
        i, j = i + step_a, j + step_b
        if both:
            groups.append(",".join(str(t[0]) for t in a[from_i:i]) + "|" + ",".join(str(t[0]) for t in b[from_j:j]))
            from_i, from_j = i, j
            if i == len(a):
                return ";".join(groups), len(groups), links
        if step_a:
            end_a += len(a[i][1])
        if step_b:
            end_b += len(b[j][1])


class Stretches(dict):
    """Number of each stretch of text met so far; its alignment lies in columns under that number.

    A stretch whose tokens don't give its bytes back has the number -1.
    """

    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        super().__init__()
        self.a = byte_tokenizer(a)
        self.b, self.cuts = piece_tokenizer(b)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.measures = array("q")  # tokens, tokens, groups and links of each
        self.links = array("q")  # of all, one after the other
        self.ends = array("q", [0])

    def __missing__(self, text: str) -> int:
        a, b = self.a(text), self.b(text)
        number = -1
        if b"".join([t[1] for t in a]) == b"".join([t[1] for t in b]) == text.encode():
            groups, n, links = align(a, b)
            number = len(self.groups)
            self.groups.append(groups)
            self.measures.extend((len(a), len(b), n, len(links)))
            self.links.extend([(x << 32) + y for x, y in links])
            self.ends.append(len(self.links))
        self[text] = number
        return number


_stretches: dict[tuple[str, str], Stretches] = {}


def stretches(a: TokenizerFile, b: TokenizerFile) -> Stretches:
    """The worker's memory for two files; it serves all tasks of the worker."""
    key = (a.digest, b.digest)
    if key not in _stretches:
        _stretches.clear()
        _stretches[key] = Stretches(a, b)
    return _stretches[key]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


ALIGNED = (
    "block string, key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, positions binary, times binary, "
    "pairs array<long>, totals array<long>"
)
ALIGNED_NAMES = [column.split()[0] for column in ALIGNED.split(", ")]


def align_texts(a: TokenizerFile, b: TokenizerFile) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Align batches of distinct texts, with the number of documents (``copies``) of each.

    Every batch becomes a block: a row per text, with the places of its pairs in the block's
    list and how often it has each, and a last row with that list and the documents' links.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8 << 20):
            memory = stretches(a, b)
            if len(memory) > CACHED:
                memory.reset()
            rows, found = [], []
            for text in batch.column("text").to_pylist():
                numbers = list(map(memory.__getitem__, memory.cuts.split(" " + text))) if text else []
                if -1 in numbers:
                    numbers = []
                found.append(numbers)
                groups = ";".join(map(memory.groups.__getitem__, numbers))
                rows.append(hashlib.sha256(groups.encode()).hexdigest() if numbers else "")
            sizes = np.array(list(map(len, found)), np.int64)
            flat = np.fromiter((n for numbers in found for n in numbers), np.int64, sizes.sum())
            used, flat = np.unique(flat, return_inverse=True)
            text_of = np.repeat(np.arange(len(found)), sizes)
            measures = np.array(memory.measures, np.int64).reshape(-1, 4)[used]
            sums = [np.bincount(text_of, measures[flat, i], len(found)).astype(np.int64) for i in range(4)]
            # Links of each stretch in one column, as places in the block's sorted list of pairs.
            ends, lengths = np.array(memory.ends, np.int64), measures[:, 3]
            pairs, places = np.unique(np.array(memory.links, np.int64)[spread(ends[used], lengths)], return_inverse=True)
            starts = np.cumsum(lengths) - lengths
            place = places[spread(starts[flat], lengths[flat])]
            owner = np.repeat(text_of, lengths[flat])
            both, times = np.unique(owner * max(1, len(pairs)) + place, return_counts=True)
            owner, place = both // max(1, len(pairs)), both % max(1, len(pairs))
            copies = np.asarray(batch.column("copies"))
            totals = np.bincount(place, times * copies[owner], len(pairs)).astype(np.int64)
            cuts = np.searchsorted(owner, np.arange(len(found) + 1)).tolist()
            place, times = place.astype("<u4"), np.minimum(times, 0xFFFFFFFF).astype("<u4")
            n, block = len(found), uuid.uuid4().hex
            columns = [
                pa.array([block] * (n + 1)), pa.array([*batch.column("key").to_pylist(), None], pa.binary()),
                *(pa.array([*s.tolist(), None], pa.int64()) for s in sums), pa.array([*rows, None], pa.string()),
                *(pa.array([*(c[x:y].tobytes() for x, y in zip(cuts, cuts[1:])), None], pa.binary()) for c in (place, times)),
                *(pa.array([None] * n + [c.tolist()], pa.list_(pa.int64())) for c in (pairs, totals)),
            ]
            yield pa.record_batch(columns, ALIGNED_NAMES)

    return run


SCORED = "key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def score_block(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the links of each text of a block."""
    order = np.argsort(np.asarray(counts.column("place")))
    total = np.asarray(counts.column("total"))[order]
    best = np.asarray(counts.column("best"))[order]
    n_best, count_sum = [], []
    for place, times in zip(texts.column("positions").to_pylist(), texts.column("times").to_pylist()):
        place, times = np.frombuffer(place, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
        count_sum.append(int((total[place] * times).sum()) if len(place) else 0)
        n_best.append(int(times[best[place]].sum()) if len(place) else 0)
    columns = [*(texts.column(c) for c in ("key", *MEASURES)), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), texts.column("groups_sha256")]
    return pa.table(columns, [column.split()[0] for column in SCORED.split(", ")])


def align_documents(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Per row of ``docs``: its tokens under both files, aligned groups, links and their usualness.

    ``n_best`` counts links whose id pair is the most frequent one of its second id in all
    documents, ``count_sum`` adds up the frequencies of all links. Null and empty texts, and
    texts that either tokenizer does not give back byte by byte, have no tokens: zeros and an
    empty ``groups_sha256``. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    distinct = docs.groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    path = fresh_dir(spark, "aligned-texts")
    distinct.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("key")).mapInArrow(align_texts(a, b), ALIGNED).write.option(
        "compression", "zstd"
    ).parquet(path)

    def aligned() -> DataFrame:
        return spark.read.schema(ALIGNED).parquet(path)

    lists = aligned().where(F.col("key").isNull()).select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "p"))
    lists = lists.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.totals").alias("n"))
    counts = lists.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row per id of the second vocabulary, so it can be sent everywhere.
    highest = counts.groupBy(F.col("b").alias("id")).agg(F.max("total").alias("highest"))
    counts = counts.join(F.broadcast(highest), F.col("b") == F.col("id")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = lists.select("block", "place", "pair").join(counts, "pair").select("block", "place", "total", "best")
    texts = aligned().where(F.col("key").isNotNull()).drop("pairs", "totals")
    scored = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score_block, SCORED)
    # Only ids and digests of the documents are shuffled. A text with very many copies is a
    # skewed key of small rows, which adaptive execution splits.
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("key")).join(scored, "key").drop("key")
