"""How text filters interact: what each removes, alone and in every order of application.

One pass over the bytes of many texts feeds a table-driven transducer. Its state says whether
the last byte was inside a word, and a table gives for each state and byte what to count: a
word's start, a capital, a code point, a symbol. White space, capitals and symbols are single
bytes in UTF-8 and no part of longer characters, so the state depends on the last byte alone
and the whole table is looked up at once. The words found go into a hash table that compares
them in full, which counts the distinct ones.

A text's failures are the same for all its copies. So documents are counted by text and class
first, and only these counts meet the orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import slices

WHITE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#$%&*|"
FILTERS = "ABCDE"
START, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """``inside[byte]``, the state after a byte, and ``output[state, byte]``, what it adds to."""
    byte = np.arange(256)
    inside = ~np.isin(byte, list(WHITE))
    always = CAPITAL * ((byte >= 65) & (byte <= 90)) + POINT * ((byte < 0x80) | (byte >= 0xC0)) + SYMBOL * np.isin(byte, list(SYMBOLS))
    return inside, np.stack([always + START * inside, always]).astype(np.uint8)


INSIDE, OUTPUT = transducer()


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, distinct words, capitals, code points and symbols."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = INSIDE[data]
    state[ends] = 0  # every text begins outside a word
    out = OUTPUT[state[:-1], data]

    def total(flag: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(out & flag), ends))

    starts = np.flatnonzero(out & START)
    # A word ends before the next white space, or with its text.
    stops = np.append(np.flatnonzero(~INSIDE[data]), len(data))
    stops = np.minimum(stops[np.searchsorted(stops, starts)], ends[np.searchsorted(ends, starts, side="right")])
    first = np.searchsorted(starts, ends)
    raw, distinct = data.tobytes(), np.zeros(len(texts), np.int64)
    spans = list(map(slice, starts.tolist(), stops.tolist()))
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        distinct[i] = len(set(map(raw.__getitem__, spans[a:b])))
    return {"words": np.diff(first), "distinct": distinct, "capitals": total(CAPITAL), "points": total(POINT), "symbols": total(SYMBOL)}


def failures(n: dict[str, np.ndarray]) -> np.ndarray:
    """Bit ``i`` is set if a text fails filter ``i`` of A to D."""
    failed = [n["words"] < 200, 100 * n["distinct"] < 50 * n["words"], 100 * n["capitals"] > 3 * n["points"], n["symbols"] > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def text_failures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, part (its language), a digest of the text, and what of A to D it fails."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):  # a word's place takes more room than the word
            text = batch.column("text")
            digest = [hashlib.sha256(t).digest() for t in text.cast(pa.large_binary()).to_pylist()]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(digest, pa.binary()), pa.array(failures(counts(text)), pa.int32())]
            yield pa.record_batch(columns, ["doc_id", "part", "digest", "failed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(judge, "doc_id long, part string, digest binary, failed int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, set of failed filters, and label.

    A document fails E if a smaller doc_id has the same text. Copies are first counted together
    where they lie, so a text with any number of copies takes a few rows. Rows that share a
    doc_id don't make each other fail; a row without one fails never and nobody else.
    """
    labels = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = text_failures(docs).join(labels, F.col("doc_id") == F.col("id"), "left")
    rows = rows.fillna(False, ["good", "toxic"])
    group = ["part", "failed", "good", "toxic"]
    # One row per document id first, as the smallest may occur twice; its rows are together already.
    ids = rows.groupBy("doc_id", "digest", *group).agg(F.count("*").alias("n"))
    named = F.col("doc_id").isNotNull()
    per_text = ids.groupBy("digest", *group).agg(
        F.sum("n").alias("n"), F.sum(F.when(named, 0).otherwise(F.col("n"))).alias("nameless"), F.min(F.when(named, F.struct("doc_id", "n"))).alias("least")
    )
    texts = per_text.groupBy("digest").agg(F.min("least.doc_id").alias("first"), F.collect_list(F.struct(*group, "n", "nameless", "least")).alias("groups"))
    known = texts.select("first", F.inline("groups"))
    spared = F.col("nameless") + F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("failed").alias("failed"), spared.alias("n")),
        F.struct(F.col("failed").bitwiseOR(16).alias("failed"), (F.col("n") - spared).alias("n")),
    )
    counted = known.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return counted.groupBy(*group).agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: what is kept, removed, redundant or lost.

    The filters' conditions of failure are A: under 200 words; B: under half of the words
    distinct; C: over 3 % capitals; D: a symbol of ``#$%&*|``; E: the text of a smaller doc_id.
    Null text counts as empty, null language as an empty part. An empty table has no parts.
    ``shapley`` is what a step's filter removes in all 120 orders together.
    """
    orders = [
        (  # order, step, this filter, those before it
            "".join(FILTERS[i] for i in order), step + 1, 1 << order[step], sum(1 << i for i in order[:step]),
        )
        for order in permutations(range(5)) for step in range(5)
    ]
    entries = F.from_json(F.lit(str([dict(zip(("o", "s", "f", "b"), x)) for x in orders]).replace("'", '"')), "array<struct<o string, s int, f int, b int>>")
    rows = failure_counts(docs, labels).withColumn("x", F.explode(entries)).select("*", "x.*")
    fails, gone = F.col("failed").bitwiseAND(F.col("f")) != 0, F.col("failed").bitwiseAND(F.col("b")) != 0
    removed = fails & ~gone
    share = F.lit(120) / F.bit_count("failed")  # in as many orders this filter comes first of those failed

    def number(condition, n=F.col("n")):
        return F.sum(F.when(condition, n).otherwise(0)).cast("long")

    return rows.groupBy("part", F.col("o").alias("filter_order"), F.col("s").alias("step")).agg(
        number(~fails & ~gone).alias("kept"), number(removed).alias("removed"), number(fails & gone).alias("redundant"),
        number(F.col("failed") == F.col("f")).alias("unique_fails"), number(removed & F.col("good")).alias("good_lost"),
        number(removed & F.col("toxic")).alias("toxic_lost"), number(fails, F.col("n") * share.cast("long")).alias("shapley"),
    )
