"""Quality rules: boilerplate lines found across documents, and repetition inside them.

A line that many documents of one host carry (navigation, licences, notices) is boilerplate.
Lines are hashed, the distinct documents of each host that hold a line are counted, and
lines over the limit are removed everywhere but in the host's first document with it, so no
text vanishes from the corpus. A document that loses most of its words this way is
rejected, as is one that is very short or mostly repeats itself.

Only hashes and counts are shuffled: documents are counted per (host, line), partly before
the shuffle, and a host with a third of all documents spreads over all tasks by its lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import as_bytes, content_key, free_names, slices

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that begin no character in UTF-8
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """min_words and max_repeat_percent reject a document by itself. A line is boilerplate in
    a host when over ``max_line_share`` of the host's documents hold it, and at least
    ``min_line_documents``, a few, so that the share decides in small hosts too; a document is depleted when less than ``min_kept_percent`` of its
    words are left."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_share: float = 0.05
    min_line_documents: int = 3
    min_kept_percent: int = 50


def line_hash(line: Column) -> Column:
    """Lines that differ only in case or in the space around them count as one."""
    return F.xxhash64(F.lower(F.trim(line)))


def repeated_words(words: list[list[bytes]], window: int = 5) -> np.ndarray:
    """Per text, the words that lie in a window of words found twice or more in it."""
    counts = np.array([len(w) for w in words])
    ends = np.cumsum(counts)
    n = int(counts.sum())
    covered = np.zeros(n + 1, np.int64)
    if n >= window:
        text = np.repeat(np.arange(len(words), dtype=np.uint64), counts)
        h = np.fromiter((hash(w) for t in words for w in t), np.int64, n).view(np.uint64)
        key = text[: n - window + 1].copy()
        for i in range(window):  # a 64-bit hash of the window and its text
            key = key * np.uint64(0x9E3779B97F4A7C15) + h[i : n - window + 1 + i]
            key ^= key >> np.uint64(29)
        inside = np.flatnonzero(text[: n - window + 1] == text[window - 1 :])
        order = inside[np.argsort(key[inside])]
        same = key[order][1:] == key[order][:-1]
        starts = order[np.append(same, False) | np.insert(same, 0, False)]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + window, -1)
    before = np.insert(np.cumsum(np.cumsum(covered[:n]) > 0), 0, 0)
    return before[ends] - before[ends - counts]


def text_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word, symbol, repeated-line and repeated-word counts of whole texts, added to the other columns."""
    for batch in slices(batches, max_bytes=8 << 20):
        raw = as_bytes(batch.column("text"))
        words = [t.split() for t in raw]
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in raw]
        columns = {name: batch.column(name) for name in batch.schema.names if name != "text"} | {
            "n_words": [len(w) for w in words],
            "word_chars": [len(t.translate(None, SPACE + CONTINUATION)) for t in raw],
            "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in raw],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": repeated_words(words),
        }
        yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document that holds any: its boilerplate lines as hashes, and the characters of their words.

    Columns: doc_id, content (tells apart texts that share an id), boilerplate (array of
    line hashes), boilerplate_chars (a line that the document repeats counts once).
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    hashed = F.transform(lines, lambda x: F.struct(line_hash(x).alias("line"), F.length(F.translate(x, SPACE.decode(), "")).alias("chars")))
    held = (
        docs.select("doc_id", F.col("source").alias("host"), content_key().alias("content"), F.explode(hashed).alias("x"))
        .groupBy("host", F.col("x.line").alias("line"), "doc_id", "content")
        .agg(F.max("x.chars").alias("chars"))
    )
    hosts = docs.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("documents"))
    repeated = held.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    repeated = repeated.where(F.col("n") >= rules.min_line_documents).alias("r")
    frequent = repeated.join(hosts.alias("h"), F.col("r.host").eqNullSafe(F.col("h.host")))
    frequent = frequent.where(F.col("n") > rules.max_line_share * F.col("documents")).select("r.host", "line", "first").alias("f")
    return (
        held.alias("d").join(frequent, F.col("d.host").eqNullSafe(F.col("f.host")) & (F.col("d.line") == F.col("f.line")))
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "content")
        .agg(F.collect_set("d.line").alias("boilerplate"), F.sum("chars").alias("boilerplate_chars"))
    )


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """A row per document row: doc_id, content, the text statistics, boilerplate, base_failed and kept.

    Null and empty texts have no word and fail. Rows without a source form one host. A
    document row that is repeated whole counts once among its host's holders of a line, and
    each repeat gets the same verdict.
    """
    plain = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    counted = plain.select("doc_id", content_key().alias("content"), "text").mapInArrow(
        text_statistics, f"doc_id long, content long, {STATISTICS}"
    )
    found = boilerplate_lines(plain, rules).alias("b")
    joined = counted.alias("c").join(
        found, F.col("c.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("c.content") == F.col("b.content")), "left"
    )
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    left = F.col("word_chars") - F.coalesce("boilerplate_chars", F.lit(0))
    return joined.select(
        "c.*", "boilerplate", failed.alias("base_failed"), (~failed & (100 * left >= rules.min_kept_percent * F.col("word_chars"))).alias("kept")
    )


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, without their boilerplate lines; ``n_chars`` follows the text."""
    of, content, lines = free_names(docs, "_id", "_content", "_lines")
    verdict = judge_documents(docs, rules).where("kept").select(
        F.col("doc_id").alias(of), F.col("content").alias(content), F.col("boilerplate").alias(lines)
    ).distinct().hint("shuffle_hash")
    joined = docs.join(verdict, F.col("doc_id").eqNullSafe(F.col(of)) & (content_key() == F.col(content)))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(lines, line_hash(x))), "\n")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(kept)
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
