"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

Patterns find assignments to telling names, access key ids and long hexadecimal strings. The
field then labels every word as the begin of a secret, inside one or outside, from its shape,
its neighbours and what kind of file it stands in; Viterbi picks the best labels. It is
taught by what the patterns find in a bounded sample of texts, with the telling names hidden
half of the time, so it learns to know secrets by their looks and place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import slices, texts
from headway.llm.chain import best_labels, cut, fit, slots

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# What the patterns need to match at all, for Spark's own regular expressions.
LIKELY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
KINDS = ("assign", "access", "hex", "tagged")
OUT, BEGIN, INSIDE = range(3)
NAMES = re.compile(r"(?i)pass|secret|token|key|auth|cred|pwd|bearer|private")
LEAST = 12  # characters of a secret that only the field finds


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def shape(word: str) -> str:
    """A class of words that look alike: their kinds of characters, length and variety."""
    if word.isalpha() and len(word) < 16:
        return "name" if NAMES.search(word) else "word"
    core = word.strip("\"'`,;:.()[]{}<>=")
    kinds = "".join(k for k, p in (("a", r"[a-z]"), ("A", r"[A-Z]"), ("0", r"\d"), ("s", r"[+/_=.-]"), ("x", r"[^\w+/=.-]")) if re.search(p, core))
    turns = len(re.findall(r"(?<=\d)[A-Za-z]|(?<=[A-Za-z])\d", core))
    marks = "".join(c for c in ('"', "'", "=", ":") if c in word[:1] + word[-1:])
    name = "n" if NAMES.search(word[:24]) else ""
    return f"{kinds}|{min(len(core) // 6, 7)}|{min(turns, 4)}|{marks}|{name}"


def file_kind(text: str) -> str:
    """What kind of file a text looks like."""
    return f"{text.count('=') > 2}{'{' in text}{'#' in text}{len(text) > 40 * (text.count(chr(10)) + 1)}"


def described(classes: list[str], kind: str) -> list[list[str]]:
    """Features of a text's words, given their shapes: own, left and right neighbour, file."""
    padded = ["", *classes, ""]
    return [["1", "o" + padded[i], "l" + padded[i - 1], "r" + padded[i + 1], "f" + kind] for i in range(1, len(padded) - 1)]


class ShapeScores(dict):
    """Scores of words by their shape: as the word itself, as left and as right neighbour.

    Keeps the shape's row for each different word; a full cache is emptied and filled anew.
    """

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights, self.shapes, self.table = weights, {}, []

    def __missing__(self, word: str) -> int:
        kind = shape(word)
        row = self.shapes.setdefault(kind, len(self.table))
        if row == len(self.table):
            self.table.append(self.weights[slots(["o" + kind, "l" + kind, "r" + kind])])
        if len(self) >= 700_000:
            self.clear()
        self[word] = row
        return row

    def scores(self, texts: list[list[str]]) -> np.ndarray:
        rows = np.fromiter((i for words in texts for i in map(self.__getitem__, words)), np.int64)
        return np.array(self.table, np.float32)[rows].transpose(1, 0, 2)


def train(docs: DataFrame, sample: int = 3000) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights and transitions fitted on about ``sample`` documents; None if no document holds a secret.

    Half of them, if there are so many, are documents in which a pattern matches, however rare
    these are. They are chosen by a hash of id and text, so the same table gives the same model.
    """
    plain = texts(docs).withColumn("hit", F.col("text").rlike(LIKELY))
    total = {r.hit: r.n for r in plain.groupBy("hit").agg(F.count("*").alias("n")).collect()}
    share = {hit: int(min(1, sample / 2 / n) * (1 << 30)) for hit, n in total.items()}
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    chosen = plain.where(draw <= F.when(F.col("hit"), share.get(True, 0)).otherwise(share.get(False, 0)))
    features, labels, lengths = [], [], []
    rng = np.random.default_rng(0)
    for n, text in enumerate(sorted(r.text for r in chosen.select("text").collect())):
        values = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        values += [(a, b) for a, kind, b in base_spans(text) if kind]
        if not values and n % 10:
            continue
        words = list(re.finditer(r"\S+", text))
        first = [min((i for i, w in enumerate(words) if w.end() > a), default=0) for a, _ in values]
        for at in {max(0, i - 20) for i in first} or {0}:
            part = words[at : at + 40]
            y = [OUT] * len(part)
            for a, b in values:
                held = [i for i, w in enumerate(part) if w.start() < b and w.end() > a]
                for i in held:
                    y[i] = BEGIN if i == held[0] else INSIDE
            classes = [shape(w[0]) for w in part]
            if rng.random() < 0.5:
                classes = ["word" if c == "name" else c.removesuffix("n") for c in classes]
            if part:
                features += [slots(f) for f in described(classes, file_kind(text))]
                labels += y
                lengths.append(len(part))
    if BEGIN not in labels:
        return None
    return fit(features, np.array(labels), np.array(lengths), 3)


def tagged_spans(text: str, labels: np.ndarray, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of labelled words that no pattern has found, without quotes and brackets around them."""
    spans: list[list[int]] = []
    for i, m in enumerate(re.finditer(r"\S+", text)):
        if labels[i] == INSIDE and spans and spans[-1][2] == i - 1:
            spans[-1][1:] = [m.end(), i]
        elif labels[i] != OUT:
            spans.append([m.start(), m.end(), i])
    out = []
    for start, end, _ in spans:
        core = text[start:end].strip("\"'`,;:.()[]{}<>=")
        start += text[start:end].find(core)
        end = start + len(core)
        mixed = re.search(r"\d", core) and re.search(r"[A-Za-z]", core)
        if len(core) >= LEAST and mixed and not any(a < end and start < b for a, _, b in base):
            out.append((start, 3, end))
    return out


def scan(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Per document row: doc_id, counts by pattern, base (the patterns' spans) and spans (all).

    Spans read ``kind:start:end``, by start, then kind, joined by commas; places are code
    points, the end is exclusive. Null text has none. Without a model there are only patterns.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model:
            known = ShapeScores(model[0])
            always, no_left, no_right = model[0][slots(["1", "l", "r"])]
        for batch in slices(batches, max_bytes=8 << 20):
            raw = batch.column("text").to_pylist()
            base = [base_spans(t) for t in raw]
            spans = base
            words = [re.findall(r"\S+", t) for t in raw]
            length = np.array([len(w) for w in words])
            if model and length.any():
                own, left, right = known.scores(words)
                ends = np.cumsum(length)[length > 0]
                begins = ends - length[length > 0]
                before, after = np.roll(left, 1, axis=0), np.roll(right, -1, axis=0)
                before[begins], after[ends - 1] = no_left, no_right
                kinds = always + model[0][slots(["f" + file_kind(t) for t in raw])]
                labels = best_labels((own + before + after + np.repeat(kinds, length, axis=0)).astype(np.float32), cut(length), model[1].astype(np.float32))
                parts = np.split(labels, np.cumsum(length)[:-1])
                spans = [sorted(b + tagged_spans(t, y, b)) if y.any() else b for t, y, b in zip(raw, parts, base)]
            counts = [pa.array([sum(k == kind for _, k, _ in b) for b in base], pa.int64()) for kind in range(3)]
            yield pa.record_batch(
                [batch.column("doc_id"), *counts, pa.array(map(joined, base), pa.string()), pa.array(map(joined, spans), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"],
            )

    return texts(docs).mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")
