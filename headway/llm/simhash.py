"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A document's fingerprint takes each bit that over half of its word shingles' hashes have.
Documents link when their fingerprints differ in few bits.

Candidates are found exactly: cut 64 bits into ``radius + 2`` bands, and two fingerprints
within the radius agree on two bands at least, so fingerprints are grouped by every pair of
bands. A group that is still large is regrouped by pairs of bands of its free bits, after
which no group can exceed 2^16 different fingerprints, however many documents share them.

Inside a task the groups lie one after the other and are stored vertically: one wide integer
holds one bit of every fingerprint. Comparing each fingerprint with the one ``s`` places on
is a shift and an exclusive-or of a plane; carry-save counters add up the differences of all
of them at once, those over the radius drop out, and the block is abandoned when none is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from headway.llm.batches import as_bytes, free_names, slices, texts
from headway.operators.graphs import component_labels
from headway.session import fresh_dir

LARGE_GROUP = 4096
BLOCK_ROWS = 1 << 18


def fingerprint_texts(raw: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    """SimHash of each text: A-Z in lower case, words parted by ASCII white space, repeats included."""
    hashes, counts = [], []
    for text in raw:
        words = text.lower().split()
        n = max(1, len(words) - shingle_words + 1) if words else 0
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # one past the space after each word
        starts, stops = [0, *ends[: max(0, n - 1)].tolist()], (ends[len(words) - n :] - 1).tolist()
        hashes += [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, stops)]
        counts.append(n)
    out = np.zeros(len(raw), np.uint64)
    counts = np.array(counts)
    filled = counts > 0
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        majority = 2 * ones > counts[filled, None]
        out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(rows: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """The rows with their text replaced by its fingerprint (a signed long holding the 64 bits)."""
    kept = [f for f in rows.schema if f.name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            found = fingerprint_texts(as_bytes(batch.column("text")), shingle_words, seed)
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(found.view(np.int64))], [*names, "fingerprint"])

    names = [f.name for f in kept]
    return rows.mapInArrow(run, StructType([*kept, StructField("fingerprint", LongType())]))


def plane(bits: np.ndarray) -> int:
    """A wide integer whose bit i is ``bits[i]``."""
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def close_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """All pairs of one group within ``radius`` bits: positions i and a step s, for i and i + s.

    ``group`` is sorted. Counters start so that one difference too many overflows them.
    """
    planes = [plane(values >> np.uint64(b) & np.uint64(1)) for b in range(64)]
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    for step in range(1, len(values)):
        live = plane(group[:-step] == group[step:])
        if not live:
            return
        counter = [live if bias >> j & 1 else 0 for j in range(width)]
        for p in planes:
            carry = (p ^ (p >> step)) & live
            for j in range(width):
                counter[j], carry = counter[j] ^ carry, counter[j] & carry
            live ^= carry & live
            if not live:
                break
        if live:
            packed = np.frombuffer(live.to_bytes(len(values) // 8 + 1, "little"), np.uint8)
            yield np.flatnonzero(np.unpackbits(packed, bitorder="little")), step


def spanning_links(values: np.ndarray, group: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Enough of the close pairs to connect all that are connected: fewer than there are values."""
    parent = np.arange(len(values))
    links = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for at, step in close_pairs(values, group, radius):
        for i in at[parent[at] != parent[at + step]].tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return links


def link_groups(radius: int):
    """Arrow function over rows sorted by ``key``: links between documents with close fingerprints."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        key, value, doc = (rows.column(c).to_numpy() for c in ("key", "fingerprint", "doc_id"))
        _, group, size = np.unique(key, return_inverse=True, return_counts=True)
        scale = np.ceil(np.log2(size))[group]
        pairs = []
        for s in np.unique(scale[scale > 0]):  # groups of like size together, so that small ones stop early
            at = np.flatnonzero(scale == s)
            pairs += [(doc[at[i]], doc[at[j]]) for i, j in spanning_links(value[at].view(np.uint64), group[at], radius)]
        found = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(held)
                key = rows.column("key").to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last group may go on
                if whole:
                    yield links(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def band_keys(value: Column, free: list[int], bands: int, tag: Column) -> Column:
    """Keys of ``value`` by every pair of bands of its ``free`` bits; ``tag`` keeps groupings apart."""
    cuts = [free[i * len(free) // bands : (i + 1) * len(free) // bands] for i in range(bands)]
    masks = [sum(1 << b for b in x + y) for x, y in combinations(cuts, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("pair"), F.xxhash64(tag, F.lit(i), value.bitwiseAND(F.lit(m))).alias("key")) for i, m in enumerate(signed)])


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) between documents that connect all fingerprints within ``radius``.

    ``nodes``: a row per different fingerprint, with its doc_id.
    """
    bits, bands = list(range(64)), radius + 2
    keyed = nodes.select("*", F.explode(band_keys(F.col("fingerprint"), bits, bands, F.lit(0))).alias("k")).select(*nodes.columns, "k.*")
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_GROUP).select("key")
    cuts = [set(bits[i * 64 // bands : (i + 1) * 64 // bands]) for i in range(bands)]
    free = [sorted(set(bits) - x - y) for x, y in combinations(cuts, 2)]
    finer = F.coalesce(*[F.when(F.col("pair") == i, band_keys(F.col("fingerprint"), f, bands, F.col("key"))) for i, f in enumerate(free)])
    regrouped = keyed.join(large, "key", "left_semi").select(*nodes.columns, F.explode(finer).alias("k")).select(*nodes.columns, "k.key")
    groups = keyed.join(large, "key", "left_anti").select(*nodes.columns, "key").unionByName(regrouped)
    return groups.repartition("key").sortWithinPartitions("key").mapInArrow(link_groups(radius), "src long, dst long")


def keep_first_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """One row of each component of near copies: that with the smallest doc_id.

    Rows without a doc_id come last. Rows may share a doc_id: they are told apart by their
    texts, and of rows that are alike in both, one stays. Texts without a word are near copies
    of each other, null ones too.
    """
    spark = docs.sparkSession
    of, key = free_names(docs, "_of", "_key")
    # A row is known by its id (0 for none) and a hash of whether it has one and of its text.
    names = {of: F.coalesce("doc_id", F.lit(0).cast("long")), key: F.xxhash64(F.col("doc_id").isNull(), F.coalesce("text", F.lit("")))}
    named = docs.withColumns(names)
    path = fresh_dir(spark, "fingerprints")
    rows = named.select(F.col("doc_id").isNull().alias("no_id"), of, key, F.coalesce("text", F.lit("")).alias("text"))
    fingerprints(rows, shingle_words, seed).write.parquet(path)
    first = spark.read.parquet(path).groupBy("fingerprint").agg(F.min(F.struct("no_id", of, key)).alias("first"))
    # Fingerprints stand for themselves here, since several may belong to one doc_id.
    label = component_labels(fingerprint_links(first.select("fingerprint", F.col("fingerprint").alias("doc_id")), radius))
    placed = first.join(label, first.fingerprint == label.id, "left")
    keep = placed.groupBy(F.coalesce("component_id", "fingerprint")).agg(F.min("first").alias("first")).select(f"first.{of}", f"first.{key}")
    return named.join(keep.hint("shuffle_hash"), [of, key], "left_semi").dropDuplicates([of, key]).select(*docs.columns)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """Per document row: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that can be reached over links, the document's own
    included. Texts without a word, null ones too, have fingerprint zero and link like any
    other. Rows without a doc_id get a fingerprint; they join the component of an equal
    fingerprint, and have none (null) otherwise.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(texts(docs), shingle_words, seed).write.parquet(path)
    marked = spark.read.parquet(path)
    # Equal fingerprints are one node, named by its smallest document.
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    links = fingerprint_links(nodes.where("doc_id is not null"), radius)
    label = component_labels(links)
    component = nodes.join(label, nodes.doc_id == label.id, "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(component, F.col("fingerprint") == F.col("f")).select("doc_id", digits.alias("fingerprint"), "component_id")
