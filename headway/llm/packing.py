"""Packing by power-of-two decomposition.

Each document's ids (with an end id) are cut into pieces whose lengths are powers of two:
as many pieces of the longest length as fit, then the binary digits of the rest, longest
first. A piece is a training sequence of its own, so no sequence crosses documents and
none is padded. Sequences of one length form a bucket, from which batches are drawn.

Cutting needs nothing but the document itself: the job is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import binary_array, slices, texts
from headway.llm.tokens import TokenizerFile, encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, none over ``longest``, in descending order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of the documents: a row per piece with its ids.

    Columns: doc_id; start (ids of the document before the piece); length; doc_tokens (ids
    of the document with the end id); ids (little-endian unsigned 32-bit); bucket (log2 of
    the length); sequence_id (unique, not dense). Null and empty texts give one piece with
    the end id alone. Rows that share a doc_id, or have none, are packed one by one.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(batches, max_bytes=4 << 20):
            ids = [encode(text) + end for text in batch.column("text").to_pylist()]
            tokens = np.array([len(x) // 4 for x in ids])
            lengths = [piece_lengths(int(n), longest) for n in tokens]
            row = np.repeat(np.arange(len(ids)), [len(x) for x in lengths])
            flat = np.concatenate(lengths)
            ends = np.cumsum(flat)
            start = ends - flat - (np.cumsum(tokens) - tokens)[row]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(flat), pa.array(tokens[row]), binary_array(b"".join(ids), (ends * 4).tolist())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return texts(docs).mapInArrow(cut, PIECES).select(
        "*", F.log2("length").cast("int").alias("bucket"), F.monotonically_increasing_id().alias("sequence_id")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store the sequences with a folder per length, as a loader draws batches of one length."""
    sequences.write.partitionBy("length").parquet(path)
