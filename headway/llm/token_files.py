"""Token ids of a corpus in compressed files.

Files are Parquet, so Spark commits and splits them. A row is a section of whole documents
in ascending order of id: their ids and lengths, and the token ids in range-coded blocks
(:mod:`headway.llm.range_coder`), each with a checksum of what it holds. Sections are
numbered by part (ascending over the files) and place in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from headway.llm import range_coder
from headway.llm.batches import binary_array, slices, texts
from headway.llm.tokens import TokenizerFile, encoder

BLOCK = 1024  # ids; short blocks are coded faster, as more of them run side by side
SECTION = 4096 * BLOCK
SECTIONS = "part int, place int, n_tokens long, doc_ids array<long>, lengths array<long>, blocks array<binary>, checksums array<long>"


def checksums(ids: np.ndarray) -> list[int]:
    return [crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]


def write_token_files(docs: DataFrame, tokenizer: TokenizerFile, path: str, end_id: int) -> None:
    """Encode every document, end it with ``end_id``, and write them in ascending order of doc_id.

    Null text counts as empty. Rows without a doc_id come first; rows that share one are
    ordered by their text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def section(part: int, place: int, doc_ids: list, data: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(data), "<u4")
        row = {
            "part": part, "place": place, "n_tokens": len(ids), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in data],
            "blocks": range_coder.encode(ids, BLOCK), "checksums": checksums(ids),
        }
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        doc_ids, data, size = [], [], 0
        for batch in slices(batches, max_bytes=4 << 20):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                doc_ids.append(doc_id)
                data.append(ids)
                size += len(ids) // 4
                if size >= SECTION:
                    yield section(part, place, doc_ids, data)
                    doc_ids, data, size, place = [], [], 0, place + 1
        if data:
            yield section(part, place, doc_ids, data)

    texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, SECTIONS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, start (ids of all documents before it), n_tokens, ids (packed).

    A block that does not match its checksum stops the job.
    """
    stored = spark.read.schema(SECTIONS).parquet(path)
    # Where sections start: sums over the parts, which are as many as files, then inside each.
    index = stored.select("part", "place", "n_tokens")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(W.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    index = index.select("part", "place", inside.alias("inside")).join(parts, "part").select("part", "place", (F.col("before") + F.col("inside")).alias("first"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = range_coder.decode(row["blocks"], row["n_tokens"], BLOCK)
                if checksums(ids) != row["checksums"]:
                    raise ValueError(f"part {row['part']}, place {row['place']}: a block does not match its checksum")
                ends = np.cumsum(row["lengths"])
                lengths = np.array(row["lengths"])
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), pa.array(lengths), binary_array(ids.astype("<u4").tobytes(), (4 * ends).tolist())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return stored.join(index.hint("shuffle_hash"), ["part", "place"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
