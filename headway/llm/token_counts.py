"""Token counts from a digest cache.

Counts are stored under the digest of the content and the digest of the tokenizer file.
A run looks up its documents there, encodes each missing text for one document id however
many carry it, appends the new counts, and reads all counts from the cache. The next run over
the same or a grown corpus encodes only what is new.

Content is normalised only as far as no tokenizer can tell: null counts as empty. Any
further clean-up would change counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices, texts
from headway.llm.tokens import TokenizerFile, encoder

CACHE = "content binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts; a folder that does not exist yet is an empty cache, any other fault stops the job."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], CACHE)
        raise


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache_path: str, limit: int = 512) -> DataFrame:
    """Per document row: doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    Null text counts as empty. Rows that repeat or share a doc_id, or have none, each keep
    their own count. Runs may append to one cache at the same time: a content stored twice
    has the same count twice and is read once.
    """
    spark = docs.sparkSession
    keyed = texts(docs).withColumn("content", F.unhex(F.sha2("text", 256)))

    def known() -> DataFrame:
        stored = read_cache(spark, cache_path).where(F.col("tokenizer") == tokenizer.digest)
        return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer).encode
        for batch in slices(batches):
            n = [len(count(text)) // 4 for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("content"), pa.array(n, pa.int64())], ["content", "n_tokens"])

    # One document speaks for each missing content; only ids and digests are shuffled to
    # choose it, and the text then moves at most once.
    missing = keyed.groupBy("content").agg(F.min("doc_id").alias("speaker")).join(known(), "content", "left_anti")
    missing = missing.select(F.col("content").alias("wanted"), "speaker").hint("shuffle_hash")
    chosen = keyed.join(missing, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("speaker")), "left_semi")
    (
        chosen.select("content", "text")
        .mapInArrow(encode, "content binary, n_tokens long")
        .select("content", F.lit(tokenizer.digest).alias("tokenizer"), "n_tokens")
        .write.mode("append").parquet(cache_path)
    )
    return (
        keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(known(), "content")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
