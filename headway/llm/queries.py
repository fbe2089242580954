"""The corpus operators over the tables of a folder, with production settings.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import language, secret_scan
from headway.llm.alignment import align_documents
from headway.llm.decontaminate import find_leaks
from headway.llm.filter_audit import audit_filters
from headway.llm.line_dedup import drop_repeated_lines
from headway.llm.packing import pack_documents
from headway.llm.page_text import extract_text
from headway.llm.quality import judge_documents
from headway.llm.simhash import near_duplicates
from headway.llm.token_counts import count_tokens
from headway.llm.token_files import read_token_files, write_token_files
from headway.llm.tokens import read_tokenizer
from headway.llm.warc import read_warc, write_warc
from headway.session import fresh_dir
from headway.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies among the training sequences, with a checksum of its ids."""
    return sequence_index(pack_documents(table(spark, tables_dir, "documents"), read_tokenizer(TOKENIZER)))


def sequence_index(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket",
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, through a count cache that starts empty for this run."""
    return count_tokens(table(spark, tables_dir, "documents"), read_tokenizer(TOKENIZER), fresh_dir(spark, "token-counts"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder and read back from them."""
    archives = fresh_dir(spark, "archives")
    write_warc(table(spark, tables_dir, "pages"), archives)
    return read_warc(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return judge_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with one line left of each group of like lines."""
    return drop_repeated_lines(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and how much of it they hold."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("content")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never sees a quarter of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of what patterns find, and all spans."""
    docs = table(spark, tables_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written to compressed token files in the shared folder, and what they hold of each document."""
    path = fresh_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), read_tokenizer("word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    first, second = read_tokenizer(TOKENIZER), read_tokenizer("piece_bpe_32k.model")
    return align_documents(table(spark, tables_dir, "documents"), first, second)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(table(spark, tables_dir, "pages"))
