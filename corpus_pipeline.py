"""From raw documents to training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the tables folder (for
the benchmark), and returns a DataFrame. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.llm import queries
from headway.llm.decontaminate import drop_contaminated
from headway.llm.line_dedup import drop_repeated_lines
from headway.llm.packing import pack_documents
from headway.llm.quality import apply_rules
from headway.llm.simhash import keep_first_of_each
from headway.llm.tokens import read_tokenizer
from headway.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return apply_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one line of each group of like lines; documents left without a word go."""
    return drop_repeated_lines(docs).where(r"text rlike '[^\\s]'")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return keep_first_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, queries.table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs, read_tokenizer(queries.TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is stored in the shared folder and read again."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
