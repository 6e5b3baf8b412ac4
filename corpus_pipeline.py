"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns those it keeps, with the columns of ``documents``;
the last one returns the packed pieces. Between stages the documents are written to the shared folder, so a lost
executor costs at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.packing import pack_documents
from reviewlens.llm.pii import detect_personal_data
from reviewlens.llm.quality import apply_quality_rules
from reviewlens.llm.repeats import remove_repeated_passages
from reviewlens.llm.simhash import keep_one_per_group
from reviewlens.runtime import fresh_path


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and the lines that too many documents of a host repeat."""
    return apply_quality_rules(docs).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return remove_repeated_passages(docs).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder in place of personal data."""
    return detect_personal_data(docs, redacted=True).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents in ``data_dir``."""
    root = fresh_path(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
