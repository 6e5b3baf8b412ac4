"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("review_files", "review_messages", "raw_reviews", "model_scores", "mask_probes", "lexicon", "word_forms")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as a lazy DataFrame; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
