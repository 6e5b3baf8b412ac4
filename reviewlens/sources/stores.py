"""Stores: the raw archive, the enriched collection and the search index.

A store is a Parquet folder. Writes that must be idempotent go to a folder per batch id, overwritten on retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch under its batch id, replacing any earlier attempt of the same batch."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{target.rstrip('/')}/batch_id={batch_id}")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder of a store, or no rows if nothing was written to it yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, target: str) -> None:
    """Write a table, replacing the previous one."""
    df.write.mode("overwrite").parquet(target)


def search_documents(df: DataFrame, id_col: str = "review_id") -> DataFrame:
    """The search index mapping: ``doc_id`` plus integer ``stars``, ``baseline_label``, ``bert_label`` and
    ``timestamp``; the rating is truncated toward zero."""
    return df.select(
        F.col(id_col).alias("doc_id"),
        F.col("stars").cast("double").cast("int").alias("stars"),
        F.col("baseline_sentiment").alias("baseline_label"),
        F.col("bert_sentiment").alias("bert_label"),
        F.col("timestamp"),
    )


def write_search_index(docs: DataFrame, target: str, index: str = "reviews", es_nodes: str | None = None) -> None:
    """Bulk-load documents with ``doc_id`` as the document id, so a reload replaces rather than duplicates.

    With ``es_nodes`` the Elasticsearch Spark connector upserts by id; otherwise the bulk request bodies
    (an ``index`` action line, then the document) are written as NDJSON text under ``target``, replacing the
    previous load.
    """
    if es_nodes:
        (docs.write.format("org.elasticsearch.spark.sql").mode("append")
         .option("es.nodes", es_nodes).option("es.resource", index).option("es.mapping.id", "doc_id")
         .option("es.write.operation", "upsert").save())
        return
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    body = F.to_json(F.struct("stars", "baseline_label", "bert_label",
                              F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp")),
                     {"ignoreNullFields": "false"})
    docs.select(F.concat_ws("\n", action, body).alias("value")).write.mode("overwrite").text(target)


_ACTION = '{"index":'


def read_search_index(spark: SparkSession, target: str) -> DataFrame:
    """Documents of an NDJSON bulk load, one row per ``doc_id``.

    The beginning of an action line separates the records, so each record holds one action and its document and
    large files are still read in blocks.
    """
    lines = F.split("value", "\n")
    records = spark.read.text(target, lineSep=_ACTION).filter(F.col("value") != "").select(
        F.get_json_object(F.concat(F.lit(_ACTION), F.get(lines, F.lit(0))), "$.index._id").alias("doc_id"),
        F.from_json(F.get(lines, F.lit(1)), "stars int, baseline_label string, bert_label string, timestamp timestamp").alias("d"))
    return records.select("doc_id", "d.*").dropDuplicates(["doc_id"])
