"""A reproducible shuffle of all documents into shards, without sorting them by a random key.

Documents are numbered from 0. A keyed Feistel network permutes the numbers, so the shard and slot of any document
follow from its number, and the number from its shard and slot, without a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROUNDS = 6
NUMBERING_BUCKETS = 4096


def _round_keys(key: int) -> list[np.uint64]:
    return [np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % (1 << 64)) for i in range(1, ROUNDS + 1)]


def _scramble(half: np.ndarray, key: np.uint64) -> np.ndarray:
    x = (half ^ key) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _network(values: np.ndarray, half_bits: int, keys: list[np.uint64], inverse: bool) -> np.ndarray:
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = values >> bits, values & mask
    for key in keys[::-1] if inverse else keys:
        if inverse:
            left, right = right ^ (_scramble(left, key) & mask), left
        else:
            left, right = right, left ^ (_scramble(right, key) & mask)
    return (left << bits) | right


def permute(values: np.ndarray, size: int, key: int, inverse: bool = False) -> np.ndarray:
    """Permute numbers below ``size``; numbers that leave the range walk on along their cycle until they return."""
    half_bits = max(1, -(-max(size - 1, 1).bit_length() // 2))
    keys, result = _round_keys(key), np.array(values, np.uint64)
    outside = np.ones(len(result), bool)
    while outside.any():
        result[outside] = _network(result[outside], half_bits, keys, inverse)
        outside = result >= size
    return result.astype(np.int64)


def document_number(shard: int, slot: int, size: int, shards: int, key: int) -> int:
    """The number of the document that lies at ``slot`` of ``shard``."""
    return int(permute(np.array([slot * shards + shard]), size, key, inverse=True)[0])


def assign_shards(docs: DataFrame, shards: int = 16, key: int = 42, text: str = "text") -> DataFrame:
    """Number all documents, permute the numbers, and deal them out in turn.

    Returns the input rows and columns with ``text`` left out, then size (UTF-8 bytes plus 1), text_crc32, number,
    shard and slot. Shard sizes differ by one row at most and slots have no gaps. The same documents, key and number
    of shards give the same layout, however the input is split.

    Null and empty texts have size 1. Repeated rows and rows without doc_id are numbered like any other; rows equal
    in doc_id and text are interchangeable. Input columns that bear the name of a result column are replaced.
    """
    added = ["size", "text_crc32", "number", "shard", "slot"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added or c.startswith("_")])
    body = F.coalesce(F.col(text), F.lit(""))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_BUCKETS)).cast("int")
    # At most NUMBERING_BUCKETS counts: how many documents lie in earlier buckets.
    counts = dict(docs.select(bucket.alias("_bucket")).groupBy("_bucket").count().collect())
    before, size = [], 0
    for b in range(NUMBERING_BUCKETS):
        before.append(size)
        size += counts.get(b, 0)

    def place(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for number in parts:
            at = permute(number.to_numpy(), size, key)
            yield pd.DataFrame({"shard": (at % shards).astype(np.int32), "slot": at // shards})

    located = F.pandas_udf(place, "shard int, slot long")
    order = Window.partitionBy("_bucket").orderBy("doc_id", "size", "text_crc32", "_text_hash")
    earlier = F.element_at(F.lit(before), F.col("_bucket") + 1)
    return (docs.withColumns({"size": F.octet_length(body).cast("long") + 1, "text_crc32": F.crc32(body.cast("binary")),
                              "_text_hash": F.xxhash64(text), "_bucket": bucket}).drop(text)
            .withColumn("number", earlier + F.row_number().over(order) - 1)
            .withColumn("_at", located("number"))
            .select(*[c for c in docs.columns if c != text], "size", "text_crc32", "number", "_at.shard", "_at.slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document. Shards are equal in rows, so adding a shard deals all documents anew."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
