"""Dictionary lookups over token arrays, at three sizes with equal results.

Up to ``max_inline`` entries, a dictionary is embedded in the plan as a literal map, so a lookup is a narrow,
code-generated projection. A larger one, up to a number of bytes that is checked first, goes to every executor once and
is looked up in whole Arrow batches. Both work in streams and need no shuffle. Beyond that bound the tokens are exploded,
joined to the dictionary and regrouped in order, which needs a key for each row.

Keys are compared exactly. Where a key repeats, its smallest value counts.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE = 20_000
MAX_SHIPPED_BYTES = 256 << 20


def load_inline(dictionary: DataFrame, key: str, value: str, max_inline: int = MAX_INLINE) -> dict | None:
    """Read a dictionary of at most ``max_inline`` rows into a Python dict, else return None.

    Values are ``(value, xxhash64 of the key)`` so the caller can bucket keys exactly as Spark hashes them.
    Keys are compared exactly; if a key repeats, the smallest value wins so the result is deterministic.
    """
    rows = (dictionary.select(F.col(key).alias("k"), F.col(value).alias("v"), F.xxhash64(F.col(key)).alias("h"))
            .filter(F.col("k").isNotNull()).limit(max_inline + 1).collect())
    if len(rows) > max_inline:
        return None
    entries: dict = {}
    for k, v, h in rows:
        old = entries.get(k)
        if old is None or (v is not None and (old[0] is None or v < old[0])):
            entries[k] = (v, h)
    return entries


def sql_literal(value) -> str:
    """A Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_sql(entries: dict, value_type: str) -> str:
    """SQL text of a literal ``map<string, value_type>`` of the given entries."""
    keys = sorted(entries)
    if not keys:
        return f"CAST(map() AS map<string,{value_type}>)"
    ks = ", ".join(sql_literal(k) for k in keys)
    vs = ", ".join(f"CAST({sql_literal(entries[k])} AS {value_type})" for k in keys)
    return f"map_from_arrays(array({ks}), array({vs}))"


def map_literal(entries: dict, value_type: str) -> Column:
    """A literal ``map`` column of the given entries, built from one SQL expression (constant-folded)."""
    return F.expr(map_sql(entries, value_type))


class InlineDictionary:
    """A bounded dictionary embedded in the plan as a hashed literal: an array of small literal maps,
    indexed by ``xxhash64`` of the key. A map lookup scans its keys, so splitting the entries into buckets
    of a few keys makes each lookup constant-time instead of linear in the dictionary size."""

    def __init__(self, entries: dict, value_type: str, per_bucket: int = 8):
        """``entries`` maps each key to ``(value, xxhash64 of the key)`` as :func:`load_inline` returns."""
        self.value_type = value_type
        self.buckets = 1
        while self.buckets * per_bucket < len(entries):
            self.buckets *= 2
        groups: list[dict] = [dict() for _ in range(self.buckets)]
        for k, (v, h) in entries.items():
            groups[h % self.buckets][k] = v
        self._table = F.expr("array(" + ", ".join(map_sql(g, value_type) for g in groups) + ")")

    @classmethod
    def load(cls, dictionary: DataFrame, key: str, value: str, value_type: str,
             max_inline: int = MAX_INLINE) -> "InlineDictionary | None":
        entries = load_inline(dictionary, key, value, max_inline)
        if entries is None:
            return None
        return cls(entries, value_type)

    def get(self, key: Column) -> Column:
        """Value for ``key``, or null when absent."""
        bucket = (F.pmod(F.xxhash64(key), F.lit(self.buckets)) + 1).cast("int")
        return F.try_element_at(F.element_at(self._table, bucket), key)


class ShippedDictionary:
    """A dictionary that every executor holds, looked up for all tokens of an Arrow batch at once."""

    def __init__(self, entries: pa.Table, value_type: str, spark):
        keys, values = entries["k"].combine_chunks(), entries["v"].combine_chunks()
        self._held = spark.sparkContext.broadcast((keys, values))
        self.value_type = value_type

    @classmethod
    def load(cls, dictionary: DataFrame, key: str, value: str, value_type: str,
             max_bytes: int = MAX_SHIPPED_BYTES) -> "ShippedDictionary | None":
        """Read a dictionary whose keys and values take at most ``max_bytes``, else return None."""
        entries = _entries(dictionary, key, value, value_type)
        size = entries.agg(F.sum(F.octet_length("k") + F.coalesce(F.octet_length(F.col("v").cast("string")), F.lit(0)) + 16)).first()[0]
        return None if (size or 0) > max_bytes else cls(entries.toArrow(), value_type, dictionary.sparkSession)

    def values(self, tokens: Column) -> Column:
        """The value of each token of an array, in order; null for a token that the dictionary lacks."""
        held = self._held

        def look_up(lists: pa.Array) -> pa.Array:
            keys, values = held.value
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            found = values.take(pc.index_in(lists.flatten().cast(keys.type), value_set=keys))
            ends = pa.array([0, *lengths.cumsum().tolist()], pa.int32())
            return pa.ListArray.from_arrays(ends, found, mask=lists.is_null())

        return F.arrow_udf(look_up, f"array<{self.value_type}>")(tokens)


def _entries(dictionary: DataFrame, key: str, value: str, value_type: str) -> DataFrame:
    """Each key ``k`` once, with its smallest value ``v``."""
    return (dictionary.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("k"))
            .agg(F.min(F.col(value).cast(value_type)).alias("v")))


def look_up_tokens(df: DataFrame, tokens_col: str, out_col: str, dictionary: DataFrame, key: str, value: str, value_type: str,
                   row_key: str | None = None, max_bytes: int = MAX_SHIPPED_BYTES) -> DataFrame:
    """Add ``out_col``: the dictionary's value for each token of ``tokens_col``, in order, null for unknown ones.

    For dictionaries too large for the plan. One of over ``max_bytes`` is joined and needs ``row_key``, a column whose
    value identifies a row; a stream cannot use it.
    """
    shipped = ShippedDictionary.load(dictionary, key, value, value_type, max_bytes)
    if shipped is not None:
        return df.withColumn(out_col, shipped.values(F.col(tokens_col)))
    if row_key is None:
        raise ValueError(f"a dictionary of over {max_bytes} bytes is joined on tokens and needs row_key")
    entries = _entries(dictionary, key, value, value_type)
    looked_up = (df.select(row_key, F.posexplode(tokens_col).alias("_pos", "k")).join(entries, "k", "left")
                 .groupBy(row_key).agg(F.sort_array(F.collect_list(F.struct("_pos", "v"))).alias("_pairs"))
                 .select(row_key, F.col("_pairs.v").alias(out_col)))
    none = F.when(F.col(tokens_col).isNotNull(), F.array().cast(f"array<{value_type}>"))
    return df.drop(out_col).join(looked_up, row_key, "left").withColumn(out_col, F.coalesce(out_col, none))
