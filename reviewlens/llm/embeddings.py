"""Near-duplicate vectors by cosine, found through randomly rotated one-bit codes.

The sign pattern of a rotated unit vector, with one stored correction factor, estimates the cosine to any other vector
without bias, and its error is bounded with high confidence. Only pairs whose upper bound reaches the threshold are
computed exactly. Pairs are sought within the cells of a coarse index that each vector enters several times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.components import connected_components
from reviewlens.runtime import fresh_path

SAMPLE = 20_000
ROWS_AT_ONCE = 1_024
CONFIDENCE = 4.0  # in standard errors of the estimate


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of a list column, all of ``size`` finite numbers, scaled to length one in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def fit_centres(rows: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Centres of a spherical k-means over a sample."""
    centres = rows[np.random.default_rng(3).permutation(len(rows))[:cells]]
    for _ in range(steps):
        nearest = np.argmax(rows @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        found, heads = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(rows[order], heads, axis=0)
        centres = centres.copy()
        centres[found] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


class Codes:
    """One-bit codes of unit vectors after rotation, with their correction factors and error bounds."""

    def __init__(self, rotated: np.ndarray):
        size = rotated.shape[1]
        self.signs = np.where(rotated > 0, 1, -1).astype(np.float32)
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(size)  # inner product of the vector with its own code
        self.scale = (1 / (factor * np.sqrt(size))).astype(np.float32)
        self.error = (CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0) / size) / factor).astype(np.float32)

    def may_reach(self, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, coded vector) whose estimated cosine plus its error reaches the threshold."""
        estimate = queries @ self.signs.T * self.scale
        return np.nonzero(estimate + self.error >= threshold)


def _assign(centres, size: int, probes: int):
    """Arrow function: the nearest cells of each vector, in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit_rows(batch["vector"], size) @ centres.value.T if len(batch) else np.zeros((0, probes))
            cells = np.sort(np.argpartition(-near, probes - 1, axis=1)[:, :probes], axis=1).astype(np.int32)
            cells = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, probes, dtype=np.int32), pa.array(cells.ravel()))
            yield pa.record_batch([*batch.columns, cells], [*batch.schema.names, "cells"])

    return run


def _search_units(size: int, threshold: float):
    """Arrow function over rows sorted by unit: each vector's links in the unit and one vector it is connected to."""
    turn = rotation(size)

    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        cell, first, second = (table[c][0].as_py() for c in ("cell", "first", "second"))
        part, node, weight = (table[c].to_numpy() for c in ("part", "node", "weight"))
        rows = unit_rows(table["vector"].chunk(0), size)
        cells = table["cells"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        rotated = rows @ turn
        codes, queries = Codes(rotated[right]), rotated[left].astype(np.float32)
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for at in range(0, len(left), ROWS_AT_ONCE):
            a, b = codes.may_reach(queries[at:at + ROWS_AT_ONCE], threshold)
            a, b = left[a + at], right[b]
            if first == second:
                a, b = a[a < b], b[a < b]
            for i in range(0, len(a), 1 << 17):
                x, y = a[i:i + (1 << 17)], b[i:i + (1 << 17)]
                near = np.einsum("ij,ij->i", rows[x], rows[y]) >= threshold
                x, y = x[near], y[near]
                # A pair that meets in several cells counts in the first of them.
                shared = np.where((cells[x][:, :, None] == cells[y][:, None, :]).any(axis=2), cells[x], 1 << 30)
                own = shared.min(axis=1) == cell
                x, y = x[own], y[own]
                links += np.bincount(x, weight[y], len(rows)).astype(np.int64)
                links += np.bincount(y, weight[x], len(rows)).astype(np.int64)
                x, y = label[x], label[y]
                while (apart := x != y).any():
                    x, y = x[apart], y[apart]
                    parent = np.arange(len(rows))
                    np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
                    while (parent[parent] != parent).any():
                        parent = parent[parent]
                    label, x, y = parent[label], parent[x], parent[y]
        some = np.flatnonzero(links)
        return pa.record_batch([pa.array(node[some]), pa.array(links[some]), pa.array(node[label[some]])],
                               ["node", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            unit = batch["unit"].to_numpy()
            heads = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])) if len(unit) else []
            for at, to in zip(heads, [*heads[1:], len(unit)]):
                if held and held[0]["unit"][0].as_py() != unit[at]:
                    yield solve(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(at, to - at))
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def probes_for(cells: int) -> int:
    """Cells that each vector enters. Vectors at cosine 0.9 then share one in over 99% of cases, at any number of cells."""
    return min(cells, max(4, round(cells ** 0.25)))


def _search_length(rows: DataFrame, size: int, root: str, threshold: float, probes: int | None, cell_rows: int, max_cells: int,
                   max_unit: int) -> DataFrame:
    """key, n_links and component_id of the different vectors among ``rows``, all of one ``size``."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    rows.groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("vector").alias("vector")
                            ).write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    cells = min(max_cells, max(1, classes.count() // cell_rows), len(sample))
    probes = min(probes or probes_for(cells), cells)
    centres = spark.sparkContext.broadcast(fit_centres(unit_rows(sample, size), cells))
    # Cells with many vectors are dealt into parts; every pair of parts is a unit of search.
    assigned = T.StructType([*classes.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))])
    classes.mapInArrow(_assign(centres, size, probes), assigned).write.parquet(f"{root}/assigned")
    entries = spark.read.parquet(f"{root}/assigned").withColumn("cell", F.explode("cells"))
    parts = F.broadcast(entries.groupBy("cell").agg(F.ceil(F.count("*") / max_unit).cast("int").alias("parts")))  # max_cells rows
    own = F.col("part")
    units = (entries.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"first": F.least(own, "other"), "second": F.greatest(own, "other")})
             .withColumn("unit", F.xxhash64("cell", "first", "second"))
             .select("unit", "cell", "first", "second", "part", "node", "weight", "vector", "cells"))
    (units.repartition("unit").sortWithinPartitions("unit", "node")
     .mapInArrow(_search_units(size, threshold), "node long, links long, other long").write.parquet(f"{root}/links"))
    links = spark.read.parquet(f"{root}/links")
    found = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (classes.select("key", "node", "weight").join(counts, "node", "left").join(found, "node", "left")
            .select("key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                    F.coalesce("component", "node").alias("component_id")))


def link_similar_vectors(vectors: DataFrame, vector: str = "embedding", threshold: float = 0.9, probes: int | None = None,
                         cell_rows: int = 500, max_cells: int = 16_384, max_unit: int = 4_000) -> DataFrame:
    """Link all vectors (by vec_id) whose cosine is at least ``threshold``.

    Returns vec_id, n_links (vectors linked directly), component_id (smallest vec_id reachable over links, itself
    included) and kept (vec_id is component_id). Every link reported has an exact cosine of at least the threshold. A
    pair is missed if its vectors share none of their ``probes`` nearest cells, or, rarely, if the estimate errs by
    over four standard errors. The cells are fitted on a sample of at most 20,000 vectors; all vectors are indexed.

    Vectors of different lengths never link; each length is searched by itself. Equal vectors are searched once and
    counted as often as they occur. A cell with more than ``max_unit`` different vectors is searched in parts, pair by
    pair. Vectors that are null, empty, zero, or that hold a null or non-finite number link with nothing. Repeated rows
    are vectors of their own with one vec_id. Rows without vec_id link with nothing. Other columns are ignored.
    """
    spark = vectors.sparkSession
    root = fresh_path(spark, "similar_vectors")
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(good & F.col("vec_id").isNotNull(), F.col(vector)).alias("vector"))
    keyed = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    searched = keyed.filter("key is not null")
    lengths = [r[0] for r in searched.select(F.size("vector")).distinct().collect()]
    for size in lengths:
        (_search_length(searched.filter(F.size("vector") == size), size, f"{root}/{size}", threshold, probes, cell_rows, max_cells, max_unit)
         .write.parquet(f"{root}/result/length={size}"))
    result = spark.read.parquet(f"{root}/result") if lengths else spark.createDataFrame([], "key long, n_links long, component_id long")
    return (keyed.select("vec_id", "key").join(result, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal vectors among all embeddings."""
    return link_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
