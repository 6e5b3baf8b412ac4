"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts once per text and is scaled by its naive Bayes log-count ratio, so the logistic regression starts
from how much more often toxic texts hold it. The model is trained on labelled documents and then small enough to go
to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.textblocks import ranges, rolling_hash, text_blocks
from reviewlens.runtime import fresh_path

ORDERS = (4, 6)
SLOT_BITS = 19
SMOOTHING = 1.0
TRAINING_TASKS = 8  # each returns one count per slot and class

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


@dataclass
class Model:
    """Weight of each n-gram slot (zero for those without use) and the bias."""

    weights: np.ndarray
    bias: float


def _slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order of n-grams: their slots, and the text each belongs to."""
    data = _LOWER[data]
    for order in ORDERS:
        counts = np.maximum(np.diff(offsets) - order + 1, 0)
        hashes = rolling_hash(data, order)[ranges(offsets[:-1], counts)]
        yield ((hashes ^ np.uint64(order)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.repeat(np.arange(len(counts)), counts)


def _present(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, slot) once, of the slots that ``wanted`` marks."""
    pairs = []
    for slot, text in _slots(data, offsets):
        if wanted is not None:
            hit = wanted[slot]
            slot, text = slot[hit], text[hit]
        pairs.append((text << SLOT_BITS) | slot)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: the number of texts of each class, and of those that hold each slot."""
    found, texts = np.zeros((2, 1 << SLOT_BITS), np.int32), np.zeros(2, np.int64)
    for batch in batches:
        label = batch["label"].to_numpy()
        texts += np.bincount(label, minlength=2)
        for row, data, offsets in text_blocks(batch["text"]):
            text, slot = _present(data, offsets, None)
            toxic = label[row + text] == 1
            found[1] += np.bincount(slot[toxic], minlength=1 << SLOT_BITS).astype(np.int32)
            found[0] += np.bincount(slot[~toxic], minlength=1 << SLOT_BITS).astype(np.int32)
    if texts.any():
        yield pa.record_batch([pa.array([found.tobytes()]), pa.array([texts.tobytes()])], ["found", "texts"])


def _select_features(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.zeros(0, np.int32)] * len(batch)
            for row, data, offsets in text_blocks(batch["text"]):
                text, slot = _present(data, offsets, wanted.value)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                features[row:row + len(offsets) - 1] = [slot[i:j].astype(np.int32) for i, j in zip(cuts, cuts[1:])]
            yield pa.record_batch([batch["label"], pa.array(features, pa.list_(pa.int32()))], ["label", "slots"])

    return run


def _fit_logistic(features: list[np.ndarray], label: np.ndarray, ratio: np.ndarray, strength: float,
                  steps: int = 200) -> tuple[np.ndarray, float]:
    """Regularised logistic regression over present features, each with its ratio as value (Adam, full batches)."""
    slot = np.concatenate(features)
    row = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features])
    used, column = np.unique(slot, return_inverse=True)
    value = ratio[slot]
    w, first, second = (np.zeros(len(used) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(row, w[column] * value, len(label)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - label) / len(label)
        slope = np.append(np.bincount(column, error[row] * value, len(used)), error.sum())
        slope[:-1] += strength * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w = w - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    weights = np.zeros(len(ratio))
    weights[used] = w[:-1] * ratio[used]
    return weights, float(w[-1])


def train_toxicity_model(labelled: DataFrame, max_features: int = 2_000, min_documents: int = 3,
                         strength: float = 1e-4) -> Model:
    """Fit the classifier on rows of text and label (0 or 1). Without rows of both classes it scores all texts alike."""
    spark = labelled.sparkSession
    found, texts = np.zeros((2, 1 << SLOT_BITS), np.int64), np.zeros(2, np.int64)
    for part in labelled.coalesce(TRAINING_TASKS).mapInArrow(_count_documents, "found binary, texts binary").collect():
        found += np.frombuffer(part.found, np.int32).reshape(2, -1)
        texts += np.frombuffer(part.texts, np.int64)
    if not texts.all():
        return Model(np.zeros(1 << SLOT_BITS, np.float32), float(np.log((texts[1] + 1) / (texts[0] + 1))))
    smooth = found + SMOOTHING
    ratio = np.log(smooth[1] / (texts[1] + 2 * SMOOTHING)) - np.log(smooth[0] / (texts[0] + 2 * SMOOTHING))
    # The n-grams whose share among toxic texts differs most, in standard errors.
    common = found.sum(axis=0) / texts.sum()
    spread = np.sqrt(np.maximum(common * (1 - common), 1e-12) * (1 / texts).sum())
    score = np.abs(found[1] / texts[1] - found[0] / texts[0]) / spread * (found.sum(axis=0) >= min_documents)
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[np.argsort(-score)[:max_features]] = True
    wanted &= score > 3
    chosen = labelled.mapInArrow(_select_features(spark.sparkContext.broadcast(wanted)),
                                 "label int, slots array<int>").toArrow()
    slots = chosen["slots"].combine_chunks()
    ends = np.append(0, np.cumsum(pc.list_value_length(slots).to_numpy()))
    flat = slots.flatten().to_numpy()
    features = [flat[i:j] for i, j in zip(ends, ends[1:])]
    weights, bias = _fit_logistic(features, chosen["label"].to_numpy(), ratio, strength)
    return Model(weights.astype(np.float32), bias)


def _score(model, names: list[str], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.value.weights != 0
        for batch in batches:
            margin = np.full(len(batch), model.value.bias)
            for row, data, offsets in text_blocks(batch[text]):
                at, slot = _present(data, offsets, used)
                margin[row:row + len(offsets) - 1] += np.bincount(at, model.value.weights[slot], len(offsets) - 1)
            score = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            yield pa.record_batch([*(batch[n] for n in names), pa.array(score)], [*names, "score"])

    return run


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1; a higher one means a likelier toxic text. Null and empty texts get the bias alone.

    An input column named score is replaced; repeated rows get equal scores.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "score"])
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model), docs.columns, text), schema)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = 15_000) -> DataFrame:
    """Texts and labels to learn from: at most ``max_rows`` documents, none held out, in the classes' own proportions."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", F.col("toxic").cast("int").alias("label"))
    path = fresh_path(docs.sparkSession, "toxicity_rows")
    docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity_model(training_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
