"""Stretches of words that repeat with a fixed period, such as looping model output or pasted-over boilerplate.

Every stretch of 1, 2, 4, 8 ... words gets a number, equal for equal stretches, made from the numbers of its two halves.
Where a stretch occurs again within twice its length, its occurrences lie at equal distances, and that distance is the
period of the words there. Neighbouring places with one distance are joined, which extends the run to both its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.textblocks import text_slices



def find_runs(words: np.ndarray, min_words: int = 6, min_periods: int = 4) -> np.ndarray:
    """Start, length and smallest period of each run in a sequence of word numbers, by start, then period.

    A run repeats with its period, is at least ``min_words`` long and at least ``min_periods`` (3 or more) periods long,
    and neither neighbour continues it. Documents can be searched together if they share no word numbers.
    """
    places, names, size = np.arange(len(words)), words, 1
    dense = np.empty(len(words), np.int64)
    found = [np.zeros((0, 3), np.int64)]
    while len(places):
        order = np.argsort(names, kind="stable")  # equal stretches together, each at ascending places
        ordered = places[order]
        again = names[order[1:]] == names[order[:-1]]
        gaps = np.diff(ordered)
        # A period has one size at which it is looked for: the smallest that is not below it.
        hits = np.flatnonzero(again & (gaps <= size) & (2 * gaps > size))
        hits = hits[np.argsort(ordered[hits])]
        at, period = ordered[hits], gaps[hits]
        heads = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        tails = np.append(heads, len(at))[1:] - 1
        length = at[tails] - at[heads] + period[heads] + size
        runs = np.stack([at[heads], length, period[heads]], axis=1)
        found.append(runs[length >= np.maximum(min_words, min_periods * period[heads])])
        # A stretch twice as long can only occur again if both its halves do.
        repeated = np.append(again, False) | np.append(False, again)
        dense[:] = -1
        dense[ordered[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
        places = np.flatnonzero(dense[:len(words) - size] >= 0)
        places = places[dense[places + size] >= 0]
        names = dense[places] * (len(words) + 1) + dense[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes | None], min_words: int, min_periods: int) -> tuple[list[list[dict]], list[bytes]]:
    """Runs of each text, and each text with only the first period of every run."""
    split = [(t or b"").split() for t in texts]  # at ASCII white space
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes)
    codes = pa.array(list(chain(*split)), pa.binary()).dictionary_encode()
    words = np.repeat(np.arange(len(split)), sizes) * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    runs = find_runs(words, min_words, min_periods)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(edges) == 0
    found: list[list[dict]] = [[] for _ in split]
    for text, (start, length, period) in zip(np.searchsorted(ends, runs[:, 0], "right").tolist(), runs.tolist()):
        start -= int(ends[text] - sizes[text])
        found[text].append({"start": start, "length": length, "period": period})
    left = [b" ".join(compress(w, stays[end - len(w):end].tolist()) if f else w) for w, f, end in zip(split, found, ends.tolist())]
    return found, left


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Find the periodic runs of words in every text and keep only the first period of each.

    Words are maximal stretches of characters other than ASCII white space. Returns the input rows and columns with
    ``text`` collapsed, its words joined by single spaces, and ``runs``: start (in words, from 0), length and period of
    each run in the input text, by start, then period. Overlapping runs each count; a word goes if any run holds it
    after that run's first period.

    A null or blank text becomes empty and has no runs. Repeated rows give equal results. An input column named runs is
    replaced. A text is searched as a whole, so it must fit one task's memory some twenty times.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "runs" and c != text])
    schema = T.StructType([*(T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.schema.fields),
                           T.StructField("runs", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])))])
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                found, left = _search(part[text].cast(pa.binary()).to_pylist(), min_words, min_periods)
                collapsed = pa.array(left, pa.binary()).cast(pa.string())
                yield pa.record_batch([*(collapsed if n == text else part[n] for n in part.schema.names), pa.array(found, kind)],
                                      [*part.schema.names, "runs"])

    return docs.mapInArrow(run, schema)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run (the first of equals), and digests of all runs and of what is left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
                    (-F.col("_longest.shorter")).alias("length"), F.col("_longest.period").alias("period"),
                    F.floor(F.lit(-1000) * F.col("_longest.shorter") / F.col("_longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
