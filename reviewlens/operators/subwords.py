"""Subword encoding for transformer input: WordPiece tokens with ``[UNK]``, ``[CLS]`` and ``[SEP]`` markers
and segment ids.

The vocabulary is built from the corpus with Spark: frequent words plus every character seen, as word starts
and as ``##`` continuations. Spark splits the texts into words; the executors match each distinct word of an
Arrow batch once against the vocabulary and put the pieces in the places of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPECIAL = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
WORD_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def split_words(text: str) -> Column:
    """Lower-cased words and single signs of a text column."""
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_PIECES), 0)


def build_vocabulary(texts: DataFrame, text_col: str = "text", max_words: int = 8000) -> list[str]:
    """Special tokens, then every character and the ``max_words`` most frequent lower-cased words of the corpus.

    Unicode bounds the number of characters.
    """
    words = texts.select(F.explode(split_words(text_col)).alias("w"))
    frequent = words.groupBy("w").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "w").limit(max_words)
    chars = (words.select(F.explode(F.split("w", "")).alias("c")).filter("c != ''")
             .groupBy("c").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "c"))
    pieces = [p for r in chars.collect() for p in (r["c"], "##" + r["c"])]
    return list(dict.fromkeys([*SPECIAL, *pieces, *(r["w"] for r in frequent.collect())]))


def match_pieces(word: str, vocab: dict[str, int], longest: int) -> list[int]:
    """Numbers of the pieces of a word, each the longest that fits; ``[UNK]`` alone where none fits."""
    found, at = [], 0
    while at < len(word):
        lead = "##" if at else ""
        end = next((e for e in range(min(len(word), at + longest), at, -1) if lead + word[at:e] in vocab), None)
        if end is None:
            return [vocab["[UNK]"]]
        found.append(vocab[lead + word[at:end]])
        at = end
    return found


def encode_subwords(df: DataFrame, text_col: str, vocab: list[str], id_col: str = "_id", pair_col: str | None = None) -> DataFrame:
    """Per row: WordPiece ``tokens``, their ``input_ids`` and ``type_ids`` (segment 0, or 1 for the pair
    text), with ``[CLS]`` first and ``[SEP]`` after each segment. Texts are encoded whole. Null text
    gives nulls, a null pair text no second segment."""
    shared = df.sparkSession.sparkContext.broadcast(vocab)
    end = F.array(F.lit("[SEP]"))
    words = F.concat(F.array(F.lit("[CLS]")), split_words(text_col), end)
    if pair_col:
        words = F.when(F.col(pair_col).isNull(), words).otherwise(F.concat(words, split_words(pair_col), end))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbers = pa.array(shared.value), {w: i for i, w in enumerate(shared.value)}
        longest = max(map(len, shared.value))
        for batch in batches:
            lists = batch["words"]
            words = lists.flatten().dictionary_encode()
            pieces = [match_pieces(w, numbers, longest) for w in words.dictionary.to_pylist()]
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            first = np.cumsum(sizes) - sizes
            word = words.indices.to_numpy()
            ends = np.append(0, np.cumsum(sizes[word]))
            places = np.repeat(first[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
            ids = pa.array(np.array([i for p in pieces for i in p], np.int32)[places])
            rows = pa.array(ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))].astype(np.int32))
            columns = [pa.ListArray.from_arrays(rows, x, mask=lists.is_null()) for x in (names.take(ids), ids)]
            yield pa.record_batch([batch[id_col], *columns], [id_col, "tokens", "input_ids"])

    encoded = df.select(F.col(id_col).cast("string"), words.alias("words")).mapInArrow(
        encode, f"`{id_col}` string, tokens array<string>, input_ids array<int>")
    segment = F.array_position("tokens", "[SEP]").cast("int")
    return encoded.withColumn("type_ids", F.concat(F.array_repeat(F.lit(0), segment),
                                                   F.array_repeat(F.lit(1), F.size("tokens") - segment)))
