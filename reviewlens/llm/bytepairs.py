"""Byte-level byte-pair encoding and decoding with a rank file, many words at a time.

A text is cut by a split pattern, and each part is encoded by itself. Parts that a worker has not met yet are laid out
as rows of padded matrices, one matrix for each range of lengths. In each round every row merges its leftmost pair of
lowest rank, so all rows of a matrix grow shorter by one column; rows without a pair left are done and leave it.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.textblocks import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
PAD = np.int32(2**31 - 2)  # no token: it pairs with nothing
FREE = np.uint64(2**64 - 1)
WIDEST = 256  # bytes of the longest part that is merged in a matrix
ROWS = 8_192
KNOWN_PARTS = 500_000


class PairTable:
    """The pairs of tokens that merge, in an open hash table that is read for many pairs at once."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(pairs)).bit_length() + 2)
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.merged = np.full(1 << bits, FREE), np.full(1 << bits, NONE)
        slots = self._slots(pairs)
        while len(pairs):
            free = self.keys[slots] == FREE
            self.keys[slots[free]] = pairs[free]  # of several pairs that want one slot, the last gets it
            placed = self.keys[slots] == pairs
            self.merged[slots[placed]] = merged[placed]
            pairs, merged, slots = pairs[~placed], merged[~placed], (slots[~placed] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, which is also its rank, or ``NONE``."""
        keys = self.key(left, right)
        slots = self._slots(keys)
        met = self.keys[slots]
        found = np.where(met == keys, self.merged[slots], NONE)
        open_ = np.nonzero((met != keys) & (met != FREE))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & self.last
            met = self.keys[slots[open_]]
            hit = met == keys[open_]
            found[tuple(i[hit] for i in open_)] = self.merged[slots[open_][hit]]
            open_ = tuple(i[~hit & (met != FREE)] for i in open_)
        return found


class BytePairs:
    """Encoder and decoder of one rank file. It remembers the ids of parts it has met, as packed integers."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        halves = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, merged = np.array(halves, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(PairTable.key(left, right), merged)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a matrix whose last column is padding; yields numbers of finished rows and their ids."""
        rows = np.arange(len(ids))
        ranks = np.full(ids.shape, NONE)
        ranks[:, :-1] = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                return
            every, shape = np.arange(len(rows)), (len(rows), ids.shape[1] - 1)
            ids[every, at] = best
            stays = np.ones(ids.shape, bool)
            stays[every, at + 1] = False
            ids, ranks = ids[stays].reshape(shape), ranks[stays].reshape(shape)
            ranks[every, at] = self.pairs.find(best, ids[every, at + 1])
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self.pairs.find(ids[inner, before], best[inner])

    def merge_long(self, part: bytes) -> bytes:
        """Packed ids of one long part: the same merges in the same order, taken from a heap instead of a matrix."""
        ids = self.bytes[np.frombuffer(part, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        tokens, ranks = self.tokens, self.ranks

        def rank(i: int) -> int | None:
            return ranks.get(tokens[ids[i]] + tokens[ids[after[i]]]) if after[i] < len(ids) else None

        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i = heapq.heappop(heap)
            if ids[i] is None or rank(i) != merged:
                continue  # one of the two has merged with another neighbour since
            ids[i], ids[after[i]], after[i] = merged, None, after[after[i]]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def learn(self, parts: Iterable[str]) -> None:
        """Encode parts and remember their ids."""
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for part in parts:
            data = part.encode("utf-8", "replace")
            if (rank := self.ranks.get(data)) is not None:
                self.known[part] = rank.to_bytes(4, "little")
            elif len(data) > WIDEST:
                self.known[part] = self.merge_long(data)
            else:
                rows.setdefault((len(data) - 1).bit_length(), []).append((part, data))
        for bits, same in rows.items():
            for at in range(0, len(same), ROWS):
                names, data = zip(*same[at:at + ROWS])
                sizes = np.fromiter(map(len, data), np.int64, len(data))
                ids = np.full((len(data), (1 << bits) + 1), PAD)
                ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(data), np.uint8)]
                for numbers, merged in self.merge_rows(ids):
                    real = merged != PAD
                    packed, ends = merged[real].astype("<u4").tobytes(), (4 * real.sum(axis=1).cumsum()).tolist()
                    for number, start, end in zip(numbers.tolist(), [0, *ends], ends):
                        self.known[names[number]] = packed[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.split(text) for text in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        self.learn(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_restored: dict[tuple[bytes, str], BytePairs] = {}


def _restore(rank_file: bytes, pattern: str) -> BytePairs:
    """The coder of a rank file; later tasks of a worker get the same one, with the parts it knows by then."""
    if (rank_file, pattern) not in _restored:
        _restored.clear()
        _restored[rank_file, pattern] = BytePairs(rank_file, pattern)
    return _restored[rank_file, pattern]


def _convert(rows: DataFrame, rank_file: str, pattern: str, column: str, added: dict[str, T.DataType], work) -> DataFrame:
    """Replace ``column`` by the ``added`` ones, which ``work`` makes from a slice of it and the coder."""
    spark = rows.sparkSession
    # The file is a vocabulary of fixed size; it is read by Spark, so it may lie in any storage.
    ranks = bytes(spark.read.format("binaryFile").load(rank_file).select("content").first()[0])
    shared = spark.sparkContext.broadcast(ranks)
    rows = rows.drop(*[c for c in rows.columns if c.lower() in added and c != column])
    others = [f for f in rows.schema.fields if f.name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _restore(shared.value, pattern)
        for batch in batches:
            for part in text_slices(batch, column):
                yield pa.record_batch([*(part[f.name] for f in others), *work(coder, part[column])],
                                      [*(f.name for f in others), *added])

    return rows.mapInArrow(run, T.StructType([*others, *(T.StructField(n, t) for n, t in added.items())]))


def encode_bytes(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``ids``, the token ids as packed little-endian unsigned 32-bit integers.

    A null or empty text gives no ids. Bytes of any text can be encoded, so nothing becomes an unknown token; text that
    looks like a special token is ordinary text. Repeated rows are encoded alike. Other columns stay, but one that
    bears the name of a result column is replaced. An empty table gives an empty result.
    """
    def work(coder: BytePairs, column: pa.Array) -> list[pa.Array]:
        ids = coder.encode([t or "" for t in column.to_pylist()])
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

    return _convert(docs, rank_file, pattern, text, {"n_tokens": T.LongType(), "ids": T.BinaryType()}, work)


def decode_bytes(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """Replace packed ``ids`` by ``decoded``, the bytes they stand for; null ids give none.

    Bytes and not text, since a sequence cut between two tokens may end within a character.
    """
    def work(coder: BytePairs, column: pa.Array) -> list[pa.Array]:
        return [pa.array([coder.decode(i or b"") for i in column.to_pylist()], pa.binary())]

    return _convert(encoded, rank_file, SPLIT_PATTERN, ids, {"decoded": T.BinaryType()}, work)


def byte_encoded_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them, to compare with another encoder.

    The rank file defaults to the one in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_bytes(docs, rank_file).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode_bytes(encoded, rank_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
