"""SentencePiece encoding and decoding with a compiled transducer.

The model is compiled into a weighted finite-state transducer that turns text into piece numbers: the normaliser,
then one arc per piece, then byte arcs for characters that no piece holds. The pieces of a byte-pair model come from
successive merges, which no sum of piece scores reproduces. Therefore a state remembers the last piece, and two pieces
may follow each other only where merging would leave them apart; other continuations have infinite weight. The
shortest path in the tropical semiring is then the segmentation that merging gives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from reviewlens.llm.textblocks import ranges

SPACE = "▁"
KNOWN_WORDS = 500_000
LONG_WORD = 20
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


class Transducer(dict):
    """Maps a word, with its leading spaces, to its piece numbers as packed 32-bit integers.

    Words are kept for reuse up to a limit.
    """

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int], dummy_prefix: bool):
        super().__init__()
        self.pieces, self.scores, self.byte_ids, self.dummy_prefix = pieces, scores, byte_ids, dummy_prefix
        #: Every beginning of a piece, and the longest piece that it begins with, if any.
        self.arcs: dict[str, str] = {}
        for beginning in sorted({p[:i] for p in pieces for i in range(1, len(p) + 1)}, key=len):
            self.arcs[beginning] = beginning if beginning in pieces else self.arcs.get(beginning[:-1], "")
        #: Neighbouring characters that some piece holds; between any others every path has a state of its own.
        self.neighbours = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        self.apart: dict[tuple[str, str], bool] = {}
        self.names = {i: p for p, i in pieces.items()} | dict(zip(byte_ids, map(lambda b: bytes([b]), range(256))))
        written = [self.names.get(i, b"") for i in range(max(self.names) + 1)]
        written = [w if isinstance(w, bytes) else w.replace(SPACE, " ").encode() for w in written]
        self.sizes = np.fromiter(map(len, written), np.int64, len(written))
        self.starts, self.written = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(written), np.uint8)
        joins_words = any(SPACE in p.lstrip(SPACE) for p in pieces)
        joins_signs = any(re.match(f"[{LATIN}][^{LATIN}]|[^{SPACE}{LATIN}][{LATIN}]", pair) for pair in self.neighbours)
        self.words = re.compile(r"(?s).+" if joins_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if joins_signs else
                                f"{SPACE}*(?:[{LATIN}]+|[^{SPACE}{LATIN}]+)|{SPACE}+")

    def __reduce__(self):
        return _restore, (self.pieces, self.scores, self.byte_ids, self.dummy_prefix)

    @classmethod
    def compile(cls, model_file: str) -> Transducer:
        """Read a byte-pair model with byte fallback; other kinds of model are refused."""
        with open(model_file, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        normalizer, trainer = model.normalizer_spec, model.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces:
            raise ValueError("only models whose normaliser keeps all characters are supported")
        reader = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        plain = [i for i in range(len(reader)) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))]
        return cls({reader.id_to_piece(i): i for i in plain}, {reader.id_to_piece(i): reader.get_score(i) for i in plain},
                   [reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)], normalizer.add_dummy_prefix)

    def merge(self, text: str) -> list[str]:
        """Join neighbours, best score first and leftmost among equals, until no two form a piece."""
        parts: list[str | None] = list(text)
        size, scores = len(parts), self.scores
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(-scores[p], i, p) for i in range(size - 1) if (p := text[i:i + 2]) in scores]
        heapify(heap)
        while heap:
            _, i, joined = heappop(heap)
            j = after[i]
            if parts[i] is None or j == size or parts[i] + parts[j] != joined:
                continue  # one of the two has joined another neighbour since
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size and (p := parts[left] + parts[after[left]]) in scores:
                    heappush(heap, (-scores[p], left, p))
        return [p for p in parts if p is not None]

    def may_follow(self, last: str, piece: str) -> bool:
        """True if merging leaves the two pieces apart; ``last`` is empty at the beginning."""
        if len(self.apart) > 2 * KNOWN_WORDS:
            self.apart.clear()
        found = self.apart[last, piece] = self.merge(last + piece) == [*filter(None, (last, piece))]
        return found

    def numbers(self, piece: str) -> list[int]:
        """The piece's number, or those of its bytes for a character that no piece holds."""
        number = self.pieces.get(piece)
        return [number] if number is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces along the one path of finite weight, searched depth first with the longest piece ahead.

        Only one path of finite weight leads to any place, so a place that leads nowhere is never tried again.
        """
        if SPACE * 2 in text:  # pieces of spaces alone have equal scores, so pairs do not decide
            return self.merge(text)
        arcs, apart, size = self.arcs, self.apart, len(text)
        path: list[str] = []
        dead: set[int] = set()
        start, last, piece = 0, "", None
        while start < size or piece is not None:
            if piece is None:  # a new place: find the longest piece that begins here
                end = min(start + 3, size) if text[start:start + 3] in arcs else start + 1
                while end <= size and (longest := arcs.get(text[start:end])) is not None:
                    piece = longest
                    end += 1
                piece = piece or text[start]
            while piece:
                if start + len(piece) not in dead:
                    if (known := apart.get((last, piece))) is None:
                        known = self.may_follow(last, piece)
                    if known:
                        break
                piece = arcs.get(piece[:-1], "")
            if piece:
                path.append(piece)
                start, last, piece = start + len(piece), piece, None
            else:  # give up the piece before and try a shorter one there
                dead.add(start)
                dropped = path.pop()
                start, last, piece = start - len(dropped), path[-1] if path else "", arcs.get(dropped[:-1], "")
        return path

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONG_WORD:  # parts between which no piece reaches are likelier to be known
            cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours), len(word)]
            if len(cuts) > 2:
                return b"".join([self[word[i:j]] for i, j in zip(cuts, cuts[1:])])
        path, pieces = self.shortest_path(word), self.pieces
        try:
            numbers = [pieces[p] for p in path]
        except KeyError:
            numbers = [n for p in path for n in self.numbers(p)]
        self[word] = found = array("i", numbers).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if not text:
            return np.zeros(0, np.int32)
        text = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(text))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that piece numbers stand for; bytes that form no character become U+FFFD."""
        names = self.names
        try:
            text = "".join(map(names.__getitem__, ids))
        except TypeError:  # byte pieces among them
            text = b"".join(n if isinstance(n, bytes) else n.encode() for n in map(names.__getitem__, ids)).decode("utf-8", "replace")
        text = text.replace(SPACE, " ")
        return text[1:] if self.dummy_prefix and text[:1] == " " else text

    def decode_column(self, lists: pa.ListArray) -> pa.Array:
        """The texts of a column of piece numbers; null for null."""
        ids = lists.flatten().to_numpy()
        ends = np.append(0, np.cumsum(self.sizes[ids]))[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))]
        data = self.written[ranges(self.starts[ids], self.sizes[ids])]
        if self.dummy_prefix:  # the space that encoding put before the text
            has_prefix = (np.diff(ends) > 0) & (data[np.minimum(ends[:-1], len(data) - 1)] == ord(" ")) if len(data) else np.zeros(len(lists), bool)
            data, ends = np.delete(data, ends[:-1][has_prefix]), ends - np.append(0, np.cumsum(has_prefix))
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:  # a sequence cut within a character
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))


_restored: list[tuple[tuple, Transducer]] = []


def _restore(*model) -> Transducer:
    """The transducer of a model sent to this process; later tasks get the same one, with the words it knows by then."""
    if not _restored or _restored[0][0] != model:
        _restored[:] = [(model, Transducer(*model))]
    return _restored[0][1]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Replace ``text`` by ``pieces``, the piece numbers of each text.

    A null text gives null, an empty one an empty list. Other columns stay; one named pieces is replaced. With ``decoded``,
    a column of that name holds the text decoded again, to see what a model will see. The compiled model goes to every
    task, so only the driver needs the file.
    """
    added = {"pieces": T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})
    docs = docs.drop(*[c for c in docs.columns if c.lower() in {a.lower() for a in added} and c != text])
    others = [f for f in docs.schema.fields if f.name != text]
    model = docs.sparkSession.sparkContext.broadcast(Transducer.compile(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                ids = [None if t is None else model.value.encode(t) for t in part[text].to_pylist()]
                sizes = [0 if x is None else len(x) for x in ids]
                flat = np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(flat),
                                                 mask=pa.array([x is None for x in ids]))
                back = [model.value.decode_column(lists)] if decoded else []
                yield pa.record_batch([*(part[f.name] for f in others), lists, *back], [*(f.name for f in others), *added])

    return docs.mapInArrow(run, T.StructType([*others, *(T.StructField(n, t) for n, t in added.items())]))


def decode_pieces(encoded: DataFrame, model_file: str, pieces: str = "pieces") -> DataFrame:
    """Replace ``pieces`` by ``text``, the text they stand for. Null gives null; a column named text is replaced."""
    encoded = encoded.drop(*[c for c in encoded.columns if c.lower() == "text" and c != pieces])
    others = [f for f in encoded.schema.fields if f.name != pieces]
    model = encoded.sparkSession.sparkContext.broadcast(Transducer.compile(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                yield pa.record_batch([*(part[f.name] for f in others), model.value.decode_column(part[pieces])],
                                      [*(f.name for f in others), "text"])

    return encoded.mapInArrow(run, T.StructType([*others, T.StructField("text", T.StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece numbers of every document, and the digest of the text decoded from them.

    The model defaults to the one in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model_file, decoded="decoded").select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))
