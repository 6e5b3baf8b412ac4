import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from reviewlens.llm.sentencepieces import Transducer, decode_pieces, encode_texts
from tests.llm.conftest import documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def transducer():
    return Transducer.compile(MODEL)


def test_equals_the_library(transducer):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(2)
    signs = " " * 6 + "\n\tabcdeth.,'-0129éßçñА你好の\U0001F600ﬁ①▁́</>s"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 20))) for _ in range(3000)]
    texts += [" " * n + "x" for n in range(40)] + ["The internationalisation of unbelievable misunderstandings, e.g. don't!"]
    assert [transducer.encode(t).tolist() for t in texts] == library.encode(texts)


def test_long_rows_of_spaces(transducer):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ["x" + " " * 5_000, " " * 4_999 + "y z"]
    assert [transducer.encode(t).tolist() for t in texts] == library.encode(texts)
    begun = time.process_time()
    assert transducer.decode(transducer.encode(" " * 1_000_000).tolist()) == " " * 1_000_000
    assert time.process_time() - begun < 20


def test_decoded_columns_equal_single_texts(transducer):
    ids = [transducer.encode(t).tolist() for t in ("", " two  spaces", "日本🧪\n", "plain")] + [None, transducer.encode("🧪").tolist()[:-1]]
    for lists in (ids, ids[:5], ids[:1], ids[4:5], []):
        column = transducer.decode_column(pa.array(lists, pa.list_(pa.int32())))
        assert column.to_pylist() == [None if x is None else transducer.decode(x) for x in lists]


def test_round_trip_and_odd_rows(spark, odd, empty):
    docs = odd.unionByName(documents(spark, ["  Two  spaces\n", "日本語 \U0001F9EA"])).selectExpr("*", "0 AS pieces")
    encoded = encode_texts(docs, MODEL)
    back = decode_pieces(encoded, MODEL)
    rows = lambda df: sorted(str((r.doc_id, r.source, r.text)) for r in df.collect())
    assert rows(back) == rows(docs)
    assert rows(encode_texts(docs, MODEL, decoded="again").withColumnRenamed("again", "text")) == rows(docs)
    assert encode_texts(empty, MODEL).count() == 0
