import os
import random

import numpy as np
import pytest
import tiktoken

from reviewlens.llm.bytepairs import SPLIT_PATTERN, WIDEST, BytePairs, decode_bytes, encode_bytes
from tests.llm.conftest import documents

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coder():
    with open(RANK_FILE, "rb") as f:
        return BytePairs(f.read())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_equals_the_library(coder, library):
    rng = random.Random(3)
    signs = " " * 6 + "\n\tabcdeth.,'-0129éßçñА你好の\U0001F600ﬁ①\x85　"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += ["".join(rng.choice("abthea") for _ in range(n)) for n in (WIDEST - 1, WIDEST, WIDEST + 1, 3 * WIDEST)]
    texts += ["", " " * 50_000, "a" * 50_000, "they'll say <|endoftext|> isn't special", "\r\n \r\n\n  x"]
    encoded = coder.encode(texts)
    assert [ids(e) for e in encoded] == library.encode_ordinary_batch(texts)
    assert [coder.decode(e) for e in encoded] == [t.encode() for t in texts]


def test_every_character_splits_alike(coder, library):
    """Characters of every block of Unicode, between letters, digits and signs."""
    texts = [f"t{c}h 1{c}2 !{c}!{c} " for c in map(chr, range(0x20000)) if not 0xD800 <= ord(c) < 0xE000]
    assert [ids(e) for e in coder.encode(texts)] == library.encode_ordinary_batch(texts)


def test_round_trip_and_odd_rows(spark, odd, empty):
    docs = odd.unionByName(documents(spark, ["  Two  spaces\n", "日本語 \U0001F9EA"])).selectExpr("*", "'x' AS N_Tokens", "0 AS ids")
    encoded = encode_bytes(docs, RANK_FILE)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "n_tokens", "ids"]
    assert all(r.n_tokens * 4 == len(r.ids) for r in encoded.collect())
    back = decode_bytes(encoded, RANK_FILE)
    assert (sorted((str(r.doc_id), str(r.source), r.decoded.decode()) for r in back.collect())
            == sorted((str(r.doc_id), str(r.source), r.text or "") for r in docs.collect()))
    assert decode_bytes(encode_bytes(empty, RANK_FILE), RANK_FILE).count() == 0
