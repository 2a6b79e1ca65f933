import hashlib
import random

import pytest
import tiktoken

from donorlens.llm import bpe
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def reference():
    ranks = bpe.Ranks.read(bpe.default_ranks_path()).ranks
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_match_tiktoken(reference):
    pick = random.Random(2)
    pieces = {"a" * n for n in (1, 2, 3, 7, 8, 63, 64, 65, 500)} | {"é" * 40, "日本語" * 30, "ab" * 300, "  \n\n", " " * 90, "我们正在测试没有空格的长文本" * 9, "字" * 400}
    pieces |= {"".join(pick.choices("abcdeinorst", k=pick.randint(1, 90))) for _ in range(3000)}
    got = bpe.encode_pieces([*pieces], bpe.Ranks.read(bpe.default_ranks_path()))
    for piece in pieces:
        assert list(got[piece]) == reference._core_bpe.encode_single_piece(piece.encode()), piece


def test_documents_match_tiktoken_and_round_trip(spark, reference):
    for folder in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()}
        got = bpe.encoded_documents(spark, data_dir(folder)).collect()
        assert len(got) == len(texts)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for r in got:
            ids = reference.encode_ordinary(texts[r.doc_id])
            assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids)).encode()))
            assert r.decoded_sha256 == sha(texts[r.doc_id].encode())


def test_null_texts_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2), ("<|endoftext|> it's", 3)], "text string, tokens int")
    got = bpe.decode_tokens(bpe.encode_texts(docs)).collect()
    assert [(len(r.tokens), bytes(r.decoded)) for r in got][:2] == [(0, b""), (0, b"")]
    assert bytes(got[2].decoded) == b"<|endoftext|> it's"
    assert bpe.encode_texts(docs.where("false")).count() == 0
