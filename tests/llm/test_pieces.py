import random

import numpy as np
import pytest
import sentencepiece

from cartwheel.llm.pieces import PieceCodec, decode_documents, default_model, encode_documents, token_digests

# Made-up texts with what splits, merges or folds in special ways.
PARTS = ["a", "b", "the", " ", "  ", "\n", "é", "漢", "😀", "▁", ".", "1", "23", "er", "aaaa", "\t", " " * 17, "<s>", "<0x41>", "²"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def texts():
    pick = random.Random(3)
    made = ["".join(pick.choice(PARTS) for _ in range(pick.randint(1, 60))) for _ in range(3000)]
    return ["", " ", "a" * 5000, "aba" * 999, *(" " * n + "x" for n in range(1, 70)), *(" " * n for n in range(1, 70)), *made]


def test_ids_and_decoded_texts_equal_the_library(library):
    codec, given = PieceCodec(default_model()), texts()
    ids, counts = codec.encode(given)
    ends = np.cumsum(counts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == library.encode(given)
    assert codec.decode(ids, counts) == [library.decode(x) for x in library.encode(given)]


def test_documents_round_trip_with_odd_rows(spark, library):
    rows = [(1, "Hello  world\n", "x"), (2, None, "x"), (3, "", "x"), (4, "long " * 300_000, "x"), (5, "Hello  world\n", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_documents(documents, default_model())
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert got[1] == got[5] == library.encode("Hello  world\n") and got[2] == got[3] == []
    back = {r.doc_id: r.text for r in decode_documents(encoded, default_model()).collect()}
    assert back == {i: text or "" for i, text, _ in rows}
    assert token_digests(documents, default_model()).filter("n_tokens = 0").count() == 2
    assert token_digests(documents.limit(0), default_model()).count() == 0
