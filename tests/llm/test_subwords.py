"""Subword encoding against the library that defines it, and exact round trips."""

import os

import pytest
import sentencepiece

from caseledger.llm.queries import piece_model
from caseledger.llm.subwords import decode_pieces, encode_texts

ODD = ["", None, " a", "a  b ", "a\nb\t\tc", "ﬁ Å ́é Ａ", "\x00x", "x​z", "漢字𐍈 ひ", " " * 40 + "x", "a" * 5000, "def f(x):\n    return 1"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pieces_equal_the_library_and_decode_exactly(spark, name):
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, pieces string")
    docs = docs.unionByName(odd.select("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = encode_texts(docs, model).persist()
    for row in encoded.collect():
        assert row.pieces == library.encode(texts[row.doc_id]) and row.exact
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == texts
    assert encode_texts(odd.limit(0), model).count() == 0


def test_texts_with_the_space_marker_are_not_exact(spark):
    docs = spark.createDataFrame([(1, "a▁b")], "doc_id long, text string")
    assert [r.exact for r in encode_texts(docs, piece_model()).collect()] == [False]
    unknown = spark.createDataFrame([(1, [99_999_999, -1, None]), (1, None)], "doc_id long, pieces array<int>")
    assert [r.text for r in decode_pieces(unknown, piece_model()).collect()] == ["", ""]
