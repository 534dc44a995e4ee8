"""Pieces against the sentencepiece library, for a BPE and a unigram model of the same pieces."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from kennel.llm.piece_encoding import PieceModel, decode_documents, encode_documents
from kennel.llm.queries import tokenizer_file


def serialized(kind: int) -> bytes:
    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = kind
    return model.SerializeToString()


# Made-up texts with runs of spaces, unknown characters, long words and line ends.
ODD = ["", " ", "   ", "a", "  Hello   world \n\n x\t語é𝔘𝔘 ", "<s> <0x41> </s>", "x" * 3000, "naïve – “quotes”…\r\n", "\n", "ab" * 500 + "𝔘"]


@pytest.mark.parametrize("kind", [1, 2])
def test_equals_the_library(spark, data_dir, kind):
    model, library = PieceModel(serialized(kind)), sentencepiece.SentencePieceProcessor(model_proto=serialized(kind))
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(200 if kind == 2 else 40).collect()
    dice = random.Random(6)
    texts = ODD + [row["text"] for row in rows] + ["".join(dice.choices("aeinst  .\n", k=60)) for _ in range(200)]
    encoded = [pieces.tolist() for pieces in model.encode(texts)]
    if kind == 2:
        assert encoded == [library.encode(text) for text in texts]
    else:  # the library adds up in single precision, so ways of nearly equal worth may differ
        worth = lambda pieces: sum(library.get_score(piece) for piece in pieces)
        assert [worth(pieces) for pieces in encoded] == pytest.approx([worth(library.encode(text)) for text in texts], rel=1e-3)
    assert model.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist() == texts


def test_columns_nulls_and_empty_tables(spark):
    model = PieceModel(serialized(2))
    rows = spark.createDataFrame([("a b", 1, "old"), (None, 2, "old"), ("", 3, "old")], "text string, id int, pieces string")
    encoded = encode_documents(rows, model)
    assert encoded.columns == ["text", "id", "pieces"]
    assert {row["id"]: row["pieces"] for row in encoded.collect()} == {1: [264, 287], 2: None, 3: []}
    assert {row["id"]: row["decoded"] for row in decode_documents(encoded, model).collect()} == {1: "a b", 2: None, 3: ""}
    assert decode_documents(encode_documents(rows.limit(0), model), model).count() == 0
    both = encode_documents(rows, model, decoded="again").collect()
    assert {row["id"]: row["again"] for row in both} == {1: "a b", 2: None, 3: ""}
