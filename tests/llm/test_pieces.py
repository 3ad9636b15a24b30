"""Tests for SentencePiece encoding and decoding, validated against the SentencePiece library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelspark.llm.jobs import tokenize_documents
from panelspark.llm.pieces import (
    DEFAULT_MODEL,
    Encoder,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from panelspark.llm.suffix_array import PatternSet, to_codes
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    read_parquet_rows,
    add_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "\n\t\0",
    "<s>a</s><unk><0x41>",
    "梦🙂\U0010ffff",
    "x" + " " * 99,
]


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


def generate_random_texts(vocabulary, count):
    """Build texts from random pieces, whose boundaries rarely match the encoded token boundaries."""
    rng = random.Random(0)
    pools = [vocabulary.pieces, vocabulary.pieces[:900], list("ab \n")]
    return [
        "".join(rng.choices(rng.choice(pools), k=rng.randrange(12)))
        for _ in range(count)
    ]


@settings(deadline=None)
@given(
    st.text("ab\0🙂", max_size=60),
    st.sets(st.text("ab\0🙂", min_size=1, max_size=11), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = [*patterns, ""]
    matches = PatternSet(patterns).occurrences(to_codes(text))

    assert sorted(
        pair for starts, pattern_ids in matches for pair in zip(starts, pattern_ids)
    ) == [
        (pos, pattern_id)
        for pos in range(len(text))
        for pattern_id, pattern in enumerate(patterns[:-1])
        if text.startswith(pattern, pos)
    ]


def test_bpe_encoding_matches_sentencepiece(vocabulary, library):
    encoder = Encoder(vocabulary)

    for texts in (
        EDGE_CASE_TEXTS,
        vocabulary.pieces,
        generate_random_texts(vocabulary, 5000),
        ["ab" * 140_000 + "a"],
    ):
        assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_encoding_matches_sentencepiece(model_path, tmp_path):
    model = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    # Use synthetic scores whose sums are exact in SentencePiece's single-precision arithmetic.
    for piece in model.pieces:
        piece.score = -rng.randrange(1, 2**12) / 256
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram_vocabulary = read_vocabulary(str(tmp_path / "unigram.model"))
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(unigram_vocabulary, 3000)]

    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert Encoder(unigram_vocabulary)(pa.array(texts)).to_pylist() == expected


def test_rejects_model_with_lossy_normalization(model_path, tmp_path):
    model = ModelProto.FromString(model_path.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())

    with pytest.raises(ValueError, match="normalizes text"):
        read_vocabulary(str(tmp_path / "lossy.model"))


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [None, *EDGE_CASE_TEXTS, "same", "same", "many words. " * 250_000]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded_text", "_source"
    )
    rows = collect_by_id(
        decode_ids(encode_texts(docs_df, vocabulary, verify=True), vocabulary)
    )

    assert [rows[doc_id]["decoded_text"] for doc_id in range(len(texts))] == texts
    assert (rows[0]["token_ids"], rows[1]["token_ids"]) == (None, [])
    assert all(row["round_trip"] and row["_source"] == "own" for row in rows.values())
    assert (
        decode_ids(encode_texts(docs_df.limit(0), vocabulary), vocabulary).count() == 0
    )


def test_literal_whitespace_marker_fails_round_trip_check(spark, vocabulary):
    assert (
        not encode_texts(documents(spark, ["a▁b"]), vocabulary, verify=True)
        .first()
        .round_trip
    )


def test_decoding_special_and_invalid_ids_matches_sentencepiece(
    spark, vocabulary, library
):
    hello_ids = library.encode("Hello")
    truncated_utf8_ids = [vocabulary.byte_ids[byte] for byte in b"\xe2\x82"]
    rows = [
        [1, *hello_ids, 2],
        [*hello_ids, *truncated_utf8_ids, *hello_ids],
        [*hello_ids, 0],
    ]
    ids_df = create_local_df(
        spark, zip([*rows, [*hello_ids, None, -1]]), "token_ids array<int>"
    )

    decoded = [row.decoded_text for row in decode_ids(ids_df, vocabulary).collect()]
    assert decoded == library.decode([*rows, [*hello_ids, 0, 0]])


def test_tokenize_documents_matches_sentencepiece(
    spark, sample_dir, library, vocabulary
):
    rows = collect_by_id(tokenize_documents(spark, sample_dir))

    assert {doc_id: row["token_ids"] for doc_id, row in rows.items()} == {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    assert all(row["round_trip"] for row in rows.values())
    assert "Exchange" not in get_executed_plan(
        encode_texts(documents(spark, ["a"]), vocabulary)
    )
