"""End-to-end tests for the pipeline from documents to token IDs, using synthetic documents."""

from collections import Counter

import corpus_pipeline
from panelspark.llm.pieces import decode_ids, read_vocabulary
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    prose,
    collect_rows,
    read_parquet_rows,
    add_conflicting_columns,
    tokenize,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_output_feeds_the_next_stage(spark, tmp_path):
    passage = prose(100, 64)
    original = prose(101, 200)
    texts = [
        original,
        original,
        f"{original} Added.",
        f"{prose(102, 80)} {passage}",
        f"{passage} {prose(103, 80)}",
        passage,
        f"{prose(104, 80)}\nHome | News | Contact",
        "buy " * 50,
        None,
        *(prose(seed, 100) for seed in range(12)),
    ]
    rows = [
        (doc_id, text, None, "a" if doc_id % 2 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    *cleaning_outputs, mixed = (
        read_parquet_rows(str(tmp_path), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered, doc_deduped, span_deduped = (
        {row["doc_id"]: row["text"] for row in output} for output in cleaning_outputs
    )

    assert filtered == {
        doc_id: text for doc_id, text in enumerate(texts) if doc_id not in (7, 8)
    } | {6: prose(104, 80)}
    assert doc_deduped == {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (1, 2)
    }
    assert span_deduped == {
        doc_id: text for doc_id, text in doc_deduped.items() if doc_id != 5
    } | {4: prose(103, 80)}
    total_words = sum(len(tokenize(text)) for text in span_deduped.values())
    words_per_source = Counter(
        row["source"] for row in mixed for _ in tokenize(row["text"])
    )
    assert words_per_source == {
        "a": round(total_words / 3),
        None: round(2 * total_words / 3),
    }
    assert all(
        row["n_chars"] == len(row["text"])
        for output in (*cleaning_outputs, mixed)
        for row in output
    )
    decoded = (
        decode_ids(encoded_df, read_vocabulary())
        .select("doc_id", "decoded_text")
        .collect()
    )
    assert sorted(decoded) == sorted((row["doc_id"], row["text"]) for row in mixed)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    long_doc = (2, prose(0, 50_000), "en", None, 0)
    rows = [
        (0, None, None, None, None),
        (1, "", "en", "a", 0),
        long_doc,
        long_doc,
        (None, "b", "", "", 1),
    ]
    docs_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    conflicting_df = add_conflicting_columns(
        docs_df, "kept", "clean_text", "class_id", "removed_words", "token_ids"
    )
    expected_ids_per_stage = [
        [2, 2],
        [0, 1, 2],
        [0, 1, 2, 2, None],
        [2],
        [0, 1, 2, 2, None],
    ]

    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage, strict=True
    ):
        result_df = stage(spark, conflicting_df, "")

        assert Counter(row["doc_id"] for row in collect_rows(result_df)) == Counter(
            expected_ids
        ), name
        assert (
            result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.encode_pieces
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
