"""Tests for substring deduplication based on sentence spans."""

import random

import numpy as np
import pyarrow as pa

from panelspark.llm import spans
from panelspark.llm.jobs import deduplicate_passages
from panelspark.llm.spans import SpanConfig, _hash_spans, remove_repeated_spans
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    collect_rows,
    read_parquet_rows,
    add_conflicting_columns,
    tokenize,
)


def get_deduplicated_texts(docs_df, config=SpanConfig()):
    return [
        row["text"]
        for _, row in sorted(
            collect_by_id(remove_repeated_spans(docs_df, config)).items()
        )
    ]


def test_three_sentence_span_deduplication_matches_sequential_scan(spark):
    rng = random.Random(0)
    sentence_pool = [prose(seed, 4) for seed in range(9)]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(120)]
    seen, expected = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for i in range(len(sentences) - 2):
            if (span := tuple(sentences[i : i + 3])) in seen:
                duplicate_indices |= {i, i + 1, i + 2}
            seen.add(span)
        expected.append(
            " ".join(s for i, s in enumerate(sentences) if i not in duplicate_indices)
        )
    docs_df = documents(spark, map(" ".join, corpus)).repartition(5)

    assert [
        text.strip()
        for text in get_deduplicated_texts(docs_df, SpanConfig(min_words=12))
    ] == expected


def test_removes_later_duplicates_ignoring_whitespace_and_preserves_line_breaks(spark):
    passage = prose(0, 56)
    double_spaced = passage.replace(" ", "  ")
    texts = [
        f"Own start. {passage}",
        f" First. {double_spaced}\nNext line.",
        f"Own start. {passage}",
    ]

    assert get_deduplicated_texts(documents(spark, texts)) == [
        texts[0],
        " First.\nNext line.",
        "",
    ]


def test_removes_mid_sentence_duplicates_and_preserves_surrounding_words(spark):
    base_docs = [prose(seed, 200, sentence_words=25).split() for seed in range(60)]
    passages = [
        prose(100 + seed // 2, 75, 99).rstrip(".").split() for seed in range(60)
    ]
    texts = [
        " ".join(base_doc[:90] + passage + base_doc[90:])
        for base_doc, passage in zip(base_docs, passages)
    ]
    deduplicated = get_deduplicated_texts(documents(spark, texts))

    assert deduplicated[::2] == texts[::2]
    for text, base_doc in zip(deduplicated[1::2], base_docs[1::2]):
        words = text.split()
        assert words[:90] + words[-110:] == base_doc and len(words) < 200 + 50


def test_spans_and_duplicates_are_packed_into_few_rows_per_batch(spark):
    texts = [prose(seed % 5, 4000) for seed in range(20)]
    docs_df = documents(spark, texts)
    packed_df = _hash_spans(
        docs_df.select("doc_id", "text").coalesce(1), SpanConfig(), buckets=4
    )

    assert packed_df.count() <= 2 * 4
    assert get_deduplicated_texts(docs_df.repartition(3)) == texts[:5] + [""] * 15


def test_keeps_smallest_doc_id_across_full_int64_range(spark):
    doc_ids = [2**63 - 1, 2**32, 0, -1, -(2**63)]
    text = prose(0, 60)
    docs_df = create_local_df(
        spark, [(doc_id, text) for doc_id in doc_ids], "doc_id long, text string"
    )

    assert get_deduplicated_texts(docs_df.repartition(2)) == [text, "", "", "", ""]


def test_keeps_short_common_phrases(spark):
    texts = [
        f"{prose(seed, 30)} Yes. No. Thank you. {prose(-seed - 9, 30)}"
        for seed in range(4)
    ]

    assert get_deduplicated_texts(documents(spark, texts)) == texts


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(0, 300_000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, f"New. {long_text}"),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    docs_df = add_conflicting_columns(docs_df, "removed_words", "_passages", "hash")
    actual = collect_rows(remove_repeated_spans(docs_df))

    assert len(actual) == len(rows)
    assert {row["doc_id"]: row["text"] for row in actual} == dict(rows) | {4: "New. "}
    assert sum(row["removed_words"] for row in actual) == 300_000
    assert {(row["_passages"], row["hash"]) for row in actual} == {("own", "own")}
    assert remove_repeated_spans(docs_df.limit(0)).count() == 0


def test_removes_only_previously_seen_text_and_leaves_no_long_duplicates(
    spark, sample_dir
):
    rows_by_id = collect_by_id(deduplicate_passages(spark, sample_dir))
    seen_hashes = set()
    doc_by_ngram_hash = {}
    for doc in sorted(
        read_parquet_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        words, row, duplicate_indices = (
            tokenize(doc["text"]),
            rows_by_id[doc["doc_id"]],
            set(),
        )
        for i in range(len(words) - 19):
            if (ngram := hash(tuple(words[i : i + 20]))) in seen_hashes:
                duplicate_indices.update(range(i, i + 20))
            seen_hashes.add(ngram)
        removed_indices = {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        }
        kept_words = tokenize(row["text"])

        assert removed_indices <= duplicate_indices
        assert kept_words == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        for ngram in (
            tuple(kept_words[i : i + 60]) for i in range(len(kept_words) - 59)
        ):
            assert doc_by_ngram_hash.setdefault(hash(ngram), doc) is doc, ngram


def test_locations_are_packed_into_few_rows_despite_many_span_buckets():
    locations = np.zeros(20_000, spans._LOCATION_DTYPE)
    locations["doc_id"] = np.arange(len(locations))
    packed_table = pa.Table.from_batches(
        [spans._pack_by_bucket(locations, buckets=9_600)]
    )

    assert len(packed_table) <= 600
    assert np.array_equal(
        np.sort(spans._unpack_records(packed_table, repeats=True)), locations
    )


def test_uses_shuffled_hash_join_to_avoid_sorting_texts(spark, capsys):
    docs_df = spark.range(10**9).selectExpr("id AS doc_id", "string(id) AS text")
    remove_repeated_spans(docs_df).explain()

    assert "ShuffledHashJoin" in capsys.readouterr().out
