"""Tests for weighted source mixing."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from panelspark.llm.jobs import source_mix, build_weighted_mix
from panelspark.llm.mixing import (
    mix_sources,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    count_sampled_words,
)
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    get_executed_plan,
    collect_rows,
    read_parquet_rows,
    add_conflicting_columns,
    tokenize,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def make_traceable_doc(doc_id, num_words, source):
    """Build a document row in which each word encodes its source, document ID and position."""
    return (
        doc_id,
        " ".join(f"{source}:{doc_id}:{pos}" for pos in range(num_words)),
        source,
    )


def compute_capped_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    capped = {}
    while True:
        rate = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                name
                for name in weights
                if rate * weights[name] > 3 * source_sizes[name]
            ]
        ):
            return capped | {name: rate * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 3 * source_sizes[name]
            del weights[name]


def assert_meets_targets(rows_by_id, docs):
    source_sizes = Counter()
    sampled_counts = Counter()
    for doc_id, text, source in docs:
        source_sizes[source] += len(tokenize(text))
        sampled_counts[source] += rows_by_id[doc_id]["taken"]
    targets = compute_capped_targets(source_sizes)

    assert len(rows_by_id) == len(docs)
    assert sampled_counts == pytest.approx(targets, abs=0.5)
    for doc_id, text, source in docs:
        row = rows_by_id[doc_id]
        assert (row["size"], row["source_size"]) == (
            len(tokenize(text)),
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 3 * row["size"]


def test_permute_index_is_bijective_and_varies_by_key(spark):
    cases = [
        (count, key, i) for count in (1, 2, 97) for key in (0, 1) for i in range(count)
    ]
    indices_df = create_local_df(spark, cases, "n long, key int, index long")
    permutations = {}
    for row in indices_df.withColumn(
        "to", permute_index(col("index"), col("n"), ["key"], 0)
    ).collect():
        permutations.setdefault((row.n, row.key), []).append(row.to)

    assert all(
        sorted(order) == list(range(count))
        for (count, _), order in permutations.items()
    )
    assert list(range(97)) != permutations[97, 0] != permutations[97, 1]


def test_handles_capped_empty_and_null_sources_with_edge_case_rows(spark):
    docs = [
        make_traceable_doc(0, 200_000, "big"),
        *(make_traceable_doc(doc_id, 70, "Middle") for doc_id in range(1, 300)),
        make_traceable_doc(300, 5, "é"),
        make_traceable_doc(301, 900, None),
        (302, None, "void"),
        (303, " ", "void"),
    ]
    docs_df = create_local_df(
        spark, [*docs, *docs[:9], (None, "no id", "big")], DOCS_SCHEMA
    )
    conflicting_df = add_conflicting_columns(docs_df, "size", "start", "block", "row")

    assert_meets_targets(
        collect_by_id(count_sampled_words(build_weighted_mix(conflicting_df))), docs
    )


def test_input_without_rows_or_words_produces_empty_mix(spark):
    null_text_df = create_local_df(spark, [(1, None, None)], DOCS_SCHEMA)

    assert count_sampled_words(build_weighted_mix(null_text_df)).collect() == [
        (1, 0, 0, 0.0, 0)
    ]
    assert (
        build_mixed_documents(
            null_text_df.limit(0), build_weighted_mix(null_text_df.limit(0))
        ).count()
        == 0
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(spark):
    rows = [
        make_traceable_doc(doc_id, 3 + doc_id % 40, "a" if doc_id % 4 else "b")
        for doc_id in range(200)
    ]
    docs_df = add_conflicting_columns(
        create_local_df(spark, [*rows, rows[0]], DOCS_SCHEMA), "_taken"
    )
    mix = mix_sources(docs_df, lit(1), block_words=16, shard_blocks=50)
    blocks = collect_rows(build_mixed_blocks(docs_df, mix))
    mixed_docs = collect_rows(build_mixed_documents(docs_df, mix))
    word_counts = Counter(word for block in blocks for word in block["words"])

    assert word_counts == Counter(
        word for row in mixed_docs for word in row["text"].split()
    )
    assert Counter(int(word.split(":")[1]) for word in word_counts.elements()) == {
        doc_id: row["taken"]
        for doc_id, row in collect_by_id(count_sampled_words(mix)).items()
        if row["taken"]
    }
    assert {row["_taken"] for row in mixed_docs} == {"own"}
    assert sorted(50 * block["shard"] + block["slot"] for block in blocks) == [
        *range(len(blocks))
    ]
    assert sum(len(block["words"]) != 16 for block in blocks) <= 4
    # A word is resampled only after all other words in its source have been sampled.
    assert {(word[0], count) for word, count in word_counts.items()} == {
        ("a", 1),
        ("b", 2),
        ("b", 3),
    }
    blocks_per_shard = Counter(
        block["shard"] for block in blocks if block["words"][0][0] == "a"
    )
    assert all(12 < blocks_per_shard[shard] < 38 for shard in range(5))


def test_source_mix_meets_targets_regardless_of_partitioning(spark, sample_dir):
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_parquet_rows(sample_dir, "documents")
    ]
    mixed_df = source_mix(spark, sample_dir)
    rows_by_id = collect_by_id(mixed_df)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")

    assert_meets_targets(rows_by_id, docs)
    assert collect_by_id(source_mix(other_session, sample_dir)) == rows_by_id
    assert_no_python_udfs(mixed_df)
    assert not re.search(r"BroadcastHashJoin .*block#", get_executed_plan(mixed_df))
