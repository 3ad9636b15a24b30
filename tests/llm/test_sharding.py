"""Tests for sharding with rendezvous hashing."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelspark.llm.jobs import build_shard_manifest
from panelspark.llm.sharding import assign_shards, rendezvous_shard, write_shards
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    collect_rows,
    add_conflicting_columns,
)

NUM_KEYS = 20_000


def get_shard_assignments(spark, weights):
    return (
        spark.range(NUM_KEYS)
        .select(rendezvous_shard("id", weights))
        .toArrow()[0]
        .to_pylist()
    )


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(get_shard_assignments(spark, [1, 0, 3, 4]))

    assert shard_sizes == pytest.approx(
        {0: NUM_KEYS / 8, 2: 3 * NUM_KEYS / 8, 3: NUM_KEYS / 2}, rel=0.06
    )


def test_adding_or_removing_shard_only_moves_its_keys(spark):
    baseline = get_shard_assignments(spark, [1, 1, 1, 1])
    moved_to = [
        new
        for old, new in zip(baseline, get_shard_assignments(spark, [1] * 5))
        if new != old
    ]
    moved_from = {
        old
        for old, new in zip(baseline, get_shard_assignments(spark, [1, 0, 1, 1]))
        if new != old
    }

    assert set(moved_to) == {4} and len(moved_to) == pytest.approx(
        NUM_KEYS / 5, rel=0.06
    )
    assert moved_from == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    assignments = collect_by_id(assign_shards(spark.range(3000), [1, 30], "id"), "id")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")

    assert_contiguous_slots(assignments.values())
    assert (
        collect_by_id(
            assign_shards(other_session.range(0, 3000, 1, 3), [1, 30], "id"), "id"
        )
        == assignments
    )


def test_handles_null_and_duplicate_keys_conflicting_columns_and_empty_input(spark):
    keys_df = create_local_df(
        spark, [(None,), (None,), (7,), (7,), (8,)], "doc_id long"
    )
    rows = collect_rows(
        assign_shards(
            add_conflicting_columns(keys_df, "shard", "Slot", "_part", "_start"), [1, 1]
        )
    )

    assert len(rows) == 5 and rows[0].keys() == {
        "doc_id",
        "shard",
        "slot",
        "_part",
        "_start",
    }
    assert {(row["_part"], row["_start"]) for row in rows} == {("own", "own")}
    assert_contiguous_slots(rows)
    assert assign_shards(keys_df.limit(0), [1]).count() == 0
    with pytest.raises(ValueError, match="positive"):
        assign_shards(keys_df, [0])


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), [1, 1], "id"), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]

    assert slots == list(range(len(slots))) and len(slots) > 200


def test_manifest_size_and_checksum_cover_full_text(spark, tmp_path):
    texts = [None, "", "é🙂", "x" * 10**6, *map(str, range(200))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = build_shard_manifest(spark, str(tmp_path))
    rows = collect_by_id(manifest_df)

    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        assert rows[doc_id]["size"] == len(content) + 1
        assert rows[doc_id]["text_crc32"] == zlib.crc32(content)
        assert rows[doc_id]["grown_shard"] in (rows[doc_id]["shard"], 16)
    assert_contiguous_slots(rows.values())
    assert_no_python_udfs(manifest_df)
