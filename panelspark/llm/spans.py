"""Substring deduplication using sliding spans of sentences (Raffel et al. 2020)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    rtrim,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelspark.llm.batches import WordBatch, offsets, split_batches, split_words
from panelspark.llm.expressions import (
    SENTENCE_END_PATTERN,
    array_sum,
    bind_once,
    indices,
    columns_except,
    words_with_whitespace,
    unique_column_name,
    with_struct_fields,
)
from panelspark.runtime import shuffle_partitions

_SPAN_DTYPE = np.dtype(
    [("hash", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
_PACKED_SCHEMA = "bucket int, repeats boolean, records binary"
_PASSAGE_SCHEMA = "doc_id long, passages array<struct<start: int, end: int>>"
_BUCKETS_PER_PARTITION = 16
_DOCUMENT_BUCKETS = 256
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpanConfig:
    """Parameters for splitting text into sentences and spans.

    A sentence ends at a line break or at a word with terminal punctuation. Sentences longer than
    ``run_on_words`` are split by content-defined chunking into chunks of about ``part_words`` words,
    with boundaries that depend only on the adjacent words. This also detects passages that were
    pasted into the middle of a sentence or have no punctuation.

    A span is ``sentences`` consecutive sentences, extended as needed to reach ``min_words`` words,
    because short common phrases repeat by chance.
    """

    sentences: int = 3
    min_words: int = 20
    run_on_words: int = 16
    part_words: int = 5


def _sentence_bounds(
    words: WordBatch, hashes: np.ndarray, config: SpanConfig
) -> np.ndarray:
    """Return the sentence boundaries as word offsets in ascending order."""
    is_terminal = pc.match_substring_regex(words.vocabulary, f"{SENTENCE_END_PATTERN}$")
    is_boundary = np.append(
        True, is_terminal.to_numpy(zero_copy_only=False)[words.codes]
    )
    is_boundary[words.line_ends] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    in_long_sentence = np.repeat(lengths > config.run_on_words, lengths)
    is_split_point = (hashes[:-1] + (hashes[1:] >> np.uint64(1))) % np.uint64(
        config.part_words
    ) == 0
    is_boundary[1:-1] |= in_long_sentence[:-1] & is_split_point
    return np.flatnonzero(is_boundary)


def _extract_spans(
    doc_ids: np.ndarray, texts: pa.Array, config: SpanConfig
) -> np.ndarray:
    """Return the hash, document id and word range of the span starting at each sentence."""
    words = split_words(texts)
    hashes = words.hashes()
    bounds = _sentence_bounds(words, hashes, config)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    text_starts = words.bounds[doc_indices]
    text_ends = words.bounds[doc_indices + 1]
    end_indices = np.maximum(
        np.arange(len(starts)) + config.sentences,
        np.searchsorted(bounds, starts + config.min_words),
    )
    ends = np.minimum(bounds[np.minimum(end_indices, len(starts))], text_ends)
    is_span = ends - starts >= config.min_words
    # Also emit each text's last span extended over any short tail that no later span would cover.
    has_tail = (
        is_span & (text_ends - bounds[1:] < config.min_words) & (ends < text_ends)
    )
    selected = np.concatenate([np.flatnonzero(is_span), np.flatnonzero(has_tail)])
    starts = starts[selected]
    ends = np.concatenate([ends[is_span], text_ends[has_tail]])
    hash_slices = map(
        memoryview(hashes).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, hash_slices), np.uint64).view(
        np.int64
    )
    doc_offsets = text_starts[selected]
    fields = [
        digests,
        doc_ids[doc_indices[selected]],
        starts - doc_offsets,
        ends - doc_offsets,
    ]
    return np.rec.fromarrays(fields, _SPAN_DTYPE)


def _is_duplicate_span(spans: np.ndarray) -> np.ndarray:
    """Return a mask of spans that already occur in an earlier document or earlier in their own."""
    hashes, group_ids = np.unique(spans["hash"], return_inverse=True)
    is_first = np.ones(len(spans), bool)
    for values in (spans["doc_id"].copy(), spans["start"].copy()):
        group_min = np.full(len(hashes), np.iinfo(values.dtype).max, values.dtype)
        np.minimum.at(group_min, group_ids[is_first], values[is_first])
        is_first &= values == group_min[group_ids]
    return ~is_first


def _pack_by_bucket(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack records into one binary row per bucket: spans by hash, duplicate locations by document.

    Every span bucket emits a row for every document bucket. Fewer document buckets are used because
    a large corpus would otherwise produce a separate row for each location.
    """
    repeats = "hash" not in records.dtype.names
    if repeats and buckets > _DOCUMENT_BUCKETS:
        buckets = max(_DOCUMENT_BUCKETS, buckets // _BUCKETS_PER_PARTITION)
    key_hashes = (
        records["doc_id" if repeats else "hash"].astype(np.uint64) * _GOLDEN_RATIO_64
    )
    bucket_ids = ((key_hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket_ids)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    byte_offsets = pa.array(
        np.append(bucket_starts, len(records)) * records.itemsize, pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(records.take(order).tobytes()),
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]],
            "repeats": np.full(len(bucket_starts), repeats),
            "records": pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers),
        }
    )


def _unpack_records(parcels: pa.Table, repeats: bool) -> np.ndarray:
    records = parcels["records"].filter(pc.equal(parcels["repeats"], repeats))
    return np.frombuffer(
        b"".join(records.to_pylist()), _LOCATION_DTYPE if repeats else _SPAN_DTYPE
    )


def _merge_intervals(records: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent word ranges within each document into sorted locations."""
    doc_ids, doc_indices = np.unique(records["doc_id"], return_inverse=True)
    starts, ends = (
        np.sort(doc_indices << 32 | records[field]) for field in ("start", "end")
    )
    is_gap = np.ones(len(records) + 1, bool)
    is_gap[1:-1] = ends[:-1] < starts[1:]
    doc_indices, starts = np.divmod(starts[is_gap[:-1]], 2**32)
    return np.rec.fromarrays(
        [doc_ids[doc_indices], starts, ends[is_gap[1:]] % 2**32], _LOCATION_DTYPE
    )


def _hash_spans(docs: DataFrame, config: SpanConfig, buckets: int) -> DataFrame:
    """Return packed rows of each batch's first span occurrences and its duplicate locations."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            span_arrays = [
                _extract_spans(chunk[0].to_numpy(), chunk[1], config)
                for chunk in split_batches([batch])
            ]
            spans = np.concatenate(span_arrays)
            is_duplicate = _is_duplicate_span(spans)
            yield _pack_by_bucket(spans.compress(~is_duplicate), buckets)
            yield _pack_by_bucket(
                _merge_intervals(spans.compress(is_duplicate)), buckets
            )

    return docs.mapInArrow(hash_batches, _PACKED_SCHEMA)


def _collect_passages(parcels: pa.Table) -> pa.Table:
    locations = _merge_intervals(_unpack_records(parcels, repeats=True))
    doc_ids, counts = np.unique(locations["doc_id"], return_counts=True)
    ranges = pa.StructArray.from_arrays(
        [locations["start"], locations["end"]], ["start", "end"]
    )
    passages = pa.ListArray.from_arrays(offsets(counts), ranges)
    return pa.table({"doc_id": doc_ids, "passages": passages})


def find_repeated_passages(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``passages``, as 0-based word ranges, for each ``doc_id`` that repeats earlier text.

    The first shuffle groups spans by hash. Spans are deduplicated within each batch beforehand,
    which limits skew: even a very frequent span sends only one record per batch to its task. The
    second shuffle groups the duplicates by document.

    Shuffling one row per span would cost more than hashing the text, so records are packed into
    binary rows. A task holds one bucket in memory at a time; more shuffle partitions make the
    buckets smaller.
    """
    buckets = shuffle_partitions(docs.sparkSession) * _BUCKETS_PER_PARTITION

    def find_duplicates(parcels: pa.Table) -> pa.Table:
        spans = _unpack_records(parcels, repeats=False)
        known_duplicates = _unpack_records(parcels, repeats=True)
        locations = np.concatenate(
            [
                known_duplicates,
                _merge_intervals(spans.compress(_is_duplicate_span(spans))),
            ]
        )
        return pa.Table.from_batches([_pack_by_bucket(locations, buckets)])

    docs_with_id = docs.filter(isnotnull("doc_id"))
    texts = docs_with_id.select(col("doc_id").cast("long"), col("text").cast("string"))
    return (
        _hash_spans(texts, config, buckets)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_collect_passages, _PASSAGE_SCHEMA)
    )


def _remove_passages(passages: Column, tokens: Column) -> Column:
    """Rebuild the text from tokens outside the passages, keeping a line break that ends a passage."""

    def text_before(passage: Column, index: Column) -> Column:
        start = zeroifnull(get(passages, index - 1).end)
        # Inside a lambda, ``slice`` would copy the entire token array for every passage.
        gap_tokens = transform(
            indices(passage.start - start), lambda i: get(tokens, start + i)
        )
        gap_text = array_join(gap_tokens, "")
        ends_line = [
            get(tokens, pos - 1).contains("\n") for pos in (passage.start, passage.end)
        ]
        with_newline = concat(rtrim(gap_text), lit("\n"))
        return when(~ends_line[0] & ends_line[1], with_newline).otherwise(gap_text)

    tail = F.slice(tokens, element_at(passages, -1).end + 1, size(tokens))
    return array_join(concat(transform(passages, text_before), tail), "")


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that occurs earlier in the corpus.

    Occurrences are ordered by integer ``doc_id``, then by position in the document. Spans are
    compared by a 64-bit hash of their words. Adds ``removed_spans`` (word ranges in the original
    text) and ``removed_words``.

    All rows are returned, and empty input yields empty output. A duplicate of an earlier document
    ends up with empty text. Texts that are null, empty or shorter than a span are unchanged, as are
    rows with a null id. Duplicate rows count as one document and all get the same result.
    """
    passages_col = unique_column_name(docs, "_passages")
    passages_df = find_repeated_passages(docs, config).withColumnRenamed(
        "passages", passages_col
    )
    passages = coalesce(passages_col, array())
    deduped_text = bind_once(
        words_with_whitespace("text"),
        lambda tokens: _remove_passages(col(passages_col), tokens),
    )
    removal_stats = struct(
        passages.alias("removed_spans"),
        array_sum(transform(passages, lambda p: p.end - p.start)).alias(
            "removed_words"
        ),
    )
    # The passages side is small, so a shuffle hash join avoids sorting and spilling all the texts.
    joined = docs.join(passages_df.hint("shuffle_hash"), "doc_id", "left")
    joined = joined.select(*columns_except(docs), passages_col)
    deduped_df = joined.withColumn(
        "text", when(isnull(passages_col), col("text")).otherwise(deduped_text)
    )
    return with_struct_fields(deduped_df, removal_stats).drop(passages_col)
