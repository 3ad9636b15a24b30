"""Helpers for processing text in size-limited Arrow batches to bound Python worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from panelspark.llm.expressions import columns_except, unique_column_name

MAX_BATCH_BYTES = 2 * 2**20

ArrowTransform = Callable[[pa.Array], Sequence[pa.Array]]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``MAX_BATCH_BYTES`` or has a single row."""
    for batch in batches:
        if batch.nbytes > MAX_BATCH_BYTES and (midpoint := len(batch) // 2):
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif len(batch):
            yield batch


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    transform_factory: Callable[[], ArrowTransform],
) -> DataFrame:
    """Add the columns in ``schema`` by applying an Arrow transform to ``input_col``.

    ``transform_factory`` is called once per task to create the transform.
    """
    added_schema = StructType.fromDDL(schema)
    input_df = df.select(
        *columns_except(df, added_schema.names),
        input_col.alias(unique_column_name(df, "_source")),
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    output_names = output_schema.names

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in split_batches(batches):
            *passthrough, values = batch.columns
            yield pa.record_batch([*passthrough, *transform(values)], output_names)

    return input_df.mapInArrow(add_columns, output_schema)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    line_ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. A null text yields no words."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    tokens = pc.ascii_split_whitespace(lines.flatten())
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    line_bounds = offsets(is_word)[tokens.offsets.to_numpy()]
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    bounds = line_bounds[lines.offsets.to_numpy()]
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, line_bounds[1:]
    )
