"""Streaming scoring of uploaded files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelspark.runtime import cached, create_local_df
from panelspark.sources import files
from panelspark.sources.uploads import UploadFormat
from panelspark.streaming.runner import start_stream

# Writes the output of a micro-batch, given its lines and its partition directory name.
BatchWriter = Callable[[DataFrame, str], None]


def score_stream(
    chunks: DataFrame,
    upload_format: UploadFormat,
    write_batch: BatchWriter,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Read the lines of each micro-batch of upload chunks and pass them to ``write_batch``.

    Each micro-batch writes to its own ``batch_id`` partitions, which are overwritten on replay.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(upload_format.read_lines(batch_df)) as lines:
            write_batch(lines, f"batch_id={batch_id}")

    return start_stream(chunks, handle_batch, folder, interval)


def read_predictions(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a stream's ``predictions`` Parquet output with ``schema``; empty if there is none."""
    if not files.exists(spark, f"{folder}/predictions"):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{folder}/predictions").drop("batch_id")
