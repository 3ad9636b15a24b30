"""Batch and streaming scoring of the CSV files in a directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.credit import DECLARED_SCHEMA
from panelspark.models.base import SCORE
from panelspark.plans.inputs import UPLOAD_FORMAT
from panelspark.plans.scoring.predictions import PREDICTION
from panelspark.plans.scoring.uploads import HISTORY_BUCKETS, Scorer, load_scorer
from panelspark.runtime import (
    cached,
    run_concurrently,
    default_settings,
    create_local_df,
)
from panelspark.sources import files
from panelspark.sources.artifacts import resolve_output_dir
from panelspark.sources.tables import read_csv, write_csv, write_parquet
from panelspark.sources.uploads import folder_chunks
from panelspark.streaming.runner import stream_reader
from panelspark.streaming.scoring import score_stream


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that reduce task overhead when reading many small files.

    By default, Spark launches one listing task per file and one read task per 32 files.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
    }


def score_folder(
    spark: SparkSession,
    csv_dir: str,
    scorer: Scorer,
    output_path: str,
    stream: bool = True,
    interval: str | None = None,
) -> DataFrame:
    """Score the files' valid lines, write them as CSV, and return all predictions written so far.

    Invalid lines go to ``quarantine`` with their source file, line number and rejection reason.
    Streaming mode processes each file once, even across restarts, so files must arrive atomically.
    Batch mode processes all files and overwrites the output. Files are not split when read, so
    keep each to a few hundred megabytes at most.
    """
    source_fields = StructType.fromDDL("source_file string, line_no int")
    prediction_fields = StructType.fromDDL(f"{SCORE} double, {PREDICTION} int")
    schema = StructType([*source_fields, *DECLARED_SCHEMA, *prediction_fields])

    def write_batch(lines: DataFrame, batch_dir: str) -> None:
        scored_df, invalid_df = (
            df.withColumnRenamed("upload_id", "source_file")
            for df in (
                scorer(UPLOAD_FORMAT.sound_lines(lines)),
                UPLOAD_FORMAT.unsound_lines(lines),
            )
        )
        writes = [
            partial(
                write_csv,
                scored_df.select(schema.names),
                f"{output_path}/predictions/{batch_dir}",
            ),
            partial(write_parquet, invalid_df, f"{output_path}/quarantine/{batch_dir}"),
        ]
        run_concurrently(spark, writes)

    with default_settings(spark, _small_file_settings(spark)):
        if stream:
            chunks = folder_chunks(stream_reader(spark), csv_dir)
            score_stream(
                chunks, UPLOAD_FORMAT, write_batch, output_path, interval
            ).awaitTermination()
        else:
            with cached(
                UPLOAD_FORMAT.read_lines(folder_chunks(spark.read, csv_dir))
            ) as lines:
                write_batch(lines, "")
    if not files.exists(spark, f"{output_path}/predictions"):
        return create_local_df(spark, [], schema)
    return read_csv(spark, f"{output_path}/predictions", schema).select(schema.names)


def csv_folder_scoring(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    stream: bool = True,
    interval: str | None = None,
    buckets: int = HISTORY_BUCKETS,
) -> DataFrame:
    """Score the CSV files in ``csv_dir`` in streaming or batch mode and write the predictions.

    Uses the saved pipeline at ``model_path`` if given, otherwise the ``monthly`` weights.
    """
    output_path = resolve_output_dir(spark, "csv_folder_scoring", output_dir)
    scorer = load_scorer(
        spark, data_dir, model_path, output_path if stream else None, buckets
    )
    return score_folder(spark, csv_dir, scorer, output_path, stream, interval)
