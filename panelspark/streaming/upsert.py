"""Streaming upserts of versioned rows into a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators.panel import get_latest_rows
from panelspark.operators.validation import Rules, quarantine
from panelspark.runtime import run_concurrently
from panelspark.sources.tables import write_parquet
from panelspark.sources.versions import KeyedTable
from panelspark.streaming.runner import start_stream


def upsert_stream(
    stream: DataFrame,
    rules: Rules,
    table: KeyedTable,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert rows that pass the validation ``rules`` and write the rest to ``quarantine``.

    The table has a ``sequence`` column and is the only state, so late data is never dropped, and
    neither out-of-order rows nor replayed micro-batches change the result. Each micro-batch reads
    and rewrites only the table partitions it has rows for.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = quarantine(batch_df, rules)
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: table.upsert(
                    get_latest_rows(valid_df, table.keys, table.sequence)
                ),
                lambda: write_parquet(
                    invalid_df, f"{output_dir}/quarantine/batch_id={batch_id}"
                ),
            ],
        )

    return start_stream(stream, handle_batch, output_dir, interval)
