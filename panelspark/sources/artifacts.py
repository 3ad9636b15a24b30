"""Run artifact storage, laid out as ``<root>/run_id=<id>/<stage>/<table>``."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelspark.runtime import run_concurrently, new_shared_path
from panelspark.sources.tables import write_parquet

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


@dataclass(frozen=True)
class Run:
    """The output directory of a single run under an artifact root.

    Writing a table again under the same run ID overwrites only that table, so an interrupted run
    can safely be restarted.
    """

    spark: SparkSession
    root: str
    run_id: str

    def __post_init__(self) -> None:
        if not _RUN_ID_PATTERN.fullmatch(self.run_id):
            raise ValueError(
                f"a run id holds letters, digits, '.', '_' and '-': {self.run_id!r}"
            )

    def path(self, name: str) -> str:
        return f"{self.root}/run_id={self.run_id}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and read it back."""
        return write_parquet(df, self.path(name))

    def write_all(
        self, stage: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write a stage's tables concurrently and read them back, keyed by name."""
        write_actions = [
            partial(self.write, f"{stage}/{name}", df) for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.spark, write_actions), strict=True)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from this run, prepending a ``run_id`` column."""
        df = self.spark.read.parquet(self.path(name))
        return df.select(lit(self.run_id).alias("run_id"), "*")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory."""
    return output_dir.rstrip("/") if output_dir else new_shared_path(spark, job_name)


def open_run(
    spark: SparkSession,
    job_name: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> Run:
    """Return a run under ``output_dir``, generating a timestamp-prefixed ID if none is given."""
    generated_id = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"
    return Run(
        spark, resolve_output_dir(spark, job_name, output_dir), run_id or generated_id
    )
