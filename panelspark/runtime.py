"""Helpers for running jobs: shared storage, checkpoints, size checks and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_SMALL_TABLE_ROWS = 100_000
ROWS_PER_TASK = 3_000_000
MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and whole-stage codegen of feature expressions
    # can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Per-core cache budget for concurrent model fits, and MLlib's cache footprint per row and value.
_FIT_BYTES_PER_CORE = 384 * 2**20
_FIT_ROW_BYTES = 160
_FIT_VALUE_BYTES = 4
_fit_memory_fraction = ContextVar("fit_share", default=1.0)


def apply_recommended_settings(spark: SparkSession) -> None:
    """Apply performance settings that the session has not already set. Results are unaffected."""
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the session has already set."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def recommended_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings that keep wide feature expressions JIT-compiled."""
    return default_settings(spark, RECOMMENDED_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="panelspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_columnar(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write compressed Parquet.

    Use this when partitioning and row order do not matter. Upstream shuffle files are cleaned up
    immediately rather than at a later garbage collection.
    """
    path = new_shared_path(df.sparkSession, "copy")
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block, unless it is already cached."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether a single job on a materialized or cached DataFrame keeps all cores busy."""
    return df.rdd.getNumPartitions() > 2 * _default_parallelism(df)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer; otherwise return it as is."""
    return (
        df.repartition(_default_parallelism(df))
        if df.rdd.getNumPartitions() < _default_parallelism(df)
        else df
    )


def partition_by(df: DataFrame, key: str, growth: int = 1) -> DataFrame:
    """Repartition a materialized DataFrame by ``key`` ahead of expensive per-row work.

    ``growth`` is the factor by which that work widens rows. Adaptive query execution sizes tasks
    by their narrow input, which would leave cores idle on a small table and produce oversized
    output partitions on a large one. This caps each task at roughly ``ROWS_PER_TASK / growth``
    rows, no matter how few partitions the input has.
    """
    cores = _default_parallelism(df)
    min_partitions = (
        df.rdd.getNumPartitions() * growth if saturates_cluster(df) else cores
    )
    task_waves = math.ceil(df.count() * growth / (ROWS_PER_TASK * cores))
    return df.repartition(max(min_partitions, task_waves * cores), key)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> DataFrame | None:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows, otherwise None."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def materialize_lookup(
    df: DataFrame, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> DataFrame:
    """Eagerly materialize a lookup table and broadcast it if it has at most ``max_rows`` rows."""
    checkpointed_df = checkpoint(df)
    broadcast_df = broadcast_if_small(checkpointed_df, max_rows)
    return checkpointed_df if broadcast_df is None else broadcast_df


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small result, such as model state, raising if it exceeds ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _max_concurrent_fits(df: DataFrame) -> int:
    """Estimate how many concurrent model fits on ``df`` the caller's memory budget allows."""
    values_per_row = sum(
        len(value) if isinstance(value, Vector) else 1 for value in df.first() or ()
    )
    bytes_per_fit = df.count() * (_FIT_ROW_BYTES + _FIT_VALUE_BYTES * values_per_row)
    return int(
        _fit_memory_fraction.get()
        * _FIT_BYTES_PER_CORE
        * _default_parallelism(df)
        / max(bytes_per_fit, 1)
    )


def run_fits(df: DataFrame, fits: Iterable[Callable[[], T]]) -> list[T]:
    """Run model fits concurrently, or sequentially if ``df`` already saturates the cluster.

    ``df`` should be materialized or cached. Each running fit caches its own copy of the data, so
    concurrency only pays off when cores would otherwise be idle. Parallelism is capped by the
    memory budget, and nested fits split their parent's budget.
    """
    fits = list(fits)
    is_sequential = len(fits) < 2 or saturates_cluster(df)
    parallelism = (
        1
        if is_sequential
        else min(len(fits), MAX_CONCURRENT_JOBS, _max_concurrent_fits(df))
    )
    if parallelism < 2:
        return [fit() for fit in fits]
    memory_fraction = _fit_memory_fraction.get() / parallelism

    def run_with_budget(fit: Callable[[], T]) -> T:
        _fit_memory_fraction.set(memory_fraction)
        return fit()

    return run_concurrently(
        df.sparkSession, [partial(run_with_budget, fit) for fit in fits], parallelism
    )
