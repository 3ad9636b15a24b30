"""Read corpus tables from ``<data_dir>/<table>.parquet`` and checkpoint iterative state."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.runtime import new_shared_path
from panelspark.sources import files

_SMALL_TABLE_BYTES = 64 * 2**20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is small and has few files.

    Text processing is expensive per row, so even small tables benefit from full parallelism.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        files.get_size_bytes(spark, path) < _SMALL_TABLE_BYTES
        and len(df.inputFiles()) < n_cores
    ):
        return df.repartition(n_cores)
    return df


def checkpoint_to_table(df: DataFrame, name: str) -> DataFrame:
    """Truncate the lineage of iterative state by writing it to a new table in the shared directory.

    A regular checkpoint retains Spark's size estimate, which every join multiplies. After a dozen
    self-joins the estimate has millions of digits and query planning stalls. Reading the table back
    resets the estimate to the actual size.
    """
    path = new_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
