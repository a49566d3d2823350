"""Read corpus tables and materialize intermediate results to shared storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, zeroifnull

from quayside.session import configure, new_scratch_path
from quayside.sources.tables import ROW_GROUP_BYTES
from quayside.warehouse.folder import Folder

# Maximum number of ids to broadcast, about 30 MB as a hash table. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, repartitioning tables too small to have one row group per core."""
    configure(spark).conf.set(
        _ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m")
    )
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_files, size_bytes = Folder(spark, data_dir).size(f"{name}.parquet")
    if n_files < n_cores and 2**20 < size_bytes < n_cores * ROW_GROUP_BYTES:
        return df.repartition(n_cores, df.columns[0])
    return df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once by writing it to the shared scratch directory and reading it back. Truncates its lineage."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


class TempTables:
    """Context manager that stores tables as ``materialize`` does and deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        return _write_and_reload(df, f"{self._folder}/{self._count}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self._folder).remove(".")


def broadcast_if_small(ids: DataFrame, limit: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Count ``ids`` and add a broadcast hint if there are at most ``limit`` rows, to avoid shuffling document text.

    Assumes narrow, fixed-width rows.
    """
    return broadcast(ids) if ids.count() <= limit else ids


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``n_folds``. Null ids go to fold 0."""
    return zeroifnull(crc32(col(id_col).cast("string").cast("binary"))) % n_folds


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Rows can be megabytes in size, so the writer must check the page size starting from the first row.
    options = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files as soon as it finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
