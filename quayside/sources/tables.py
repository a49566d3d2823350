"""Batch and streaming table readers that always apply the declared schema.

A location is either a warehouse or an export. An export is a directory with one ``<table>.parquet``
file or subdirectory per table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.schemas import TableSpec
from quayside.session import configure
from quayside.warehouse import Warehouse
from quayside.warehouse.folder import Folder
from quayside.warehouse.table import scan_parquet

ROW_GROUP_BYTES = 128 * 2**20


def has_table(spark: SparkSession, location: str, spec: TableSpec) -> bool:
    """Return whether the table exists at ``location``."""
    table = Warehouse(spark, location).table(spec)
    return table.exists() or Folder(spark, location).exists(_export_name(spec))


def table_path(spark: SparkSession, location: str, spec: TableSpec) -> str:
    """Return the path to a table's Parquet file or directory."""
    table = Warehouse(spark, location).table(spec)
    return (
        table.data_location
        if table.exists()
        else f"{Folder(spark, location).location}/{_export_name(spec)}"
    )


def read_table(
    spark: SparkSession, location: str, spec: TableSpec, since: datetime | None = None
) -> DataFrame:
    """Read a table. In a warehouse, ``since`` prunes earlier date partitions but does not filter individual rows."""
    table = Warehouse(spark, location).table(spec)
    return (
        table.read(since)
        if table.exists()
        else scan_parquet(spark, spec, f"{location}/{_export_name(spec)}")
    )


def read_landed(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read landed payloads, optionally filtered by ``file_filter``, with enough partitions to use all cores.

    A scan cannot split a row group, so inputs too small to have one per core are repartitioned by
    their ID column. Larger inputs are parsed without a shuffle.
    """
    df = read_table(spark, location, spec)
    n_cores = spark.sparkContext.defaultParallelism
    df = df if file_filter is None else df.where(file_filter)
    n_files, size_bytes = Folder(spark, location).size(_export_name(spec))
    if n_files < n_cores and size_bytes < n_cores * ROW_GROUP_BYTES:
        return df.repartition(n_cores, spec.columns[0])
    return df


def stream_table(
    spark: SparkSession, location: str, spec: TableSpec, batch_bytes: int | None = None
) -> DataFrame:
    """Read an exported table as a stream, picking up Parquet files as they arrive."""
    if not Folder(spark, location).exists(_export_name(spec)):
        raise FileNotFoundError(
            f"{location} has no {_export_name(spec)} to stream from"
        )
    reader = (
        configure(spark)
        .readStream.schema(spec.ddl)
        .options(**_stream_options(spark, batch_bytes))
    )
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{location}/{{{_export_name(spec)}}}")


def stream_writes(
    warehouse: Warehouse, spec: TableSpec, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the rows added to a warehouse table by committed writes.

    Rows are redelivered when their date partition is purged or compacted, so this source is safe for
    idempotent upsert streams but not for streams that count rows.
    """
    return warehouse.table(spec).stream(**_stream_options(warehouse.spark, batch_bytes))


def _stream_options(spark: SparkSession, batch_bytes: int | None) -> dict[str, object]:
    """Build source options. Micro-batches default to one row group per shuffle partition to split up backlogs."""
    batch_bytes = (
        batch_bytes
        or int(spark.conf.get("spark.sql.shuffle.partitions")) * ROW_GROUP_BYTES
    )
    # By default, Spark would skip a file that arrives with a modification time over a week old.
    return {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}


def _export_name(spec: TableSpec) -> str:
    return f"{spec.name}.parquet"
