"""Table size statistics: ``schema_name, table_name, full_name, n_files, row_count, size_bytes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, zeroifnull

from quayside.operators.union import literal_rows
from quayside.schemas import TABLE_FILES
from quayside.session import run_in_parallel
from quayside.sources.tables import read_table
from quayside.warehouse import Warehouse
from quayside.warehouse.folder import Folder


def get_table_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Return table sizes for the warehouse at ``location``, falling back to an export's ``table_files`` catalog."""
    warehouse = Warehouse(spark, location)
    return (
        measure_warehouse_tables(warehouse)
        if warehouse.exists()
        else aggregate_catalog_sizes(read_table(spark, location, TABLE_FILES))
    )


def aggregate_catalog_sizes(files: DataFrame) -> DataFrame:
    """Aggregate a file-level storage catalog into table sizes, deduplicating repeated file entries."""
    return (
        files.groupBy("file_path", "schema_name", "table_name")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("row_count").alias("row_count"),
        )
        .groupBy("schema_name", "table_name")
        .agg(
            concat_ws(".", "schema_name", "table_name").alias("full_name"),
            count("*").alias("n_files"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def measure_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    """Return each warehouse table's current size, plus a final row with a null ``schema_name`` for non-table files."""
    tables = warehouse.tables()
    sizes = run_in_parallel(warehouse.spark, *(table.size for table in tables))
    rows = [
        (t.spec.layer, t.spec.name, t.spec.full_name, *size)
        for t, size in zip(tables, sizes, strict=True)
    ]

    folder = Folder(warehouse.spark, warehouse.location)
    known_tables = {row[:2] for row in rows}
    layers = {layer for layer, _ in known_tables}
    other_paths = [name for name in folder.children() if name not in layers]
    other_paths += [
        f"{layer}/{name}"
        for layer in layers
        for name in folder.children(layer)
        if (layer, name) not in known_tables
    ]
    n_files, size_bytes = map(
        sum, zip((0, 0), *map(folder.size, other_paths), strict=True)
    )
    return literal_rows(
        warehouse.spark,
        [*rows, (None, None, "other files", n_files, 0, size_bytes)],
        "schema_name string, table_name string, full_name string, n_files bigint, row_count bigint, size_bytes bigint",
    )
