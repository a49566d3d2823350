"""Reports on current table sizes from ``sources.sizes`` and on historical table statistics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from quayside.functions.numbers import size_label
from quayside.functions.times import timestamp_literal
from quayside.operators.latest import latest_per_key, top_rows
from quayside.operators.ordered import with_rank, with_previous
from quayside.operators.union import literal_rows, union_all
from quayside.schemas import LAYERS, TableSpec
from quayside.session import materialise

TABLE_KEY = ["schema_name", "table_name"]
STORE_TOTAL_LABEL = "ALL"


def summarise_tables(
    tables: Mapping[TableSpec, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return one row per table with its exact ``row_count`` and any extra ``aggregates``, in a single query plan."""
    return union_all(
        df.agg(
            lit(spec.layer).alias("schema_name"),
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            *aggregates,
        )
        for spec, df in tables.items()
    )


def filter_warehouse_tables(tables: DataFrame) -> DataFrame:
    """Keep only the tables that belong to a warehouse layer."""
    return tables.where(col("schema_name").isin(*LAYERS))


def build_size_report(tables: DataFrame) -> DataFrame:
    """Return each warehouse table's size and an "ALL" total over every input table, with human-readable labels."""
    in_warehouse = col("schema_name").isin(*LAYERS)
    names = when(in_warehouse, array("full_name", lit(STORE_TOTAL_LABEL))).otherwise(
        lit([STORE_TOTAL_LABEL])
    )
    zero_total = literal_rows(
        tables.sparkSession,
        [(STORE_TOTAL_LABEL, 0, 0)],
        "full_name string, n_files bigint, size_bytes bigint",
    )
    return (
        tables.select(explode(names).alias("full_name"), "n_files", "size_bytes")
        .unionByName(zero_total)
        .groupBy("full_name")
        .agg(F.sum("n_files").alias("n_files"), F.sum("size_bytes").alias("size_bytes"))
        .withColumn("size_pretty", size_label(col("size_bytes")))
    )


def get_largest_tables(tables: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` largest warehouse tables by size in bytes."""
    ranked = top_rows(
        filter_warehouse_tables(tables), [desc("size_bytes"), "full_name"], n
    )
    return ranked.select("place", "full_name", "size_bytes")


def build_snapshots(tables: DataFrame, as_of: datetime) -> DataFrame:
    """Build one statistics snapshot row per warehouse table."""
    return filter_warehouse_tables(tables).select(
        *TABLE_KEY,
        "row_count",
        col("size_bytes").alias("table_size_bytes"),
        timestamp_literal(as_of).alias("recorded_at"),
    )


def compute_growth(stats: DataFrame) -> DataFrame:
    """Compute the row and byte deltas between each table's consecutive timestamped snapshots."""
    snapshots = stats.where("recorded_at is not null")
    lagged = with_previous(
        snapshots,
        TABLE_KEY,
        ["recorded_at", "id"],
        ["recorded_at", "row_count", "table_size_bytes"],
    )
    return lagged.selectExpr(
        "id",
        *TABLE_KEY,
        "recorded_at",
        "previous.recorded_at as previous_at",
        "row_count - previous.row_count as row_delta",
        "table_size_bytes - previous.table_size_bytes as bytes_delta",
    )


def get_latest_snapshots(stats: DataFrame) -> DataFrame:
    """Return each table's latest snapshot, even if its statistics are null."""
    latest = latest_per_key(
        stats, TABLE_KEY, ["recorded_at", "id"], ["row_count", "table_size_bytes"]
    )
    return latest.drop("recorded_at", "id")


def rank_by_row_count(stats: DataFrame) -> DataFrame:
    """Rank all tables by latest row count, descending with nulls last. The rank is returned in ``place``."""
    order = [col("row_count").isNull(), -col("row_count"), *TABLE_KEY]
    return with_rank(materialise(get_latest_snapshots(stats)), [], order)


def count_rows_per_layer(stats: DataFrame) -> DataFrame:
    """Return the table count and total row count per layer, based on the latest snapshots."""
    return (
        get_latest_snapshots(stats)
        .groupBy("schema_name")
        .agg(
            count("*").alias("n_tables"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
        )
    )
