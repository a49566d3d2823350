"""Helpers for building small test tables from Python values and collecting results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.schemas import TableSpec

EXPORTED_TABLES = (
    schemas.FX_PAYLOADS,
    schemas.INDICATOR_PAGES,
    schemas.LANDED_FILES,
    schemas.TABLE_FILES,
    schemas.STAGED_RATES,
    schemas.STAGED_INDICATORS,
    schemas.PROD_RATES,
    schemas.PROD_INDICATORS,
    schemas.PROD_METRICS,
    schemas.JOB_RUNS,
    schemas.TABLE_STATS,
    schemas.QUALITY_CHECKS,
    schemas.EXPORT_RATES,
    schemas.EXPORT_INDICATORS,
)

# Internal columns that the warehouse adds. External exports don't include them.
LINEAGE_COLUMNS = {
    schemas.STAGED_RATES: ["payload_id"],
    schemas.STAGED_INDICATORS: ["page_id", "record_no"],
    schemas.PROD_RATES: ["staged_from"],
    schemas.TABLE_STATS: ["rows_loaded"],
}

FETCHED_AT = datetime(2026, 6, 1, 6, tzinfo=UTC)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for ``spec``. Missing columns are null, except a leading id, which is numbered from 1."""
    schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }

    def prepare_row(row_number: int, row: Mapping) -> dict:
        decimal_values = {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        default_id = (
            {spec.columns[0]: row_number}
            if spec.fields[0].data_type == "bigint"
            else {}
        )
        return {**default_id, **row, **decimal_values}

    return pa.Table.from_pylist(
        [prepare_row(row_number, row) for row_number, row in enumerate(rows, 1)], schema
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(spec, rows), StructType.fromDDL(spec.ddl)
    )


def make_payloads(
    spark: SparkSession, *bodies: str | None, base: str = "EUR"
) -> DataFrame:
    common = {"batch_id": "one", "requested_base": base, "fetched_at": FETCHED_AT}
    return make_df(
        spark, schemas.FX_PAYLOADS, [common | {"body": body} for body in bodies]
    )


def make_pages(
    spark: SparkSession, *bodies: str | None, endpoint: str = "indicator"
) -> DataFrame:
    common = {
        "batch_id": "one",
        "endpoint": endpoint,
        "requested_indicator": "X",
        "page_no": 1,
        "fetched_at": FETCHED_AT,
    }
    return make_df(
        spark, schemas.INDICATOR_PAGES, [common | {"body": body} for body in bodies]
    )


def files(spark: SparkSession, kind: str, *bodies: str | None) -> DataFrame:
    common = {"filename": "delivery", "kind": kind, "landed_at": FETCHED_AT}
    return make_df(
        spark, schemas.LANDED_FILES, [common | {"body": body} for body in bodies]
    )


def write_export(
    export_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> Path:
    """Write an export with one Parquet file per table. Tables missing from ``tables`` are written empty."""
    export_dir.mkdir(exist_ok=True)
    for spec in EXPORTED_TABLES:
        table = make_arrow_table(spec, tables.get(spec, [])).drop_columns(
            LINEAGE_COLUMNS.get(spec, [])
        )
        pq.write_table(table, export_dir / f"{spec.name}.parquet")
    return export_dir


def land_file(export_dir: Path, spec: TableSpec, table: pa.Table) -> Path:
    """Atomically add a Parquet file to an exported table, so a running stream never reads a partial file."""
    table_dir = export_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = export_dir / "draft"
    pq.write_table(table, temp_file)
    return temp_file.rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in ascending order as tuples, or as scalars for a single column. Timestamps are in UTC."""
    selected_df = df.selectExpr(*columns) if columns else df
    table = selected_df.orderBy(*range(1, len(selected_df.columns) + 1)).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )


def row_multiset(df: DataFrame) -> Counter:
    """Return the rows as a multiset, dropping ``id`` because it varies between runs."""
    return Counter(map(repr, df.drop("id").toArrow().to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``df`` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
