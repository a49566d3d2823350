"""Union DataFrames and create small DataFrames from literal values."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and skipping ``None`` entries."""
    non_null_dfs = [df for df in dfs if df is not None]
    if not non_null_dfs:
        raise ValueError("There is nothing to concatenate")
    return reduce(DataFrame.unionByName, non_null_dfs)


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame, embedding the rows in the plan via Arrow so no Python worker is started."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
