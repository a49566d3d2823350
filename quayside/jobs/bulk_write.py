"""Write any DataFrame to a warehouse table identified by layer and name."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions.times import time_or_now
from quayside.operators.conform import count_violations, with_defaults
from quayside.schemas import WAREHOUSE_TABLES
from quayside.session import materialise
from quayside.warehouse import Table, Warehouse
from quayside.warehouse.table import infer_table_spec

MODES = ("append", "fail", "replace")


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table in "fail" mode."""


def write_table(
    warehouse: Warehouse,
    layer: str,
    name: str,
    df: DataFrame,
    mode: str = "append",
    as_of: datetime | None = None,
) -> int:
    """Write ``df`` as is and return the row count. Every mode creates the table if it is missing.

    If the table exists, "append" adds rows, "replace" overwrites it and "fail" raises an error.
    Missing columns are filled with their defaults. Nothing is cast or dropped: a schema mismatch or
    constraint violation aborts the entire write.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}")
    table = warehouse.table_named(layer, name)
    with table.lock:
        if mode == "fail" and table.exists():
            raise TableExistsError(f"{table.spec.full_name} exists already")
        is_declared = table.spec in WAREHOUSE_TABLES
        if not is_declared and (mode != "append" or not table.exists()):
            table = warehouse.table(infer_table_spec(layer, name, df))
        _check_columns(table, df)
        if is_declared:
            # Materialize so that validation and the write see exactly the same rows.
            df = materialise(with_defaults(df, table.spec, time_or_now(as_of)))
            if violations := _count_constraint_violations(
                table, df, is_added=mode != "replace"
            ):
                raise ValueError(
                    f"Rows break the rules of {table.spec.full_name}: {violations}"
                )
        df = table.clustered(df)
        return (
            table.rewrite(lambda _: df) if mode == "replace" else table.append(df)
        ).rows


def _check_columns(table: Table, df: DataFrame) -> None:
    table_dtypes = table.read().dtypes
    if unknown_columns := [
        " ".join(column) for column in df.dtypes if column not in table_dtypes
    ]:
        raise ValueError(
            f"{table.spec.full_name} has no column {', '.join(unknown_columns)}"
        )


def _count_constraint_violations(
    table: Table, df: DataFrame, is_added: bool
) -> dict[str, int]:
    """Count violations per rule. Jobs rely on a declared table's constraints and key, and on unique, increasing ids."""
    counts = dict(count_violations(df, table.spec).collect())
    if is_added and table.spec.key:
        counts["key_taken"] = df.join(
            table.read(), list(table.spec.key), "left_semi"
        ).count()
    if is_added and "id" in df.columns:
        counts["id_not_new"] = df.where(col("id") <= table.last_id()).count()
    return {rule: n_rows for rule, n_rows in counts.items() if n_rows}
