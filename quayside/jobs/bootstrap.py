"""Initialize a permanent or scratch warehouse."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from quayside.schemas import CORE_TABLES, TableSpec
from quayside.session import run_in_parallel, new_scratch_path
from quayside.sources.tables import has_table, read_table, table_path
from quayside.warehouse import Warehouse

log = logging.getLogger(__name__)


def bootstrap(
    warehouse: Warehouse,
    source: str | None = None,
    specs: Sequence[TableSpec] = CORE_TABLES,
) -> None:
    """Create missing tables, seeding them from the ``source`` location where it has data for them.

    Each table is created atomically with its rows, and existing tables are skipped. A rerun therefore
    completes an interrupted bootstrap without losing or duplicating rows.
    """
    spark = warehouse.spark

    def initialize_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if source is None or not has_table(spark, source, spec):
            table.create()
        elif table.exists():
            log.info("%s exists already and is left as it is", spec.full_name)
        else:
            load = table.append(
                table.clustered(read_table(spark, source, spec)), label="bootstrap"
            )
            log.info("Created %s with %d rows", spec.full_name, load.rows)

    if source is not None and not any(has_table(spark, source, spec) for spec in specs):
        raise FileNotFoundError(f"{source} holds none of the tables to set up")
    run_in_parallel(spark, *(partial(initialize_table, spec) for spec in specs))


def create_scratch_warehouse(
    spark: SparkSession,
    source: str,
    copy: Sequence[TableSpec] = (),
    attach: Sequence[TableSpec] = (),
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, where jobs can run without modifying ``source``.

    The ``copy`` tables are copied eagerly. The ``attach`` tables are copy-on-write: they are read in place
    until an upsert or purge rewrites them, copying and modifying the data in one pass.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    # Scanning a patched table's files directly doesn't yield its current rows, so it can't be read in place.
    patched_specs = [
        spec
        for spec in attach
        if spec.patched and Warehouse(spark, source).table(spec).exists()
    ]
    if copy or patched_specs:
        bootstrap(warehouse, source, [*copy, *patched_specs])
    for spec in attach:
        warehouse.table(spec).create(attached=table_path(spark, source, spec))
    return warehouse
