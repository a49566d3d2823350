"""Validate and load an export from a system without constraints into production, reporting each row's outcome."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from quayside.jobs.catalog import record_statistics
from quayside.operators.conform import rejected_rows, with_constraint_violation
from quayside.operators.lookup import lookup
from quayside.schemas import (
    EXPORT_INDICATORS,
    EXPORT_RATES,
    PROD_INDICATORS,
    PROD_RATES,
    REJECTED_IMPORTS,
    TableSpec,
)
from quayside.session import materialise
from quayside.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGETS = {EXPORT_RATES: PROD_RATES, EXPORT_INDICATORS: PROD_INDICATORS}
LOADED, PRESENT = "loaded", "present"


def import_export(
    warehouse: Warehouse, lines: DataFrame, target: TableSpec, as_of: datetime
) -> DataFrame:
    """Insert valid ``lines`` whose key is not yet in the table, assigning new ids. Existing rows are never updated.

    Returns all lines with an ``outcome``: the first violated constraint, otherwise "present" or "loaded". Invalid
    lines are quarantined by ``line_id``, and rerunning the import doesn't duplicate them.
    """
    table = warehouse.table(target)
    quarantine = warehouse.table(REJECTED_IMPORTS)
    with table.lock:
        existing_keys = table.read().select(*target.key, lit(PRESENT).alias("outcome"))
        joined_df = lookup(
            with_constraint_violation(lines, target), existing_keys, target.key
        )
        outcomes_df = materialise(
            joined_df.withColumn("outcome", coalesce("reason", "outcome", lit(LOADED)))
        )

        raw = to_json(struct(*lines.columns), {"ignoreNullFields": "false"})
        rejected_df = rejected_rows(outcomes_df, as_of).withColumns(
            {"table_name": lit(target.name), "raw": raw}
        )
        with quarantine.lock:
            quarantine.append(
                rejected_df.join(
                    quarantine.read(), ["table_name", "line_id", "raw"], "left_anti"
                )
            )
        inserted = table.append(
            table.clustered(outcomes_df.where(col("outcome") == LOADED).drop("id"))
        )

    log.info("Imported %d rows into %s", inserted.rows, target.full_name)
    record_statistics(warehouse, [target], as_of, {target: inserted.rows})
    return outcomes_df.drop("reason")
