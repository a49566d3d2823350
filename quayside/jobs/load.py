"""The daily load from staging to production."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from quayside.functions.times import subtract_duration, timestamp_literal
from quayside.jobs.catalog import record_statistics
from quayside.jobs.progress import Progress, Stopped
from quayside.operators.merge import anti_join_target, source_col, target_col
from quayside.plans import indicators, metrics, rates, staging
from quayside.policy import INDICATOR_LOOKBACK, RATE_LOOKBACK
from quayside.schemas import (
    PROD_INDICATORS,
    PROD_METRICS,
    PROD_RATES,
    STAGED_INDICATORS,
    STAGED_RATES,
    TableSpec,
)
from quayside.session import run_in_parallel
from quayside.warehouse import Warehouse
from quayside.warehouse.merging import upsert_into

log = logging.getLogger(__name__)

LOADED_TABLES = (
    STAGED_RATES,
    STAGED_INDICATORS,
    PROD_RATES,
    PROD_INDICATORS,
    PROD_METRICS,
)

# The rows a step "inserted" and "updated", and anything else that it counted.
Counts = dict[str, int]


@dataclass(frozen=True)
class LoadReport:
    """Whether each staging table had recent rows, and what changed in each production table."""

    has_data: dict[str, bool]
    changes: dict[str, Counts]


def load_warehouse(
    warehouse: Warehouse, as_of: datetime, progress: Progress | None = None
) -> LoadReport:
    """Upsert rates and indicators side by side, then derive metrics.

    Stale staging only warns. The tables' statistics are logged even if a step fails. With ``progress``,
    steps that an earlier start finished are skipped.
    """
    changes: dict[TableSpec, Counts] = {}

    def once(name: str, action: Callable[[], Any]) -> Any:
        return progress.once(name, action) if progress else action()

    def run(step: Callable[[Warehouse, datetime], Counts], spec: TableSpec) -> None:
        changes[spec] = once(step.__name__, partial(step, warehouse, as_of))

    def update_catalog() -> None:
        affected = {spec: rows_affected(counts) for spec, counts in changes.items()}
        record_statistics(warehouse, LOADED_TABLES, as_of, affected)

    try:
        has_data, *_ = run_in_parallel(
            warehouse.spark,
            lambda: once("check_staging", partial(check_staging, warehouse, as_of)),
            lambda: run(upsert_rates, PROD_RATES),
            lambda: run(upsert_indicators, PROD_INDICATORS),
        )
        run(derive_metrics, PROD_METRICS)
    except Stopped:
        # A pause is no failure, and the resumed run will log the statistics.
        raise
    except Exception:
        update_catalog()
        raise
    once("update_catalog", update_catalog)
    return LoadReport(has_data, {spec.name: counts for spec, counts in changes.items()})


def load_table(warehouse: Warehouse, spec: TableSpec, as_of: datetime) -> Counts:
    """Run only the step that fills one production table, and log that table's statistics."""
    steps = {
        PROD_RATES: upsert_rates,
        PROD_INDICATORS: upsert_indicators,
        PROD_METRICS: derive_metrics,
    }
    counts = steps[spec](warehouse, as_of)
    record_statistics(warehouse, [spec], as_of, {spec: rows_affected(counts)})
    return counts


def check_staging(warehouse: Warehouse, as_of: datetime) -> dict[str, bool]:
    """Tell for both staging tables whether they have recent rows, and warn where not."""
    readiness = staging.check_readiness(
        warehouse.read(STAGED_RATES, subtract_duration(as_of, RATE_LOOKBACK)),
        warehouse.read(STAGED_INDICATORS, subtract_duration(as_of, INDICATOR_LOOKBACK)),
        as_of,
    )
    has_data = {row.table_name: row.has_data for row in readiness.collect()}
    if stale := [name for name, is_recent in has_data.items() if not is_recent]:
        log.warning("No recent rows in %s; loading what there is", " and ".join(stale))
    return has_data


def upsert_rates(warehouse: Warehouse, as_of: datetime) -> Counts:
    """Load each pair's closing rate of the days within the lookback."""
    staged = warehouse.read(STAGED_RATES, subtract_duration(as_of, RATE_LOOKBACK))
    return merge_rates(warehouse, rates.get_recent_closing_rates(staged, as_of), as_of)


def upsert_indicators(warehouse: Warehouse, as_of: datetime) -> Counts:
    """Load the measures of every staged country and year."""
    return merge_indicators(
        warehouse, indicators.pivot_max_values(warehouse.read(STAGED_INDICATORS)), as_of
    )


def derive_metrics(warehouse: Warehouse, as_of: datetime) -> Counts:
    """Insert GDP per capita under every name that the metrics table lacks. Stored metrics stay."""
    derived = metrics.compute_gdp_per_capita_metrics(
        warehouse.read(PROD_INDICATORS), as_of
    )
    table = warehouse.table(PROD_METRICS)
    with table.lock:
        load = table.append(anti_join_target(table.read(), derived, PROD_METRICS.key))
    log.info("Inserted %d rows into %s", load.rows, PROD_METRICS.full_name)
    return {"inserted": load.rows, "updated": 0}


def merge_rates(
    warehouse: Warehouse,
    closing: DataFrame,
    as_of: datetime,
    only_if: Column | None = None,
) -> Counts:
    """Upsert closing rates. Each production row remembers the staged observation it was taken from."""
    rows = closing.select(
        *rates.PAIR_DAY_KEY,
        "rate",
        timestamp_literal(as_of).alias("loaded_at"),
        struct(*rates.OBSERVATION_ORDER).alias("staged_from"),
    )
    return upsert_into(warehouse.table(PROD_RATES), rows, only_if=only_if).counts


def merge_indicators(
    warehouse: Warehouse,
    wide: DataFrame,
    as_of: datetime,
    keeps_name: Column | None = None,
    as_patch: bool = False,
) -> Counts:
    """Upsert pivoted indicators. Stored rows keep their name, or only those for which ``keeps_name`` holds."""
    measures = indicators.MEASURE_COLUMNS
    unfit = {f"{name}_unfit": source_col(f"{name}_unfit") for name in measures}
    cleared = {
        f"{name}_cleared": target_col(name).isNotNull() & source_col(name).isNull()
        for name in measures
    }
    counts = upsert_into(
        warehouse.table(PROD_INDICATORS),
        wide.withColumn("loaded_at", timestamp_literal(as_of)),
        keep={"country_name": lit(True) if keeps_name is None else keeps_name},
        flags=unfit | cleared,
        as_patch=as_patch,
    ).counts
    if found := {name: counts[name] for name in unfit if counts[name]}:
        log.warning(
            "Measures too large for their columns were stored as null: %s", found
        )
    if found := {name: counts[name] for name in cleared if counts[name]}:
        log.warning(
            "Stored measures became null, since staging has no usable value for them: %s",
            found,
        )
    return counts


def rows_affected(counts: Counts) -> int:
    """Inserted plus matched rows, whether or not their values changed."""
    return counts["inserted"] + counts["updated"]
