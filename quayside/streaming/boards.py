"""Incrementally update summary tables from the monitoring logs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.plans import checks, runs
from quayside.schemas import CHECK_BOARD, DAILY_RUN_TOTALS
from quayside.streaming.sink import start_stream
from quayside.warehouse import Warehouse
from quayside.warehouse.merging import merge_into, upsert_into


def follow_runs(
    warehouse: Warehouse, run_log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the stored totals per job and day.

    Late records are always counted, so a watermark could never evict a day from the state store.
    The totals are therefore stored only in the table, and only the affected weeks are rewritten.
    """

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        merge_into(
            warehouse.table(DAILY_RUN_TOTALS),
            runs.compute_daily_totals(batch_df),
            runs.add_daily_totals,
            label,
        )

    runs_df = run_log.select(
        "dag_id", "state", "start_time", "end_time", "duration_seconds"
    )
    return start_stream(warehouse, "follow_runs", runs_df, merge_batch, interval)


def follow_checks(
    warehouse: Warehouse, results: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each check's current status into the summary table. The streaming state has one row per check."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        upsert_into(warehouse.table(CHECK_BOARD), batch_df, as_patch=True)

    return start_stream(
        warehouse,
        "follow_checks",
        checks.status_summary(results),
        upsert_batch,
        interval,
    )
