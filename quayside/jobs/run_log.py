"""Write the job run log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from quayside.operators.conform import accepted_rows, conform_to_schema, rejected_rows
from quayside.operators.union import literal_rows
from quayside.policy import FAILED, SUCCESS
from quayside.schemas import JOB_RUNS, REJECTED_RUNS
from quayside.session import run_in_parallel
from quayside.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

_REPORT = "dag_id string, run_id string, state string, start_time timestamp, end_time timestamp, duration_seconds double"


def log_runs(
    warehouse: Warehouse,
    reports: DataFrame,
    as_of: datetime,
    write_id: str | None = None,
) -> Load:
    """Append run reports with ``recorded_at`` set to ``as_of``. Reports that fail schema validation are quarantined.

    A missing end time or duration is stored as null rather than derived from the other fields.
    """
    validated = conform_to_schema(
        reports.drop("recorded_at").withColumn("report", struct("*")), JOB_RUNS, as_of
    )
    rejected = rejected_rows(validated, as_of).withColumn("raw", to_json("report"))
    runs_load, quarantine_load = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(JOB_RUNS).append(accepted_rows(validated), write_id),
        lambda: warehouse.table(REJECTED_RUNS).append(rejected, write_id),
    )
    if quarantine_load.rows:
        log.warning(
            "%d run reports don't fit the log and were quarantined",
            quarantine_load.rows,
        )
    return runs_load


@contextmanager
def logged_run(warehouse: Warehouse, job: str, run_id: str) -> Iterator[None]:
    """Time the block and log it as a run of ``job``, marked as failed if it raises and successful otherwise."""
    start, state = datetime.now(UTC), FAILED
    try:
        yield
        state = SUCCESS
    finally:
        end = datetime.now(UTC)
        report = (job, run_id, state, start, end, (end - start).total_seconds())
        log_runs(warehouse, literal_rows(warehouse.spark, [report], _REPORT), end)
