"""Shared ingestion logic: find new inputs, write their rows exactly once, and record the status of each batch.

A run first claims its inputs in a ledger, then tags every write with the claim's write ID. If it is interrupted, the
next run reprocesses the same inputs first, and the write ID makes the repeated writes idempotent.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from quayside import schemas
from quayside.jobs.progress import Progress
from quayside.jobs.run_log import log_runs
from quayside.operators.conform import accepted_rows, rejected_rows, with_defaults
from quayside.policy import FAILED, SUCCESS
from quayside.schemas import IngestControlTables, TableSpec
from quayside.session import cached, run_in_parallel
from quayside.warehouse import Load, Warehouse

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """Validated staging ``rows`` for a set of inputs, with a rejection reason on each invalid row.

    ``counts`` optionally provides ``n_rows`` per input ID, which avoids an extra scan when the rows aren't cached.
    """

    rows: DataFrame
    counts: DataFrame | None = None


# Validates a set of inputs. It may cache intermediate results while its context is open.
Validator = Callable[[DataFrame], AbstractContextManager[ValidationResult]]


class ExtractionFailed(RuntimeError):
    """Raised when there is new input and every batch fails. The rejected data is in quarantine."""


@dataclass(frozen=True)
class Feed:
    """Configuration for a source feed: its landing, staging, quarantine and control tables.

    ``position`` is the quarantine column that is null when an entire input is rejected. ``fails_if`` is a SQL
    predicate over ``rows_staged``, ``rows_refused`` and ``inputs_refused`` that marks a batch as failed.
    """

    name: str
    landing: TableSpec
    staging: TableSpec
    quarantine: TableSpec
    control: IngestControlTables
    position: str
    fails_if: str
    batch: str = "batch_id"
    arrival: str = "fetched_at"

    @property
    def job(self) -> str:
        return f"extract_{self.name}"

    @property
    def input_id(self) -> str:
        """The column that identifies a landed input in all of the feed's tables."""
        return self.landing.columns[0]


RATES = Feed(
    "rates",
    schemas.FX_PAYLOADS,
    schemas.STAGED_RATES,
    schemas.REJECTED_RATES,
    schemas.RATE_INTAKE,
    position="target_currency",
    fails_if="inputs_refused > 0",
)
INDICATORS = Feed(
    "indicators",
    schemas.INDICATOR_PAGES,
    schemas.STAGED_INDICATORS,
    schemas.REJECTED_INDICATORS,
    schemas.INDICATOR_INTAKE,
    position="record_no",
    fails_if="rows_staged + rows_refused = 0",
)
# Each delivered file is a separate batch.
_PER_FILE = {
    "fails_if": "rows_staged = 0 and rows_refused + inputs_refused > 0",
    "batch": "file_id",
    "arrival": "landed_at",
}
USERS = Feed(
    "users",
    schemas.LANDED_FILES,
    schemas.STAGED_USERS,
    schemas.REJECTED_USERS,
    schemas.USER_INTAKE,
    position="record_no",
    **_PER_FILE,
)
CSV_FILES = Feed(
    "csv_files",
    schemas.LANDED_FILES,
    schemas.STAGED_CSV_ROWS,
    schemas.REJECTED_CSV_ROWS,
    schemas.CSV_INTAKE,
    position="row_number",
    **_PER_FILE,
)


class ExtractionResult(NamedTuple):
    """Counts of staged rows, quarantined rows, batches and failed batches for one run."""

    rows_staged: int = 0
    rows_quarantined: int = 0
    n_batches: int = 0
    n_failed: int = 0

    def raise_if_failed(self, feed: Feed) -> None:
        """Raise ``ExtractionFailed`` if every new batch failed. A run with no new input succeeds."""
        if self.n_failed == self.n_batches > 0:
            raise ExtractionFailed(
                f"All {self.n_batches} new batches of {feed.job} failed; see {feed.quarantine.name}"
            )


@contextmanager
def cached_check(rows: DataFrame) -> Iterator[ValidationResult]:
    """Cache validated rows while they are written and counted."""
    with cached(rows):
        yield ValidationResult(rows)


def select_input_metadata(feed: Feed, inputs: DataFrame) -> DataFrame:
    """Select each input's ID, ``batch_id`` and ``start_time``, without its payload.

    ``ingest_new_inputs`` caches this projection during validation.
    """
    return inputs.selectExpr(
        feed.input_id,
        f"string({feed.batch}) as batch_id",
        f"{feed.arrival} as start_time",
    )


def find_unprocessed_inputs(
    warehouse: Warehouse, feed: Feed, landed: DataFrame
) -> DataFrame:
    """Return the landed inputs that are not yet in the ledger, regardless of arrival order."""
    ledger = warehouse.table(feed.control.ledger)
    input_id = feed.input_id
    if not ledger.exists():
        return landed
    # Only IDs are compared. They mostly increase, so Parquet statistics let a range filter skip most of the ledger.
    min_id, max_id = landed.agg(F.min(input_id), F.max(input_id)).first()
    claimed_ids = (
        ledger.read().select(input_id).where(col(input_id).between(min_id, max_id))
    )
    is_all_new = claimed_ids.join(landed, input_id, "left_semi").isEmpty()
    return landed if is_all_new else landed.join(claimed_ids, input_id, "left_anti")


def ingest_new_inputs(
    warehouse: Warehouse,
    feed: Feed,
    landed: DataFrame,
    validate: Validator,
    as_of: datetime,
    log_batches: bool = False,
) -> ExtractionResult:
    """Validate and write the unprocessed inputs in ``landed``. With ``log_batches``, log each batch as a run."""
    ledger = warehouse.table(feed.control.ledger)
    results = []
    progress = Progress(
        warehouse.spark, f"{warehouse.location}/_extractions/{feed.name}"
    )

    def process_claim(claim: Load, inputs: DataFrame, is_resumed: bool = False) -> None:
        def validate_and_store() -> ExtractionResult:
            with validate(inputs) as validated:
                return _store(
                    warehouse,
                    feed,
                    inputs,
                    validated,
                    claim.write_id,
                    as_of,
                    log_batches,
                    is_resumed,
                )

        results.append(progress.once(claim.write_id, validate_and_store))

    with ledger.lock:
        last_claim = ledger.last_load()
        if last_claim and last_claim.rows and not progress.is_done(last_claim.write_id):
            pending_inputs = landed.join(
                ledger.read_load(last_claim), feed.input_id, "left_semi"
            )
            if pending_inputs.count() < last_claim.rows:
                raise RuntimeError(
                    f"A stopped run of {feed.job} can only be finished with all of its input"
                )
            process_claim(last_claim, pending_inputs, is_resumed=True)
        new_inputs = find_unprocessed_inputs(warehouse, feed, landed)
        with cached(select_input_metadata(feed, new_inputs)) as input_metadata:
            claim = ledger.append(with_defaults(input_metadata, ledger.spec, as_of))
            if claim.rows:
                process_claim(claim, new_inputs)
    return ExtractionResult(*map(sum, zip(*results, strict=True)))


def _store(
    warehouse: Warehouse,
    feed: Feed,
    inputs: DataFrame,
    validated: ValidationResult,
    write_id: str,
    as_of: datetime,
    log_batches: bool,
    is_resumed: bool,
) -> ExtractionResult:
    staging, quarantine, batches = map(
        warehouse.table, (feed.staging, feed.quarantine, feed.control.batches)
    )
    staging_load, quarantine_load = run_in_parallel(
        warehouse.spark,
        lambda: staging.append(accepted_rows(validated.rows), write_id),
        lambda: quarantine.append(rejected_rows(validated.rows, as_of), write_id),
    )
    rejected = quarantine.read_load(quarantine_load)
    count_exprs = (feed.input_id, "1 as n_rows")
    if is_resumed:
        # Streaming and batch extractions accept different rows, and either may have written these.
        counts = (
            staging.read_load(staging_load)
            .selectExpr(*count_exprs)
            .union(rejected.selectExpr(*count_exprs))
        )
    else:
        counts = (
            validated.rows.selectExpr(*count_exprs)
            if validated.counts is None
            else validated.counts
        )
    batch_summary = _summarize_batches(feed, inputs, counts, rejected)
    failure_metrics = {"failed": count_if(col("state") == FAILED)}
    batch_load = batches.append(
        with_defaults(batch_summary, batches.spec, as_of), write_id, failure_metrics
    )
    if log_batches:
        runs = batches.read_load(batch_load).selectExpr(
            "*", f"'{feed.job}' as dag_id", "left(batch_id, 250) as run_id"
        )
        log_runs(warehouse, runs, as_of, write_id)

    result = ExtractionResult(
        staging_load.rows,
        quarantine_load.rows,
        batch_load.rows,
        batch_load.counts["failed"],
    )
    level = logging.WARNING if result.n_failed else logging.INFO
    log.log(
        level,
        "%s staged %d rows and quarantined %d; of %d batches, %d failed",
        feed.job,
        *result,
    )
    return result


def _summarize_batches(
    feed: Feed, inputs: DataFrame, counts: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Compute each batch's counts and state. Staged rows are the totals in ``counts`` minus the quarantined rows."""
    row_counts = counts.selectExpr(feed.input_id, "n_rows as rows_staged").unionByName(
        quarantined.selectExpr(
            feed.input_id,
            "-1 as rows_staged",
            f"int({feed.position} is not null) as rows_refused",
            f"int({feed.position} is null) as inputs_refused",
        ),
        allowMissingColumns=True,
    )
    input_metadata = select_input_metadata(feed, inputs)
    totals = [zeroifnull(F.sum(name)).alias(name) for name in row_counts.columns[1:]]
    start_time = F.min("start_time").alias("start_time")
    per_input = input_metadata.unionByName(
        row_counts, allowMissingColumns=True
    ).groupBy(feed.input_id)
    return (
        per_input.agg(F.max("batch_id").alias("batch_id"), start_time, *totals)
        .groupBy("batch_id")
        .agg(count("*").alias("n_inputs"), start_time, *totals)
        .withColumn("state", when(expr(feed.fails_if), FAILED).otherwise(SUCCESS))
    )
