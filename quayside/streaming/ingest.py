"""Stage landed input as it arrives. Streaming and batch jobs share a ledger, so either can resume from the other."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import time_or_now
from quayside.jobs.intake import (
    INDICATORS,
    RATES,
    Validator,
    ValidationResult,
    Feed,
    ingest_new_inputs,
)
from quayside.session import cached
from quayside.sources import indicator_pages, rate_documents
from quayside.streaming.sink import start_stream
from quayside.warehouse import Warehouse


def ingest_rates(
    warehouse: Warehouse,
    payloads: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each valid rate document independently, since a stream cannot tell when a source batch is complete."""

    @contextmanager
    def validate(new_df: DataFrame) -> Iterator[ValidationResult]:
        with cached(rate_documents.parse_documents(new_df)) as documents_df:
            entries_df = rate_documents.validate_entries(
                documents_df, time_or_now(as_of)
            )
            yield ValidationResult(
                entries_df, rate_documents.count_entries(documents_df)
            )

    return _start_ingest_stream(warehouse, RATES, payloads, validate, as_of, interval)


def ingest_indicators(
    warehouse: Warehouse,
    pages: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage the records from each indicator page, dropping those with a missing value."""

    @contextmanager
    def validate(new_df: DataFrame) -> Iterator[ValidationResult]:
        with cached(
            indicator_pages.drop_missing_values(
                indicator_pages.validate_pages(new_df, time_or_now(as_of))
            )
        ) as validated_df:
            yield ValidationResult(validated_df)

    return _start_ingest_stream(warehouse, INDICATORS, pages, validate, as_of, interval)


def _start_ingest_stream(
    warehouse: Warehouse,
    feed: Feed,
    stream_df: DataFrame,
    validator: Validator,
    as_of: datetime | None,
    interval: str | None,
) -> StreamingQuery:
    def stage_batch(batch_df: DataFrame, label: str) -> None:
        # Spark creates at most one split per core for a small input, and splits without a row group are empty.
        # Shuffling the payloads is much cheaper than parsing them on only a few cores.
        n_cores = warehouse.spark.sparkContext.defaultParallelism
        partitioned_df = (
            batch_df
            if batch_df.rdd.getNumPartitions() > n_cores
            else batch_df.repartition(n_cores, feed.input_id)
        )
        ingest_new_inputs(
            warehouse, feed, partitioned_df, validator, time_or_now(as_of)
        )

    return start_stream(
        warehouse, f"ingest_{feed.name}", stream_df, stage_batch, interval
    )
