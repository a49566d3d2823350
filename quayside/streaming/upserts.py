"""Upsert streams of staged rows into production tables, tolerating out-of-order data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import is_recent, time_or_now
from quayside.jobs.load import merge_indicators, merge_rates
from quayside.jobs.progress import Progress
from quayside.operators.merge import source_col, target_col
from quayside.plans import indicators, rates
from quayside.policy import RATE_LOOKBACK
from quayside.schemas import PROD_INDICATORS
from quayside.streaming.sink import start_stream, get_checkpoint_folder
from quayside.warehouse import Warehouse


def follow_rates(
    warehouse: Warehouse,
    staged: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert closing rates, never overwriting a rate with an older observation.

    The production table records each rate's source observation, so the stream is stateless and replays
    are idempotent. Late data is filtered by a lookback window from ``as_of`` or the current time. With a
    watermark, a single future-dated row could cause all other rows to be dropped as late.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        now = time_or_now(as_of)
        is_newer = target_col("staged_from").isNull() | (
            source_col("staged_from") > target_col("staged_from")
        )
        merge_rates(
            warehouse,
            rates.get_recent_closing_rates(batch_df, now),
            now,
            only_if=is_newer,
        )

    # Filters and projections are only pushed down to the file scan if applied before foreachBatch.
    recent_df = staged.where(
        is_recent("extraction_timestamp", time_or_now(as_of), RATE_LOOKBACK)
    ).select(*rates.PAIR_KEY, *rates.OBSERVATION_ORDER, "rate")
    return start_stream(warehouse, "follow_rates", recent_df, upsert_batch, interval)


def follow_indicators(
    warehouse: Warehouse,
    staged: DataFrame,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the running maximum of each indicator per country and year.

    The streaming state holds these maxima, one row per key. Production rows that existed before the
    stream first started keep their name; rows inserted later have their name updated by the stream.
    """
    progress = Progress(
        warehouse.spark, get_checkpoint_folder(warehouse, "follow_indicators")
    )
    max_preexisting_id = progress.once(
        "last_earlier_id", warehouse.table(PROD_INDICATORS).last_id
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        merge_indicators(
            warehouse,
            batch_df,
            time_or_now(as_of),
            keeps_name=target_col("id") <= max_preexisting_id,
            as_patch=True,
        )

    return start_stream(
        warehouse,
        "follow_indicators",
        indicators.pivot_max_values(staged),
        upsert_batch,
        interval,
    )
