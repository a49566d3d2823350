"""Write a stream to a warehouse through a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.session import configure
from quayside.warehouse import Warehouse


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint directory, located inside the warehouse so that the two stay in sync."""
    return f"{warehouse.location}/_streams/{name}"


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and a write label to ``write_batch``.

    The label is an idempotency key: on restart, Spark replays the unfinished micro-batch with the same label,
    so labelled writes are applied exactly once. With an ``interval`` such as "5 minutes", the query runs until
    stopped. Without one, it processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution in a stateful stream's session, but the writes need it.
        spark = configure(batch_df.sparkSession)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{name} {query_id} batch {batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option(
            "checkpointLocation", f"{get_checkpoint_folder(warehouse, name)}/checkpoint"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
