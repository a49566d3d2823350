"""A stream must end with the same table however its input is cut, ordered, stopped and replayed."""

import os
from decimal import Decimal
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside import schemas
from quayside.jobs.bootstrap import create_scratch_warehouse
from quayside.jobs.extract import extract_rates
from quayside.plans import runs
from quayside.queries import AS_OF
from quayside.queries.statements import statement
from quayside.sources.tables import read_table, stream_table, stream_writes
from quayside.streaming import boards, ingest, upserts
from quayside.warehouse.folder import Folder
from quayside.warehouse.publishing import Publisher
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.odd_rows import make_rate_body
from tests.tables import make_arrow_table, make_df, land_file, values

STREAMS = {
    "stream_rates_ingest": (
        ingest.ingest_rates,
        schemas.FX_PAYLOADS,
        schemas.STAGED_RATES,
    ),
    "stream_indicators_ingest": (
        ingest.ingest_indicators,
        schemas.INDICATOR_PAGES,
        schemas.STAGED_INDICATORS,
    ),
    "stream_rates_upsert": (
        upserts.follow_rates,
        schemas.STAGED_RATES,
        schemas.PROD_RATES,
    ),
    "stream_indicators_upsert": (
        upserts.follow_indicators,
        schemas.STAGED_INDICATORS,
        schemas.PROD_INDICATORS,
    ),
    "stream_run_health": (
        boards.follow_runs,
        schemas.JOB_RUNS,
        schemas.DAILY_RUN_TOTALS,
    ),
    "stream_check_status": (
        boards.follow_checks,
        schemas.QUALITY_CHECKS,
        schemas.CHECK_BOARD,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_files_with_stops_and_replays(
    spark, odd_export, tmp_path, monkeypatch, crash_before_publishing, name
):
    start, source, target = STREAMS[name]
    warehouse = create_scratch_warehouse(
        spark, str(odd_export), attach=[schemas.PROD_RATES, schemas.PROD_INDICATORS]
    )
    options = {} if start.__module__ == boards.__name__ else {"as_of": AS_OF}

    rows = pq.read_table(odd_export / f"{source.name}.parquet")
    order = Random(2).sample(range(rows.num_rows), rows.num_rows)
    parts = [rows.take(order[part::4]) for part in range(4)]

    def run():
        file_by_file = stream_table(spark, str(tmp_path), source, batch_bytes=1)
        start(warehouse, file_by_file, **options).awaitTermination()

    land_file(tmp_path, source, parts[0])
    with crash_before_publishing(target, StreamingQueryException):
        run()
    run()

    # This time the table is written, but the stream dies before it can note that in its checkpoint.
    publish = Publisher.publish
    last_load = warehouse.table(target).last_load()

    def publish_then_crash(*arguments):
        publish(*arguments)
        if warehouse.table(target).last_load() != last_load:
            raise RuntimeError("stopped after the write")

    land_file(tmp_path, source, parts[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after the write"
    ):
        patch.setattr(Publisher, "publish", publish_then_crash)
        run()

    land_file(tmp_path, source, parts[2])
    land_file(tmp_path, source, parts[3])
    run()

    table = warehouse.read(target)
    result = (
        runs.build_daily_health_report(table)
        if target == schemas.DAILY_RUN_TOTALS
        else table
    )
    columns = connect_duckdb(odd_export).sql(statement(name)).columns
    assert_matches_sql(result.select(*columns), odd_export, statement(name))


def test_production_can_follow_what_ingestion_stages(spark, warehouse, tmp_path):
    for number, rate in enumerate(["0.25", "1.2345678901234567891e11"]):
        document = {
            "payload_id": number,
            "requested_base": "USD",
            "body": make_rate_body({"EUR": "?"}).replace('"?"', rate),
        }
        land_file(
            tmp_path,
            schemas.FX_PAYLOADS,
            make_arrow_table(schemas.FX_PAYLOADS, [document]),
        )
        upserts.follow_rates(
            warehouse, stream_writes(warehouse, schemas.STAGED_RATES), AS_OF
        ).awaitTermination()
        ingest.ingest_rates(
            warehouse, stream_table(spark, str(tmp_path), schemas.FX_PAYLOADS)
        ).awaitTermination()
        upserts.follow_rates(
            warehouse, stream_writes(warehouse, schemas.STAGED_RATES), AS_OF
        ).awaitTermination()
        assert values(
            warehouse.read(schemas.PROD_RATES).where("target_currency = 'EUR'"), "rate"
        ) == [Decimal(rate)]


def test_a_running_stream_takes_in_files_as_they_appear(spark, warehouse, tmp_path):
    run = make_arrow_table(schemas.JOB_RUNS, [{"dag_id": "job", "start_time": AS_OF}])
    land_file(tmp_path, schemas.JOB_RUNS, run)
    stream = boards.follow_runs(
        warehouse,
        stream_table(spark, str(tmp_path), schemas.JOB_RUNS),
        "100 milliseconds",
    )
    try:
        stream.processAllAvailable()
        land_file(tmp_path, schemas.JOB_RUNS, run)
        stream.processAllAvailable()
    finally:
        stream.stop()
    totals = warehouse.table(schemas.DAILY_RUN_TOTALS)
    assert values(totals.read(), "n_runs") == [2]
    # Without the stream's id, a stream with a new checkpoint would take its batches for replays.
    assert (
        totals.append(totals.read(), f"follow_runs {stream.id} batch 1")
        == totals.last_load()
    )
    assert values(totals.read(), "n_runs") == [2]


def test_a_failed_staging_write_reaches_no_stream(
    spark, warehouse, crash_before_publishing, monkeypatch
):
    monkeypatch.setattr(Folder, "remove", lambda *killed_before_cleaning_up: None)
    quote = {
        "base_currency": "USD",
        "target_currency": "EUR",
        "rate": 1,
        "extraction_timestamp": AS_OF,
    }
    staging = warehouse.table(schemas.STAGED_RATES)
    with crash_before_publishing(schemas.STAGED_RATES):
        staging.append(make_df(spark, schemas.STAGED_RATES, [quote]))
    upserts.follow_rates(
        warehouse, stream_writes(warehouse, schemas.STAGED_RATES), AS_OF
    ).awaitTermination()
    assert (
        staging.rows_on_storage() == 1 and warehouse.read(schemas.PROD_RATES).isEmpty()
    )


@pytest.mark.parametrize("name", ["stream_indicators_upsert", "stream_check_status"])
def test_a_micro_batch_with_one_key_writes_one_row(
    spark, warehouse, odd_export, tmp_path, name
):
    start, source, target = STREAMS[name]
    rows = pq.read_table(odd_export / f"{source.name}.parquet")
    counted = (
        rows.filter(pc.field("year") == 2023) if "year" in rows.column_names else rows
    )
    for landed in (rows, counted.sort_by(rows.column_names[3]).slice(0, 1)):
        land_file(tmp_path, source, landed)
        start(warehouse, stream_table(spark, str(tmp_path), source)).awaitTermination()
    assert (
        warehouse.table(target).last_load().rows == 1 < warehouse.read(target).count()
    )


def test_ingestion_takes_over_from_extraction_and_reads_files_of_any_age(
    spark, warehouse, tmp_path
):
    def land_document(number):
        document = {
            "payload_id": number,
            "batch_id": "a",
            "requested_base": "USD",
            "body": make_rate_body(),
        }
        return land_file(
            tmp_path,
            schemas.FX_PAYLOADS,
            make_arrow_table(schemas.FX_PAYLOADS, [document]),
        )

    def catch_up():
        ingest.ingest_rates(
            warehouse, stream_table(spark, str(tmp_path), schemas.FX_PAYLOADS)
        ).awaitTermination()

    land_document(1)
    extract_rates(
        warehouse, read_table(spark, str(tmp_path), schemas.FX_PAYLOADS), AS_OF
    )
    land_document(2)
    catch_up()
    os.utime(land_document(3), (86_400, 86_400))
    catch_up()
    extract_rates(
        warehouse, read_table(spark, str(tmp_path), schemas.FX_PAYLOADS), AS_OF
    )
    assert values(
        warehouse.read(schemas.STAGED_RATES).groupBy("payload_id").count()
    ) == [(1, 10), (2, 10), (3, 10)]
