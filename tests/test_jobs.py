"""Tests for the jobs' operational guarantees: idempotency, crash recovery, quarantine, warnings and statistics."""

import logging
import os
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from quayside import schemas
from quayside.jobs import extract, intake, load, maintenance
from quayside.jobs.bootstrap import bootstrap, create_scratch_warehouse
from quayside.jobs.catalog import record_statistics
from quayside.jobs.checked_import import import_export
from quayside.jobs.cycle import run_cycle, run_rates_day
from quayside.jobs.monitor import append_checks, monitor_health
from quayside.jobs.run_log import log_runs, logged_run
from quayside.queries import AS_OF, trial_runs
from quayside.queries.statements import statement
from quayside.session import run_in_parallel
from quayside.sources.rate_documents import validate_entries, parse_documents
from quayside.sources.sizes import aggregate_catalog_sizes
from quayside.sources.tables import read_table
from quayside.warehouse import Warehouse
from quayside.warehouse.table import Table
from tests.comparison import connect_duckdb
from tests.odd_rows import (
    make_edge_case_tables,
    make_page_body,
    make_rate_body,
    make_indicator_record,
)
from tests.tables import (
    make_arrow_table,
    parse_utc,
    row_multiset,
    make_df,
    land_file,
    get_physical_plan,
    values,
    write_export,
)

PRODUCTION_TABLES = (schemas.PROD_RATES, schemas.PROD_INDICATORS, schemas.PROD_METRICS)
CYCLE_INPUTS = (*load.LOADED_TABLES, schemas.QUALITY_CHECKS, schemas.JOB_RUNS)
CYCLE_OUTPUTS = (*CYCLE_INPUTS, schemas.REJECTED_RATES, schemas.REJECTED_INDICATORS)
RATE_OUTPUTS = (
    schemas.RATE_INTAKE.ledger,
    schemas.STAGED_RATES,
    schemas.REJECTED_RATES,
    schemas.RATE_INTAKE.batches,
    schemas.JOB_RUNS,
)


@pytest.fixture
def filled(spark, odd_export):
    return create_scratch_warehouse(spark, str(odd_export), attach=CYCLE_INPUTS)


@pytest.fixture
def sources_of_appends(monkeypatch):
    """Count the leaf nodes, by type, in the optimized plan of each table's latest append."""
    leaf_counts, original_append = {}, Table.append

    def append_spy(table, rows, *args, **kwargs):
        leaves = rows.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_counts[table.spec] = Counter(
            leaves.apply(n).nodeName() for n in range(leaves.size())
        )
        return original_append(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "append", append_spy)
    return leaf_counts


def make_rate_documents(spark, *rows):
    defaults = {"requested_base": "USD", "fetched_at": AS_OF}
    records = [
        defaults | {"payload_id": payload_id, "batch_id": batch_id, "body": body}
        for payload_id, batch_id, body in rows
    ]
    return make_df(spark, schemas.FX_PAYLOADS, records)


def count_staged_per_document(warehouse):
    return dict(
        values(warehouse.read(schemas.STAGED_RATES).groupBy("payload_id").count())
    )


def make_unreadable(file):
    """Corrupt a file so that reads fail, preserving its size and timestamps."""
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_bootstrap_resumes_after_crash(
    spark, warehouse, odd_export, crash_before_publishing
):
    with crash_before_publishing(schemas.PROD_RATES):
        bootstrap(warehouse, str(odd_export))
    assert not warehouse.table(schemas.PROD_RATES).exists()
    bootstrap(warehouse, str(odd_export))
    assert all(warehouse.table(spec).exists() for spec in schemas.CORE_TABLES)
    for spec in CYCLE_INPUTS:
        assert values(warehouse.read(spec)) == values(
            read_table(spark, str(odd_export), spec)
        )


def test_bootstrap_rejects_source_without_tables(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        bootstrap(warehouse, str(tmp_path / "mistyped"))
    assert not warehouse.exists()


def test_rate_extraction_quarantines_rejected_rows_and_records_statistics(
    spark, warehouse
):
    payloads_df = make_rate_documents(
        spark,
        (1, "a", make_rate_body({"LONG": 2})),
        (2, "b", make_rate_body()),
        (3, "b", make_rate_body(result="no")),
    )
    result = extract.extract_rates(warehouse, payloads_df, AS_OF)
    assert result == intake.ExtractionResult(
        rows_staged=10, rows_quarantined=3, n_batches=2, n_failed=1
    )
    assert values(
        warehouse.read(schemas.REJECTED_RATES),
        "payload_id",
        "reason",
        "raw_rate",
        "errors",
    ) == [
        (1, "target_too_long", "2", []),
        (2, "batch_held_back", None, []),
        (3, "invalid_document", None, ["non_success"]),
    ]
    stats_df = warehouse.read(schemas.TABLE_STATS)
    assert values(
        stats_df,
        "table_name",
        "rows_loaded",
        "row_count",
        "table_size_bytes > 0",
        "recorded_at",
    ) == [("staged_rates", 10, 10, True, AS_OF)]


def test_extraction_ingests_only_new_documents_regardless_of_order(spark, warehouse):
    initial_rows = [(5, "a", make_rate_body()), (6, "spoilt", None)]
    extract.extract_rates(warehouse, make_rate_documents(spark, *initial_rows), AS_OF)
    all_payloads_df = make_rate_documents(
        spark,
        *initial_rows,
        (2, "a", make_rate_body()),
        (9, "spoilt", make_rate_body()),
    )
    assert extract.extract_rates(warehouse, all_payloads_df, AS_OF).rows_staged == 10
    assert extract.extract_rates(warehouse, all_payloads_df, AS_OF).rows_staged == 0
    assert count_staged_per_document(warehouse) == {2: 10, 5: 10}
    assert values(warehouse.read(schemas.REJECTED_RATES), "payload_id", "reason") == [
        (6, "invalid_document"),
        (9, "batch_held_back"),
    ]


def test_batch_status_is_computed_without_rereading_staging(
    spark, warehouse, monkeypatch
):
    specs_read, read_load = [], Table.read_load
    monkeypatch.setattr(
        Table,
        "read_load",
        lambda table, load: specs_read.append(table.spec) or read_load(table, load),
    )
    duplicate_rows = [(1, "a", make_rate_body({"LONG": 2}))] * 2
    rejected_rows = [(2, "b", make_rate_body()), (3, "b", None)]
    payloads_df = make_rate_documents(
        spark,
        *duplicate_rows,
        *rejected_rows,
        (3, "c", make_rate_body()),
        (4, None, make_rate_body()),
    )
    extract.extract_rates(warehouse, payloads_df, AS_OF)
    batches_df = warehouse.read(schemas.RATE_INTAKE.batches)
    assert values(
        batches_df,
        "batch_id",
        "state",
        "n_inputs",
        "rows_staged",
        "rows_refused",
        "inputs_refused",
    ) == [
        (None, "success", 1, 10, 0, 0),
        ("a", "success", 1, 20, 2, 0),
        ("b", "failed", 1, 0, 0, 1),
        ("c", "failed", 1, 10, 0, 1),
    ]
    assert schemas.STAGED_RATES not in specs_read


def test_resumed_extraction_reports_rows_staged_before_crash(
    spark, warehouse, crash_before_publishing
):
    payloads_df = make_rate_documents(spark, (1, "a", make_rate_body()), (2, "a", None))

    def validate_per_document(new_df):
        return intake.cached_check(validate_entries(parse_documents(new_df), AS_OF))

    with crash_before_publishing(schemas.RATE_INTAKE.batches):
        intake.ingest_new_inputs(
            warehouse, intake.RATES, payloads_df, validate_per_document, AS_OF
        )
    extract.extract_rates(warehouse, payloads_df, AS_OF)
    assert values(
        warehouse.read(schemas.RATE_INTAKE.batches), "rows_staged", "inputs_refused"
    ) == [(10, 1)]


def test_late_arriving_low_id_is_staged_without_rereading_old_files(
    warehouse, tmp_path
):
    def land_and_extract(*payload_ids):
        rows = [
            {
                "payload_id": n,
                "batch_id": str(n),
                "requested_base": "USD",
                "body": make_rate_body(),
            }
            for n in payload_ids
        ]
        file = land_file(
            tmp_path, schemas.FX_PAYLOADS, make_arrow_table(schemas.FX_PAYLOADS, rows)
        )
        result = extract.run_extraction(warehouse, intake.RATES, str(tmp_path), AS_OF)
        make_unreadable(file)
        return result.n_batches

    assert [
        land_and_extract(*range(100, 200)),
        land_and_extract(1),
        land_and_extract(150, 300),
    ] == [100, 1, 1]
    assert (
        extract.run_extraction(warehouse, intake.RATES, str(tmp_path), AS_OF)
        == intake.ExtractionResult()
    )
    assert count_staged_per_document(warehouse) == dict.fromkeys(
        [1, *range(100, 200), 300], 10
    )


def test_resumed_extraction_fails_without_original_input(
    spark, warehouse, crash_before_publishing
):
    with crash_before_publishing(schemas.STAGED_RATES):
        extract.extract_rates(
            warehouse, make_rate_documents(spark, (1, "a", make_rate_body())), AS_OF
        )
    with pytest.raises(RuntimeError, match="all of its input"):
        extract.extract_rates(
            warehouse, make_rate_documents(spark, (2, "b", make_rate_body())), AS_OF
        )


def test_daily_rerun_leaves_staging_and_production_unchanged(spark, filled, odd_export):
    run_day = partial(
        run_rates_day,
        filled,
        read_table(spark, str(odd_export), schemas.FX_PAYLOADS),
        AS_OF,
    )
    snapshots = [
        run_day()
        or [
            values(filled.read(spec))
            for spec in (schemas.STAGED_RATES, *PRODUCTION_TABLES)
        ]
        for _ in range(2)
    ]
    assert snapshots[0] == snapshots[1]


def test_cycle_completes_then_raises_when_all_rates_are_rejected(warehouse, tmp_path):
    write_export(
        tmp_path / "landing",
        {schemas.FX_PAYLOADS: [{"batch_id": "a", "body": "<html>503</html>"}]},
    )
    with pytest.raises(intake.ExtractionFailed, match="extract_rates"):
        run_cycle(warehouse, str(tmp_path / "landing"), AS_OF)
    assert values(warehouse.read(schemas.QUALITY_CHECKS), "status") == ["WARN", "WARN"]


def test_purged_rows_are_not_staged_again(spark, warehouse):
    payloads_df = make_rate_documents(spark, (1, "a", make_rate_body()))
    next_year = AS_OF + timedelta(days=365)
    extract.extract_rates(warehouse, payloads_df, AS_OF)
    maintenance.purge_staging(warehouse, next_year)
    extract.extract_rates(warehouse, payloads_df, next_year)
    assert count_staged_per_document(warehouse) == {}


@pytest.mark.parametrize("spec", RATE_OUTPUTS)
def test_extraction_recovers_when_new_input_arrives_after_crash(
    spark, warehouse, crash_before_publishing, spec
):
    initial_rows = [(1, "a", make_rate_body({"LONG": 1}))]
    with crash_before_publishing(spec):
        extract.extract_rates(
            warehouse,
            make_rate_documents(spark, *initial_rows),
            AS_OF,
            log_batches=True,
        )
    all_payloads_df = make_rate_documents(
        spark, *initial_rows, (2, "b", make_rate_body({"LONG": 1}))
    )
    extract.extract_rates(warehouse, all_payloads_df, AS_OF, log_batches=True)
    assert values(warehouse.read(schemas.JOB_RUNS), "run_id") == ["a", "b"]
    assert count_staged_per_document(warehouse) == {1: 10, 2: 10}
    assert values(warehouse.read(schemas.REJECTED_RATES), "payload_id") == [1, 2]


def test_concurrent_runs_do_not_write_duplicates(spark, warehouse):
    country = {
        "country_code": "EGY",
        "year": 2020,
        "gdp_usd": 10,
        "population_total": 2,
    }
    warehouse.table(schemas.PROD_INDICATORS).append(
        make_df(spark, schemas.PROD_INDICATORS, [country])
    )
    stage = partial(
        extract.extract_rates,
        warehouse,
        make_rate_documents(spark, (1, "a", make_rate_body({"LONG": 1}))),
        AS_OF,
    )
    derive = partial(load.derive_metrics, warehouse, AS_OF)
    run_in_parallel(spark, stage, stage, derive, derive)
    assert count_staged_per_document(warehouse) == {1: 10}
    assert (
        warehouse.read(schemas.REJECTED_RATES).count()
        == warehouse.read(schemas.PROD_METRICS).count()
        == 1
    )


def test_indicator_validation_issues_only_warn(spark, warehouse, odd_export, caplog):
    pages_df = read_table(spark, str(odd_export), schemas.INDICATOR_PAGES)
    assert extract.extract_indicators(warehouse, pages_df, AS_OF).rows_staged > 0
    assert (
        "failed validation" in caplog.text
        and "catalog lacks" in caplog.text
        and "QAT (25)" in caplog.text
    )
    missing_details_df = warehouse.read(schemas.REJECTED_INDICATORS).where(
        "raw is null or reason is null"
    )
    assert values(missing_details_df, "page_id") == values(
        pages_df.where("endpoint = 'indicator' and body is null"), "page_id"
    )


def test_ledger_and_batch_status_reuse_cached_page_list(
    warehouse, tmp_path, sources_of_appends, caplog
):
    page = {
        "page_id": 1,
        "batch_id": "a",
        "endpoint": "indicator",
        "requested_indicator": "X",
    }
    rows = [page | {"body": make_page_body([make_indicator_record()])}] * 2 + [
        {"page_id": 2}
    ]
    landing_dir = str(
        write_export(tmp_path / "landing", {schemas.INDICATOR_PAGES: rows})
    )
    extract.extract_new_files(warehouse, intake.INDICATORS, landing_dir, AS_OF)
    ledger_spec, _, batches_spec = schemas.INDICATOR_INTAKE
    assert values(
        warehouse.read(batches_spec), "batch_id", "state", "n_inputs", "rows_staged"
    ) == [
        (None, "failed", 1, 0),
        ("a", "success", 1, 2),
    ]
    assert (
        "2 indicator batches failed validation" in caplog.text
        and "QAT (2)" in caplog.text
    )
    assert sources_of_appends[ledger_spec] == {"InMemoryRelation": 1}
    # Only the quarantine table is read from files.
    assert sources_of_appends[batches_spec] == {
        "InMemoryRelation": 2,
        "LogicalRelation": 1,
    }
    assert (
        extract.extract_new_files(warehouse, intake.INDICATORS, landing_dir, AS_OF)
        == intake.ExtractionResult()
    )


def test_production_load_is_idempotent(filled):
    load.load_warehouse(filled, AS_OF)
    after_first_load = [values(filled.read(spec)) for spec in PRODUCTION_TABLES]
    report = load.load_warehouse(filled, AS_OF)
    assert [values(filled.read(spec)) for spec in PRODUCTION_TABLES] == after_first_load
    assert [counts["inserted"] for counts in report.changes.values()] == [0, 0, 0]


def test_stale_staging_and_measure_overflow_only_warn(filled, caplog):
    report = load.load_warehouse(filled, AS_OF + timedelta(days=100))
    assert report.has_data == {"staged_rates": False, "staged_indicators": False}
    assert report.changes["prod_indicators"]["inflation_rate_unfit"] > 0
    assert "No recent rows" in caplog.text and "too large" in caplog.text


def test_upsert_warns_when_overwriting_measure_with_null(spark, warehouse, caplog):
    countries = [
        {"country_code": code, "year": 2020, "gdp_usd": 100} for code in ("EGY", "SAU")
    ]
    population = {
        "country_code": "EGY",
        "year": 2020,
        "indicator_code": "SP.POP.TOTL",
        "value": 5,
    }
    warehouse.table(schemas.PROD_INDICATORS).append(
        make_df(spark, schemas.PROD_INDICATORS, countries)
    )
    warehouse.table(schemas.STAGED_INDICATORS).append(
        make_df(spark, schemas.STAGED_INDICATORS, [population])
    )
    counts = load.upsert_indicators(warehouse, AS_OF)
    assert {name: n for name, n in counts.items() if n} == {
        "rows": 2,
        "updated": 1,
        "gdp_usd_cleared": 1,
    }
    assert "became null" in caplog.text


def test_failed_load_step_leaves_table_unchanged_and_records_statistics(
    filled, crash_before_publishing
):
    rates_before, indicators_before, metrics_before = (
        values(filled.read(spec)) for spec in PRODUCTION_TABLES
    )
    with crash_before_publishing(schemas.PROD_RATES):
        load.load_warehouse(filled, AS_OF)
    assert values(filled.read(schemas.PROD_RATES)) == rates_before
    assert values(filled.read(schemas.PROD_INDICATORS)) != indicators_before
    assert values(filled.read(schemas.PROD_METRICS)) == metrics_before
    assert values(filled.read(schemas.TABLE_STATS), "table_name") == sorted(
        spec.name for spec in load.LOADED_TABLES
    )


def test_record_statistics_skips_unreadable_table(warehouse, tmp_path, caplog):
    warehouse.table(schemas.PROD_METRICS).create(attached=str(tmp_path / "gone"))
    record_statistics(warehouse, PRODUCTION_TABLES, AS_OF)
    assert values(warehouse.read(schemas.TABLE_STATS), "table_name") == [
        "prod_indicators",
        "prod_rates",
    ]
    assert "Could not measure production.prod_metrics" in caplog.text


def test_record_statistics_does_not_reread_data_files(spark, warehouse):
    table = warehouse.table(schemas.STAGED_RATES)
    for n_rows in (3, 0, 2):
        table.append(make_df(spark, schemas.STAGED_RATES, [{"id": 1}] * n_rows))
    for file in Path(warehouse.location).glob("**/*.parquet"):
        make_unreadable(file)
    record_statistics(warehouse, [schemas.STAGED_RATES], AS_OF)
    assert values(warehouse.read(schemas.TABLE_STATS), "row_count") == [5]


@pytest.mark.parametrize("spec", PRODUCTION_TABLES)
def test_tracked_row_count_matches_recount_after_each_write(
    spark, warehouse, tmp_path, crash_before_publishing, spec
):
    table = warehouse.table(spec)
    null_keys_df = make_df(spark, spec, [{"id": 1}, {"id": 1}, {"id": 2}])
    null_keys_df.write.parquet(str(tmp_path / "given"))
    table.create(attached=str(tmp_path / "given"))
    with crash_before_publishing(spec):
        table.append(null_keys_df)
    append_once = partial(table.append, null_keys_df, "once")
    for write in (
        append_once,
        append_once,
        lambda: table.rewrite(lambda df: df.distinct()),
        lambda: table.rewrite(lambda df: df.where("id = 1"), [None]),
        lambda: table.append(null_keys_df),
        lambda: Warehouse(spark, warehouse.location).table(spec).append(null_keys_df),
        lambda: table.rewrite(lambda df: df.limit(0)),
    ):
        write()
        assert warehouse.table(spec).size(recount=False) == table.size()


def test_attached_table_rewrite_affects_only_selected_dates(spark, tmp_path):
    rows = [
        {"effective_date": day and parse_utc(day).date()}
        for day in ("2026-05-30", "2026-05-31", None)
    ]
    export_dir = str(write_export(tmp_path / "export", {schemas.PROD_RATES: rows}))
    plans = []

    def delete_rows(selected_df):
        plans.append(get_physical_plan(selected_df))
        return selected_df.limit(0)

    for dates, expected_ids in (
        (["2026-05-31"], [1, 3]),
        (["2026-05-31", None], [1]),
        ([], [1, 2, 3]),
    ):
        table = create_scratch_warehouse(
            spark, export_dir, attach=[schemas.PROD_RATES]
        ).table(schemas.PROD_RATES)
        table.rewrite(delete_rows, dates)
        assert values(table.read(), "id") == expected_ids
    assert "EqualTo(effective_date,2026-05-31)" in plans[0]


def test_backfill_is_atomic_and_idempotent(filled, crash_before_publishing):
    before = values(filled.read(schemas.PROD_RATES))
    with crash_before_publishing(schemas.PROD_RATES):
        maintenance.backfill_rates(filled, AS_OF)
    assert values(filled.read(schemas.PROD_RATES)) == before

    n_inserted = (
        maintenance.backfill_rates(filled, AS_OF).where("action = 'insert'").count()
    )
    keys = values(filled.read(schemas.PROD_RATES), *schemas.PROD_RATES.key)
    assert len(keys) == len(set(keys)) == len(before) + n_inserted > len(before)
    assert maintenance.backfill_rates(filled, AS_OF).isEmpty()


def test_backfill_keeps_newer_rate_after_its_staged_row_is_purged(spark, warehouse):
    def stage_and_backfill(timestamp, rate):
        quote = {
            "base_currency": "USD",
            "target_currency": "EUR",
            "rate": rate,
            "extraction_timestamp": parse_utc(timestamp),
        }
        warehouse.table(schemas.STAGED_RATES).append(
            make_df(spark, schemas.STAGED_RATES, [quote]).drop("id")
        )
        maintenance.backfill_rates(warehouse, AS_OF)
        return values(warehouse.read(schemas.PROD_RATES), "rate")

    assert stage_and_backfill("2026-04-01 12:00", 2) == [2]
    maintenance.purge_staging(warehouse, AS_OF)
    assert stage_and_backfill("2026-04-01 01:00", 1) == [2]
    assert stage_and_backfill("2026-04-01 23:00", 3) == [3]


def test_refreshed_metrics_are_stored_with_their_lineage(filled):
    columns = ("metric_name", "metric_value", "calculated_at", "source_tables")
    refreshed = values(maintenance.refresh_metrics(filled, AS_OF), *columns)
    assert values(filled.read(schemas.PROD_METRICS), *columns) == refreshed
    assert len({name for name, *_ in refreshed}) == len(refreshed)
    assert {"a", "production.country_indicators"} <= {
        sources[0] for *_, sources in refreshed if sources
    }


def test_purge_rewrites_only_cutoff_partition_and_recovers_from_crash(
    spark, odd_export, crash_before_publishing
):
    warehouse = create_scratch_warehouse(
        spark, str(odd_export), copy=maintenance.EXPIRING_TABLES
    )
    staged_df = warehouse.read(schemas.STAGED_RATES)
    retained_rows = values(
        staged_df.where(
            "extraction_timestamp is null or extraction_timestamp >= '2026-05-02 07:00:00'"
        )
    )
    with crash_before_publishing(schemas.STAGED_RATES):
        maintenance.purge_staging(warehouse, AS_OF)
    for _ in range(2):
        maintenance.purge_staging(warehouse, AS_OF)
        assert values(warehouse.read(schemas.STAGED_RATES)) == retained_rows
    rewritten_files = set(warehouse.read(schemas.STAGED_RATES).inputFiles()) - set(
        staged_df.inputFiles()
    )
    assert {Path(file).parents[1].name for file in rewritten_files} == {
        "extraction_date=2026-05-02"
    }
    assert warehouse.table(schemas.STAGED_RATES).rows_on_storage() == len(retained_rows)


def test_load_and_purge_reclaim_storage_of_replaced_and_expired_rows(
    spark, sample_data
):
    export_dir = sample_data / "sf0.01"
    report = {
        row.table_name: row
        for row in trial_runs.warehouse_space_reclaim(
            spark, str(export_dir), AS_OF, 5
        ).collect()
    }
    assert all(row.rows_on_disk == row.rows_after for row in report.values())
    assert (
        report["staged_rates"].bytes_after < 0.75 * report["staged_rates"].bytes_before
    )
    retention_filter = "WHERE coalesce(extraction_timestamp >= TIMESTAMPTZ '2026-05-27 07:00:00+00', true)"
    expected_sql = {
        "staged_rates": f"sum(rate) FROM staged_rates {retention_filter}",
        "staged_indicators": f"sum(value) FROM staged_indicators {retention_filter}",
        "prod_rates": f"sum(rate) FROM ({statement('rates_warehouse_upsert')})",
        "prod_indicators": f"sum(gdp_usd) FROM ({statement('indicators_warehouse_upsert')})",
    }
    for name, sum_sql in expected_sql.items():
        row, sql = (
            report[name],
            f"SELECT (SELECT count(*) FROM {name}), count(*), {sum_sql}",
        )
        assert [(row.rows_before, row.rows_after, row.value_sum)] == connect_duckdb(
            export_dir
        ).sql(sql).fetchall()


def test_size_report_covers_every_table_and_warehouse_total(spark, odd_export):
    report = {
        row.full_name: row
        for row in trial_runs.warehouse_size_census(spark, str(odd_export)).collect()
    }
    input_counts = {spec: len(rows) for spec, rows in make_edge_case_tables().items()}
    expected = {
        spec.full_name: input_counts.get(spec, 0) for spec in schemas.CORE_TABLES
    }
    expected["monitoring.file_listing"] = input_counts[schemas.TABLE_FILES]
    total = report.pop("ALL")
    assert {name: (row.row_count, row.status) for name, row in report.items()} == {
        name: (n_rows, "PASS") for name, n_rows in expected.items()
    }
    assert (total.row_count, total.status) == (
        sum(expected.values()) + input_counts[schemas.PROD_INDICATORS],
        None,
    )
    assert total.size_bytes > sum(row.size_bytes for row in report.values())


def test_import_preserves_existing_rows_and_is_idempotent(
    spark, odd_export, crash_before_publishing
):
    warehouse = create_scratch_warehouse(
        spark, str(odd_export), copy=[schemas.PROD_RATES]
    )
    export_df = read_table(spark, str(odd_export), schemas.EXPORT_RATES)
    before = values(warehouse.read(schemas.PROD_RATES))
    run_import = partial(import_export, warehouse, export_df, schemas.PROD_RATES, AS_OF)
    with crash_before_publishing(schemas.PROD_RATES):
        run_import()
    assert values(warehouse.read(schemas.PROD_RATES)) == before

    first, second = (Counter(values(run_import(), "outcome")) for _ in range(2))
    after = values(warehouse.read(schemas.PROD_RATES))
    assert (
        len(first) == 5
        and second["loaded"] == 0
        and second["present"] == first["present"] + first["loaded"]
    )
    assert (
        after[: len(before)] == before
        and len({row[0] for row in after}) == len(before) + first["loaded"]
    )
    rejected_counts = {
        reason: first[reason] for reason in ("not_null", "max_length", "unique")
    }
    assert (
        Counter(values(warehouse.read(schemas.REJECTED_IMPORTS), "reason"))
        == rejected_counts
    )


def test_monitoring_prunes_partitions_outside_lookback_window(spark, warehouse):
    runs = [
        {"dag_id": f"{age} days", "recorded_at": AS_OF - timedelta(days=age)}
        for age in (1, 9)
    ]
    warehouse.table(schemas.JOB_RUNS).append(make_df(spark, schemas.JOB_RUNS, runs))
    (old_file,) = Path(warehouse.location).glob(
        "**/recorded_date=2026-05-23/*/*.parquet"
    )
    make_unreadable(old_file)
    append_checks(warehouse, AS_OF)
    check_names = values(warehouse.read(schemas.QUALITY_CHECKS), "check_name")
    assert check_names == ["dag_health_1 days", "overall_pipeline_health"]


def test_monitoring_computes_its_checks_once(spark, warehouse, sources_of_appends):
    warehouse.table(schemas.JOB_RUNS).append(
        make_df(spark, schemas.JOB_RUNS, [{"dag_id": "a", "recorded_at": AS_OF}])
    )
    append_checks(
        warehouse,
        AS_OF,
        aggregate_catalog_sizes(make_df(spark, schemas.TABLE_FILES, [])),
    )
    assert sources_of_appends[schemas.QUALITY_CHECKS] == {"InMemoryRelation": 2}


def test_purge_supports_table_without_date_partitions(spark, warehouse):
    users = [
        {"user_id": age, "extraction_timestamp": AS_OF - timedelta(days=age)}
        for age in (30, 31)
    ]
    warehouse.table(schemas.STAGED_USERS).append(
        make_df(spark, schemas.STAGED_USERS, users)
    )
    maintenance.purge_staging(warehouse, AS_OF, specs=[schemas.STAGED_USERS])
    assert values(warehouse.read(schemas.STAGED_USERS), "user_id") == [30]


@pytest.mark.parametrize("spec", [schemas.QUALITY_CHECKS, schemas.TABLE_STATS])
def test_restarted_monitoring_does_not_append_duplicates(
    spark, warehouse, crash_before_publishing, caplog, spec
):
    caplog.set_level(logging.INFO, "quayside")
    file_listing = [
        {
            "file_path": "f",
            "schema_name": "staging",
            "table_name": "t",
            "size_bytes": 10**9,
            "row_count": 4,
        }
    ]
    sizes_df = aggregate_catalog_sizes(
        make_df(spark, schemas.TABLE_FILES, file_listing)
    )
    with crash_before_publishing(spec):
        monitor_health(warehouse, AS_OF, sizes_df)
    monitor_health(warehouse, AS_OF, sizes_df)
    assert values(
        warehouse.read(schemas.QUALITY_CHECKS), "check_name", "status", "message"
    ) == [
        ("overall_pipeline_health", "WARN", "Health check: 0/1 passed"),
        ("table_size_staging.t", "WARN", "Size: 954 MB"),
    ]
    assert values(warehouse.read(schemas.TABLE_STATS), "table_name", "row_count") == [
        ("t", 4)
    ]
    assert (
        "Size of all tables: 954 MB" in caplog.text
        and "Size of staging.t: 954 MB" in caplog.text
    )


def test_log_runs_validates_reports_without_deriving_duration(spark, warehouse):
    reports = [
        {"dag_id": "a", "start_time": AS_OF, "end_time": AS_OF},
        {"dag_id": "b", "state": "s" * 51},
    ]
    log_runs(warehouse, make_df(spark, schemas.JOB_RUNS, reports), AS_OF)
    assert values(
        warehouse.read(schemas.JOB_RUNS), "dag_id", "duration_seconds", "recorded_at"
    ) == [("a", None, AS_OF)]
    assert values(warehouse.read(schemas.REJECTED_RUNS), "reason") == ["state_too_long"]


def test_runs_are_logged_with_their_outcome(warehouse):
    with logged_run(warehouse, "job", "first"):
        pass
    with pytest.raises(KeyError), logged_run(warehouse, "job", "second"):
        raise KeyError
    assert values(
        warehouse.read(schemas.JOB_RUNS), "run_id", "state", "duration_seconds >= 0"
    ) == [
        ("first", "success", True),
        ("second", "failed", True),
    ]


@pytest.fixture(scope="module")
def uninterrupted(spark, odd_export):
    warehouse = create_scratch_warehouse(spark, str(odd_export), attach=CYCLE_INPUTS)
    assert run_cycle(warehouse, str(odd_export), AS_OF)
    return warehouse


def read_cycle_outputs(warehouse):
    return [row_multiset(warehouse.read(spec)) for spec in CYCLE_OUTPUTS]


def read_table_stats(warehouse):
    return row_multiset(warehouse.read(schemas.TABLE_STATS).drop("table_size_bytes"))


def test_repeatedly_paused_cycle_matches_uninterrupted_run(
    filled, odd_export, uninterrupted
):
    for step in ("extract_rates", "upsert_rates", "derive_metrics"):
        assert not run_cycle(filled, str(odd_export), AS_OF, stop_after=step)
    assert run_cycle(filled, str(odd_export), AS_OF)
    assert read_cycle_outputs(filled) == read_cycle_outputs(uninterrupted)
    assert read_table_stats(filled) == read_table_stats(uninterrupted)


def test_cycle_resumed_after_upserts_does_not_reread_staging(
    spark, warehouse, tmp_path
):
    document = {
        "batch_id": "a",
        "requested_base": "USD",
        "fetched_at": AS_OF,
        "body": make_rate_body(),
    }
    landing_dir = str(
        write_export(tmp_path / "landing", {schemas.FX_PAYLOADS: [document]})
    )
    assert not run_cycle(warehouse, landing_dir, AS_OF, stop_after="upsert_rates")
    (staged_file,) = Path(warehouse.location).glob("staging/staged_rates/**/*.parquet")
    make_unreadable(staged_file)
    assert run_cycle(Warehouse(spark, warehouse.location), landing_dir, AS_OF)
    assert values(
        warehouse.read(schemas.TABLE_STATS).where("table_name = 'staged_rates'"),
        "row_count",
    ) == [10, 10]


def test_repeatedly_crashed_cycle_matches_uninterrupted_run(
    filled, odd_export, uninterrupted, crash_before_publishing
):
    crash_points = (
        schemas.STAGED_RATES,
        schemas.RATE_INTAKE.ledger,
        *PRODUCTION_TABLES[1:],
        schemas.QUALITY_CHECKS,
    )
    for spec in crash_points:
        with crash_before_publishing(spec):
            run_cycle(filled, str(odd_export), AS_OF)
    assert run_cycle(filled, str(odd_export), AS_OF)
    assert read_cycle_outputs(filled) == read_cycle_outputs(uninterrupted)


def test_stop_after_does_not_mask_parallel_step_failure(warehouse, tmp_path):
    land_file(
        tmp_path / "landing",
        schemas.FX_PAYLOADS,
        make_arrow_table(schemas.FX_PAYLOADS, []),
    )
    with pytest.raises(Exception, match="indicator_pages"):
        run_cycle(
            warehouse, str(tmp_path / "landing"), AS_OF, stop_after="extract_rates"
        )
