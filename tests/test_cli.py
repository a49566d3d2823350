from pathlib import Path

import pytest

from quayside import schemas
from quayside.cli import COMMANDS, STREAMS, main
from quayside.jobs.bulk_write import write_table
from quayside.jobs.intake import ExtractionFailed
from quayside.queries.index import all_queries
from tests.tables import make_arrow_table, land_file, values

AS_OF_ARGS = ["--as-of", "2026-06-01T07:00:00Z"]


@pytest.fixture
def ready(warehouse):
    main(["bootstrap", "--warehouse", warehouse.location])


def test_daily_jobs_and_queries_run_end_to_end(
    spark, warehouse, sample_data, tmp_path, capsys
):
    export_dir = str(sample_data / "sf0.001")
    warehouse_args = ["--warehouse", warehouse.location]
    main(["bootstrap", *warehouse_args, "--source", export_dir])
    jobs = [
        ["extract_rates", "--landing", export_dir],
        ["load_warehouse"],
        ["monitor_health"],
        ["purge_staging", "--days", "10"],
        ["compact", "job_runs"],
        ["import_export", "export_indicators", "--source", export_dir],
        ["load_and_purge"],
    ]
    for job in jobs:
        main([*job, *warehouse_args, *AS_OF_ARGS, "--site", "here"])

    job_runs = warehouse.read(schemas.JOB_RUNS).where("endswith(dag_id, '__here')")
    assert values(job_runs, "dag_id", "state") == sorted(
        (f"{name}__here", "success") for name, *_ in jobs
    )
    assert (
        warehouse.read(schemas.QUALITY_CHECKS)
        .where("check_name = 'table_size_staging.staged_rates'")
        .count()
        == 1
    )

    main(["query", "largest_tables", "--data", warehouse.location])
    assert "production.prod_rates" in capsys.readouterr().out
    main(
        [
            "query",
            "rates_latest_daily",
            "--data",
            warehouse.location,
            *AS_OF_ARGS,
            "--output",
            str(tmp_path / "closing"),
        ]
    )
    loaded_rates = warehouse.read(schemas.PROD_RATES).where("staged_from is not null")
    assert (
        spark.read.parquet(str(tmp_path / "closing")).count()
        == loaded_rates.count()
        > 0
    )


def test_new_warehouse_is_populated_from_landing_data_only(
    warehouse, odd_export, capsys, new_process
):
    warehouse_args = ["--warehouse", warehouse.location]
    landing_args = ["--landing", str(odd_export)]
    main(
        [
            "cycle",
            *warehouse_args,
            *landing_args,
            *AS_OF_ARGS,
            "--stop-after",
            "extract_rates",
        ]
    )
    assert warehouse.read(schemas.PROD_RATES).isEmpty()
    main(["cycle", *warehouse_args, *landing_args, *AS_OF_ARGS])
    main(["extract_users", *warehouse_args, *landing_args])
    count_before_backfill = warehouse.read(schemas.PROD_RATES).count()

    main(["backfill_rates", *warehouse_args])
    assert warehouse.read(schemas.PROD_RATES).count() > count_before_backfill > 0
    batch_indicators = values(warehouse.read(schemas.PROD_INDICATORS).drop("loaded_at"))
    main(["stream", "follow_indicators", *warehouse_args])
    assert (
        values(warehouse.read(schemas.PROD_INDICATORS).drop("loaded_at"))
        == batch_indicators
    )
    new_process()
    main(["refresh_metrics", *warehouse_args])
    main(["list_unused", "prod_metrics", *warehouse_args])
    assert capsys.readouterr().out.count("/prod_metrics/superseded/") == 1
    assert not warehouse.read(schemas.STAGED_USERS).isEmpty()


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in (*COMMANDS, *STREAMS, *all_queries())
        if f"`{name}" not in readme
    ] == []


def test_raw_csv_files_are_staged_once_and_can_be_queried(
    warehouse, ready, tmp_path, capsys
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "ledger.csv").write_text("account,amount\n7,1.50\n")
    for _ in range(2):
        main(
            [
                "extract_csv_files",
                "--warehouse",
                warehouse.location,
                "--landing",
                str(tmp_path / "drop"),
            ]
        )
    assert values(warehouse.read(schemas.STAGED_CSV_ROWS), "row_data") == [
        '{"account":"7","amount":"1.50"}'
    ]
    main(
        [
            "sql",
            "SELECT 'from ' || filename FROM staged_csv_rows",
            "--warehouse",
            warehouse.location,
        ]
    )
    assert "from ledger.csv" in capsys.readouterr().out


def test_stream_stops_after_processing_available_data(warehouse, ready, sample_data):
    main(
        [
            "stream",
            "follow_checks",
            "--warehouse",
            warehouse.location,
            "--source",
            str(sample_data / "sf0.001"),
        ]
    )
    assert not warehouse.read(schemas.CHECK_BOARD).isEmpty()


def test_failed_job_is_logged_and_raises(warehouse, ready, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(
            [
                "extract_rates",
                "--warehouse",
                warehouse.location,
                "--landing",
                str(tmp_path / "nowhere"),
            ]
        )
    assert values(warehouse.read(schemas.JOB_RUNS), "dag_id", "state") == [
        ("extract_rates__main", "failed")
    ]


def test_extraction_fails_and_monitoring_warns_when_all_new_input_is_rejected(
    warehouse, ready, tmp_path
):
    error_payload = {
        "batch_id": "a",
        "requested_base": "USD",
        "body": "<html>503</html>",
    }
    land_file(
        tmp_path,
        schemas.FX_PAYLOADS,
        make_arrow_table(schemas.FX_PAYLOADS, [error_payload]),
    )
    extract_args = [
        "extract_rates",
        "--warehouse",
        warehouse.location,
        "--landing",
        str(tmp_path),
    ]
    with pytest.raises(ExtractionFailed):
        main(extract_args)
    main(extract_args)
    assert values(warehouse.read(schemas.REJECTED_RATES), "reason") == [
        "invalid_document"
    ]
    assert values(warehouse.read(schemas.JOB_RUNS), "dag_id", "state") == [
        ("extract_rates", "failed"),
        ("extract_rates__main", "failed"),
        ("extract_rates__main", "success"),
    ]
    main(["monitor_health", "--warehouse", warehouse.location])
    assert values(
        warehouse.read(schemas.QUALITY_CHECKS).where("table_name = 'ALL'"), "status"
    ) == ["WARN"]


def test_bulk_written_table_appears_in_table_stats_and_can_be_queried(
    spark, warehouse, ready, capsys
):
    write_table(warehouse, "staging", "numbers", spark.range(7))
    main(["census", "--warehouse", warehouse.location])
    main(
        [
            "sql",
            "SELECT 'holds ' || count(*) FROM staging_numbers",
            "--warehouse",
            warehouse.location,
        ]
    )
    stdout = capsys.readouterr().out
    assert "staging.numbers" in stdout and "holds 7" in stdout


def test_nonexistent_warehouse_or_source_path_raises(warehouse, ready, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["load_warehouse", "--warehouse", str(tmp_path / "nowhere")])
    with pytest.raises(FileNotFoundError):
        main(
            [
                "stream",
                "follow_checks",
                "--warehouse",
                warehouse.location,
                "--source",
                str(tmp_path / "nowhere"),
            ]
        )
