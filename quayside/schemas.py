"""Table schemas: column types, constraints, defaults, keys and partitioning."""

from dataclasses import dataclass
from typing import NamedTuple

STAGING, PRODUCTION, MONITORING = LAYERS = ("staging", "production", "monitoring")


class Field(NamedTuple):
    """A column definition. If missing from the input, it takes ``default``, or the load timestamp if ``stamped``."""

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = False
    default: str | None = None
    stamped: bool = False


class Partitioning(NamedTuple):
    """Date partitioning, with one ``<name>=<date>`` directory per value of the SQL ``expression``."""

    name: str
    expression: str


# Surrogate key, assigned on write to rows without one. IDs increase across writes but are not consecutive.
ID = Field("id", "bigint", required=True)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. Upserts keep it unique on ``key``.

    A ``patched`` table is merge-on-read: small streaming updates are appended, and reads return the latest row per key.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    patched: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def quoted_columns(self) -> list[str]:
        return [f"`{name}`" for name in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def type_of(self, column: str) -> str:
        return self.fields[self.columns.index(column)].data_type


_EXTRACTED_AT = Field("extraction_timestamp", "timestamp", stamped=True)
_BY_EXTRACTION_DAY = Partitioning("extraction_date", "to_date(extraction_timestamp)")
_BY_RECORDING_DAY = Partitioning("recorded_date", "to_date(recorded_at)")

# Landing: raw payloads and the storage catalog. These tables are read-only for this library.

FX_PAYLOADS = TableSpec(
    "landing",
    "fx_payloads",
    (
        Field("payload_id", "bigint", required=True),
        Field("batch_id", "string", required=True),
        Field("requested_base", "string", required=True),
        Field("fetched_at", "timestamp", required=True),
        Field("body", "string"),
    ),
)
INDICATOR_PAGES = TableSpec(
    "landing",
    "indicator_pages",
    (
        Field("page_id", "bigint", required=True),
        Field("batch_id", "string", required=True),
        Field("endpoint", "string", required=True),
        Field("requested_indicator", "string"),
        Field("page_no", "int", required=True),
        Field("fetched_at", "timestamp", required=True),
        Field("body", "string"),
    ),
)
LANDED_FILES = TableSpec(
    "landing",
    "landed_files",
    (
        Field("file_id", "bigint", required=True),
        Field("filename", "string", required=True),
        Field("kind", "string", required=True),
        Field("source", "string"),
        Field("landed_at", "timestamp", required=True),
        Field("body", "string"),
    ),
)
TABLE_FILES = TableSpec(
    "landing",
    "table_files",
    (
        Field("file_path", "string", required=True),
        Field("schema_name", "string", required=True),
        Field("table_name", "string", required=True),
        Field("size_bytes", "bigint", required=True),
        Field("row_count", "bigint"),
        Field("modified_at", "timestamp"),
    ),
)

# Staging: append-only observations. Each row references its landing input for lineage.

STAGED_RATES = TableSpec(
    STAGING,
    "staged_rates",
    (
        ID,
        Field("base_currency", "string", 3, required=True),
        Field("target_currency", "string", 3, required=True),
        Field("rate", "decimal(20,8)", required=True),
        _EXTRACTED_AT,
        Field("source", "string", 50, default="rate_service"),
        Field("raw_response", "string"),
        Field("payload_id", "bigint"),
    ),
    partitioning=_BY_EXTRACTION_DAY,
)
STAGED_INDICATORS = TableSpec(
    STAGING,
    "staged_indicators",
    (
        ID,
        Field("country_code", "string", 3, required=True),
        Field("country_name", "string", 100),
        Field("indicator_code", "string", 50, required=True),
        Field("indicator_name", "string", 255),
        Field("year", "int"),
        Field("value", "decimal(20,4)"),
        _EXTRACTED_AT,
        Field("source", "string", 50, default="indicator_service"),
        Field("page_id", "bigint"),
        Field("record_no", "int"),
    ),
    partitioning=_BY_EXTRACTION_DAY,
)
STAGED_USERS = TableSpec(
    STAGING,
    "staged_users",
    (
        ID,
        Field("user_id", "bigint", required=True),
        Field("username", "string", 100),
        Field("email", "string", 255),
        Field("phone", "string", 50),
        Field("company_name", "string", 255),
        _EXTRACTED_AT,
        Field("raw_response", "string"),
        Field("file_id", "bigint"),
        Field("record_no", "int"),
    ),
)
STAGED_CSV_ROWS = TableSpec(
    STAGING,
    "staged_csv_rows",
    (
        ID,
        Field("filename", "string", 255, required=True),
        Field("row_data", "string", required=True),
        Field("ingestion_timestamp", "timestamp", stamped=True),
        Field("row_number", "int"),
        Field("source", "string", 100),
        Field("file_id", "bigint"),
    ),
)

# Production: the current state, maintained by upserts.

PROD_RATES = TableSpec(
    PRODUCTION,
    "prod_rates",
    (
        ID,
        Field("base_currency", "string", 3, required=True),
        Field("target_currency", "string", 3, required=True),
        Field("rate", "decimal(20,8)", required=True),
        Field("effective_date", "date", required=True),
        Field("loaded_at", "timestamp", stamped=True),
        Field(
            "staged_from",
            "struct<extraction_timestamp:timestamp,payload_id:bigint,id:bigint>",
        ),
    ),
    key=("base_currency", "target_currency", "effective_date"),
    partitioning=Partitioning("effective_date", "effective_date"),
)
PROD_INDICATORS = TableSpec(
    PRODUCTION,
    "prod_indicators",
    (
        ID,
        Field("country_code", "string", 3, required=True),
        Field("country_name", "string", 100),
        Field("year", "int", required=True),
        Field("gdp_usd", "decimal(20,2)"),
        Field("population_total", "bigint"),
        Field("inflation_rate", "decimal(10,4)"),
        Field("unemployment_rate", "decimal(10,4)"),
        Field("loaded_at", "timestamp", stamped=True),
    ),
    key=("country_code", "year"),
    patched=True,
)
PROD_METRICS = TableSpec(
    PRODUCTION,
    "prod_metrics",
    (
        ID,
        Field("metric_name", "string", 100, required=True),
        Field("metric_value", "decimal(20,4)"),
        Field("calculated_at", "timestamp", stamped=True),
        Field("source_tables", "array<string>"),
    ),
    key=("metric_name",),
)

# Monitoring: append-only logs.

JOB_RUNS = TableSpec(
    MONITORING,
    "job_runs",
    (
        ID,
        Field("dag_id", "string", 250, required=True),
        Field("run_id", "string", 250),
        Field("state", "string", 50),
        Field("start_time", "timestamp"),
        Field("end_time", "timestamp"),
        Field("duration_seconds", "decimal(10,2)"),
        Field("recorded_at", "timestamp", stamped=True),
    ),
    partitioning=_BY_RECORDING_DAY,
)
TABLE_STATS = TableSpec(
    MONITORING,
    "table_stats",
    (
        ID,
        Field("schema_name", "string", 100, required=True),
        Field("table_name", "string", 255, required=True),
        Field("row_count", "bigint"),
        Field("table_size_bytes", "bigint"),
        Field("recorded_at", "timestamp", stamped=True),
        Field("rows_loaded", "bigint"),
    ),
    partitioning=_BY_RECORDING_DAY,
)
QUALITY_CHECKS = TableSpec(
    MONITORING,
    "quality_checks",
    (
        ID,
        Field("check_name", "string", 255, required=True),
        Field("table_name", "string", 255, required=True),
        Field("status", "string", 20, required=True),
        Field("message", "string"),
        Field("checked_at", "timestamp", stamped=True),
    ),
    partitioning=Partitioning("checked_date", "to_date(checked_at)"),
)

CORE_TABLES = (
    STAGED_RATES,
    STAGED_INDICATORS,
    STAGED_USERS,
    STAGED_CSV_ROWS,
    PROD_RATES,
    PROD_INDICATORS,
    PROD_METRICS,
    JOB_RUNS,
    TABLE_STATS,
    QUALITY_CHECKS,
)


def _build_export_spec(name: str, table: TableSpec) -> TableSpec:
    """Build the spec for an external export of a production table: ``line_id`` plus its columns, unconstrained."""
    unconstrained_fields = (
        Field(field.name, field.data_type)
        for field in table.fields
        if field.name != "staged_from"
    )
    return TableSpec(
        "landing",
        name,
        (Field("line_id", "bigint", required=True), *unconstrained_fields),
    )


EXPORT_RATES = _build_export_spec("export_rates", PROD_RATES)
EXPORT_INDICATORS = _build_export_spec("export_indicators", PROD_INDICATORS)

# The tables below are created on first write.

DAILY_RUN_TOTALS = TableSpec(
    MONITORING,
    "daily_run_totals",
    (
        Field("dag_id", "string", required=True),
        Field("run_date", "date", required=True),
        Field("n_runs", "bigint"),
        Field("n_success", "bigint"),
        Field("n_failed", "bigint"),
        Field("n_timed", "bigint"),
        Field("total_seconds", "decimal(22,2)"),
        Field("last_run", "timestamp"),
    ),
    key=("dag_id", "run_date"),
    partitioning=Partitioning("week", "trunc(run_date, 'week')"),
)
CHECK_BOARD = TableSpec(
    MONITORING,
    "check_board",
    (
        Field("check_name", "string", required=True),
        Field("table_name", "string", required=True),
        Field("status", "string", required=True),
        Field("message", "string"),
        Field("checked_at", "timestamp"),
        Field("n_results", "bigint"),
        Field("n_bad", "bigint"),
        Field("last_pass_at", "timestamp"),
    ),
    key=("check_name", "table_name"),
    patched=True,
)


def _build_quarantine_spec(name: str, **data_types: str) -> TableSpec:
    """Build a quarantine table spec: input identifiers, raw values, and the rejection reason and timestamp."""
    input_fields = (
        Field(column, data_type) for column, data_type in data_types.items()
    )
    rejection_fields = (
        Field("reason", "string", required=True),
        Field("rejected_at", "timestamp", stamped=True),
    )
    return TableSpec("quarantine", name, (*input_fields, *rejection_fields))


REJECTED_RATES = _build_quarantine_spec(
    "rejected_rates",
    payload_id="bigint",
    batch_id="string",
    base_currency="string",
    target_currency="string",
    raw_rate="string",
    raw_time="string",
    errors="array<string>",
)
REJECTED_INDICATORS = _build_quarantine_spec(
    "rejected_indicators", page_id="bigint", record_no="int", raw="string"
)
REJECTED_USERS = _build_quarantine_spec(
    "rejected_users", file_id="bigint", record_no="int", raw="string"
)
REJECTED_CSV_ROWS = _build_quarantine_spec(
    "rejected_csv_rows",
    file_id="bigint",
    filename="string",
    row_number="int",
    raw="string",
)
REJECTED_RUNS = _build_quarantine_spec("rejected_runs", raw="string")
REJECTED_IMPORTS = _build_quarantine_spec(
    "rejected_imports", table_name="string", line_id="bigint", raw="string"
)


class IngestControlTables(NamedTuple):
    """Control tables that track a feed's claimed inputs, processed landing files and batch outcomes."""

    ledger: TableSpec
    files: TableSpec
    batches: TableSpec


def _build_ingest_control_tables(feed_name: str, id_column: str) -> IngestControlTables:
    handled_at = Field("handled_at", "timestamp", stamped=True)
    batch_fields = (
        Field("batch_id", "string"),
        Field("state", "string"),
        Field("start_time", "timestamp"),
    )
    count_fields = (
        Field(name, "bigint")
        for name in ("n_inputs", "rows_staged", "rows_refused", "inputs_refused")
    )
    return IngestControlTables(
        TableSpec(
            "control",
            f"handled_{feed_name}",
            (Field(id_column, "bigint", required=True), handled_at),
        ),
        TableSpec(
            "control",
            f"opened_{feed_name}",
            (Field("fingerprint", "bigint", required=True),),
        ),
        TableSpec(
            "control",
            f"batches_of_{feed_name}",
            (*batch_fields, *count_fields, handled_at),
        ),
    )


RATE_INTAKE = _build_ingest_control_tables("rates", "payload_id")
INDICATOR_INTAKE = _build_ingest_control_tables("indicators", "page_id")
USER_INTAKE = _build_ingest_control_tables("users", "file_id")
CSV_INTAKE = _build_ingest_control_tables("csv_files", "file_id")

WAREHOUSE_TABLES = (
    *CORE_TABLES,
    DAILY_RUN_TOTALS,
    CHECK_BOARD,
    REJECTED_RATES,
    REJECTED_INDICATORS,
    REJECTED_USERS,
    REJECTED_CSV_ROWS,
    REJECTED_RUNS,
    REJECTED_IMPORTS,
    *RATE_INTAKE,
    *INDICATOR_INTAKE,
    *USER_INTAKE,
    *CSV_INTAKE,
)
