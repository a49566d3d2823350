"""Parquet-backed tables with a declared schema, surrogate ID generation and atomic writes."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from threading import RLock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quayside.functions.times import as_utc
from quayside.operators.latest import latest_per_key
from quayside.schemas import ID, LAYERS, WAREHOUSE_TABLES, Field, TableSpec
from quayside.session import configure
from quayside.warehouse.folder import Folder
from quayside.warehouse.publishing import (
    DATA,
    DRAFTS,
    SUPERSEDED,
    WRITE_ID,
    Commit,
    Publisher,
)

# Points to external Parquet data, which is read in place until the first rewrite copies it into the table.
_ATTACHED_FILE = f"{DATA}/_attached.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_LOCKS: dict[str, RLock] = defaultdict(RLock)

Counts = Mapping[str, Column] | None


class Size(NamedTuple):
    """Table size statistics. The row count covers current rows only; file count and bytes cover all files."""

    n_files: int
    row_count: int
    size_bytes: int


@dataclass(frozen=True)
class Load:
    """A committed write, with its row count and any other requested metrics."""

    write_id: str
    counts: dict[str, int]

    @property
    def rows(self) -> int:
        return self.counts["rows"]


class Table:
    """A warehouse table. A table that doesn't exist yet reads as empty and is created on first write.

    ``label`` is an optional idempotency key that never expires: a write with an already committed label is a no-op
    and returns the original ``Load``, so restarted jobs and replayed micro-batches don't write duplicates. ``counts``
    maps metric names to aggregates observed during the write. ``lock`` serializes writes across threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        row_counts: dict[str, int] | None = None,
    ):
        self.spark, self.spec = spark, spec
        self._row_counts = {} if row_counts is None else row_counts
        self._folder = Folder(spark, location)
        self._publisher = Publisher(self._folder)
        self.data_location = f"{self._folder.location}/{DATA}"
        self.lock = _WRITE_LOCKS[self._folder.location]

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        with self._publisher.at_rest():
            return self._folder.exists(DATA)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the current rows, pruning any date partitions to the range from ``since`` to ``until``, inclusive.

        As with any lazy Parquet read, the DataFrame is valid only until its underlying files are replaced.
        """
        df = self.read_with_days()
        if self.spec.partitioning:
            partition_col = col(self.spec.partitioning.name)
            df = df.where(partition_col >= as_utc(since).date()) if since else df
            df = df.where(partition_col <= as_utc(until).date()) if until else df
        return df.select(*self.spec.quoted_columns)

    def read_with_days(self) -> DataFrame:
        """Read the current rows, including the date partition column so that Spark can prune partitions."""
        with self._publisher.at_rest():
            df = self._scan([DATA])
            if self.is_attached():
                attached_df = scan_parquet(
                    self.spark, self.spec, self._folder.read_json(_ATTACHED_FILE)
                )
                df = df.unionByName(
                    self._with_day(attached_df), allowMissingColumns=True
                )
            if self.spec.patched and len(self.write_folders()) > 1:
                value_columns = [
                    name for name in self.spec.columns if name not in self.spec.key
                ]
                df = latest_per_key(df, self.spec.key, [WRITE_ID], value_columns)
        return df.select(
            *self.spec.quoted_columns,
            *set(self._day_column).difference(self.spec.columns),
        )

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a single load."""
        with self._publisher.at_rest():
            df = self._scan(
                [
                    f"{folder}/{WRITE_ID}={load.write_id}"
                    for folder in self._day_folders()
                ]
            )
        return df.select(*self.spec.quoted_columns)

    def stream(self, **options: object) -> DataFrame:
        """Read committed rows as a stream. Rows in a rewritten partition are emitted again from their new files."""
        self.create()
        reader = self.spark.readStream.schema(self._stored_ddl).options(
            ignoreMissingFiles=True, **options
        )
        return reader.parquet(self.data_location).select(*self.spec.quoted_columns)

    def size(self, recount: bool = True) -> Size:
        """Return storage statistics. Rows are counted from Parquet footers; ``recount`` bypasses the cached count."""
        n_files, size_bytes = self._folder.size() if self.exists() else (0, 0)
        if self.is_attached():
            attached_files, attached_bytes = Folder(
                self.spark, self._folder.read_json(_ATTACHED_FILE)
            ).size()
            n_files = n_files + attached_files
            size_bytes = size_bytes + attached_bytes
        latest = self._publisher.latest()
        row_count = (
            None if recount or not latest else self._row_counts.get(latest.write_id)
        )
        if row_count is None:
            row_count = self.read().count()
        if latest:
            self._row_counts[latest.write_id] = row_count
        return Size(n_files, row_count, size_bytes)

    def rows_on_storage(self) -> int:
        """Count the rows in all of the table's own data files, including superseded and uncommitted ones."""
        reader = self.spark.read.schema(self.spec.ddl).options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.parquet(self._folder.location).count() if self.exists() else 0

    def unused_folders(self) -> list[str]:
        """List draft and superseded folders left by earlier processes. They can be deleted while no job is running."""
        with self._publisher.at_rest():
            paths = [
                f"{parent}/{name}"
                for parent in (DRAFTS, SUPERSEDED)
                for name in self._folder.children(parent)
            ]
        return [f"{self._folder.location}/{path}" for path in paths]

    def write_folders(self, days: Collection[str | None] | None = None) -> list[str]:
        """List the table's per-write data folders, optionally restricted to the given date partitions."""
        paths = (
            f"{folder}/{name}"
            for folder in self._day_folders(days)
            for name in self._folder.children(folder)
        )
        return [path for path in paths if f"/{WRITE_ID}=" in path]

    def is_attached(self) -> bool:
        return self._folder.exists(_ATTACHED_FILE)

    def last_load(self) -> Load | None:
        latest = self._publisher.latest()
        return latest and Load(latest.write_id, latest.counts)

    def last_id(self) -> int:
        """Return the highest ID assigned so far."""
        if latest := self._publisher.latest():
            return latest.last_id
        has_ids = self.is_attached() and ID in self.spec.fields
        return self._attached_totals.last_id if has_ids else 0

    def days_of(self, rows: DataFrame) -> set[str | None] | None:
        """Collect the distinct partition dates of ``rows`` to the driver, or return None for an unpartitioned table."""
        if self.spec.partitioning is None:
            return None
        return {
            day
            for (day,) in rows.selectExpr(
                f"string({self.spec.partitioning.expression})"
            )
            .distinct()
            .collect()
        }

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition date to avoid writing one file per task in every partition.

        Small partitions end up in a single file, and skewed ones are split across as many tasks as needed.
        """
        return (
            self._with_day(rows).hint("rebalance", *self._day_column)
            if self._day_column
            else rows
        )

    def create(self, attached: str | None = None) -> None:
        """Create the table if it doesn't exist, either empty or backed by the Parquet data at ``attached``."""
        if attached and not self.exists():
            self._folder.publish_json(_ATTACHED_FILE, attached)
        self._folder.make(DATA)

    def append(
        self, rows: DataFrame, label: str | None = None, counts: Counts = None
    ) -> Load:
        """Append rows. Missing columns are written as null, and columns not in the schema are dropped."""
        with self.lock:
            return self._store(rows, [], label, counts)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[str | None] | None = None,
        label: str | None = None,
        counts: Counts = None,
    ) -> Load:
        """Overwrite the given date partitions, or the whole table, with ``transform`` applied to their rows.

        Files in other partitions are not listed.
        """
        with self.lock:
            with self._publisher.at_rest():
                replaced = (
                    [*self.write_folders(), _ATTACHED_FILE]
                    if self.is_attached()
                    else self.write_folders(days)
                )
            if days is None:
                df = transform(self.read())
            elif self.is_attached():
                current_df = self.read()
                in_days = self._is_on(days)
                df = self.clustered(
                    transform(current_df.where(in_days)).unionByName(
                        current_df.where(~in_days), True
                    )
                )
            else:
                df = transform(self._scan(replaced).select(*self.spec.quoted_columns))
            return self._store(
                df,
                replaced,
                label,
                counts,
                replaces_all=days is None or self.is_attached(),
            )

    def _store(
        self,
        rows: DataFrame,
        replaced: list[str],
        label: str | None,
        counts: Counts,
        replaces_all: bool = False,
    ) -> Load:
        if label is not None and (existing_commit := self._publisher.labelled(label)):
            return Load(existing_commit.write_id, existing_commit.counts)
        latest = self._publisher.latest()
        last_id = self.last_id()
        retained_row_count = (
            0 if replaces_all else None if replaced else self._known_rows(latest)
        )
        metrics = {"rows": count("*"), **(counts or {})}
        if ID in self.spec.fields:
            # Assign IDs after the last shuffle so that they stay unique across task retries.
            new_id = _unique_row_numbers() + last_id + 1
            rows = rows.withColumn(
                "id", coalesce("id", new_id) if "id" in rows.columns else new_id
            )
            metrics["last_id"] = F.max("id")
        observation = Observation()
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        output_df = self._with_day(
            rows.selectExpr(*_cast_to_declared_columns(self.spec, rows.columns))
        )

        with self._publisher.draft(latest) as (write_id, staging_path):
            output_df.write.partitionBy(*self._day_column).parquet(staging_path)
            observed = dict(observation.get)
            last_id = max(last_id, observed.pop("last_id", None) or 0)
            if self._day_column:
                added = [
                    name
                    for name in Folder(self.spark, staging_path).children()
                    if "=" in name
                ]
            else:
                # Keep an empty file only when it may be the sole source of the table's schema.
                added = ["."] if observed["rows"] or replaced or not latest else []
            self._publisher.publish(
                Commit(write_id, observed, last_id, label, added, replaced), latest
            )
        if latest:
            self._row_counts.pop(latest.write_id, None)
        if retained_row_count is not None:
            self._row_counts[write_id] = retained_row_count + observed["rows"]
        return Load(write_id, observed)

    def _known_rows(self, latest: Commit | None) -> int | None:
        """Return the row count before an append, or None if computing it would require an extra scan."""
        if self.spec.patched:
            # A patch supersedes earlier rows with the same key, so row counts are not additive.
            return None
        if latest:
            return self._row_counts.get(latest.write_id)
        if self.is_attached() and ID in self.spec.fields:
            return self._attached_totals.row_count
        return None if self._folder.children(DATA) else 0

    @cached_property
    def _attached_totals(self) -> Row:
        """Row count and maximum ID of the attached data, computed in a single scan for the first write."""
        return (
            self.read()
            .agg(
                count("*").alias("row_count"), zeroifnull(F.max("id")).alias("last_id")
            )
            .first()
        )

    @property
    def _day_column(self) -> list[str]:
        return [self.spec.partitioning.name] if self.spec.partitioning else []

    @property
    def _stored_ddl(self) -> str:
        data_columns = (
            f"`{f.name}` {f.data_type}"
            for f in self.spec.fields
            if f.name not in self._day_column
        )
        return ", ".join(
            [
                *data_columns,
                *(f"{name} date" for name in self._day_column),
                f"{WRITE_ID} string",
            ]
        )

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: expr(self.spec.partitioning.expression) for name in self._day_column}
        )

    def _is_on(self, days: Collection[str | None]) -> Column:
        """Build a predicate for the given partition dates. Comparing as dates lets Parquet skip row groups."""
        partition_col = expr(self.spec.partitioning.expression)
        in_days = partition_col.isin([lit(day).cast("date") for day in days if day])
        return (
            partition_col.isNull() | in_days
            if None in days
            else partition_col.isNotNull() & in_days
        )

    def _day_folders(self, days: Collection[str | None] | None = None) -> list[str]:
        if self.spec.partitioning is None:
            return [DATA]
        if days is None:
            return [
                f"{DATA}/{name}" for name in self._folder.children(DATA) if "=" in name
            ]
        return [
            f"{DATA}/{self.spec.partitioning.name}={day or _NULL_PARTITION}"
            for day in days
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [
            f"{self._folder.location}/{name}"
            for name in folders
            if self._folder.exists(name)
        ]
        reader = self.spark.read.schema(self._stored_ddl)
        return (
            reader.option("basePath", self.data_location).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )


class Warehouse:
    """A collection of tables under one root location, with one folder per layer.

    ``row_counts`` caches the row counts of tables written or measured through this instance. Entries are keyed by
    the table's latest write ID, so a write from any other writer invalidates them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = location.rstrip("/")
        self.row_counts: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether any table has been created in this warehouse."""
        folder = Folder(self.spark, self.location)
        return any(folder.exists(layer) for layer in LAYERS)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(
            self.spark,
            f"{self.location}/{spec.layer}/{spec.name}",
            spec,
            self.row_counts,
        )

    def table_named(self, layer: str, name: str) -> Table:
        """Look up a table by name, inferring the schema from its files if none is declared."""
        if not (layer.isidentifier() and name.isidentifier()):
            raise ValueError(f"{layer}.{name} is no valid table name")
        for spec in WAREHOUSE_TABLES:
            if (spec.layer, spec.name) == (layer, name):
                return self.table(spec)
        table = self.table(TableSpec(layer, name, ()))
        return (
            self.table(
                infer_table_spec(
                    layer, name, self.spark.read.parquet(table.data_location)
                )
            )
            if table.exists()
            else table
        )

    def tables(self) -> list[Table]:
        """List all existing tables, including undeclared ones."""
        folder = Folder(self.spark, self.location)
        names = [
            (layer, name)
            for layer in folder.children()
            if layer[0] != "_"
            for name in folder.children(layer)
        ]
        candidates = (
            self.table_named(*name)
            for name in names
            if all(part.isidentifier() for part in name)
        )
        return [table for table in candidates if table.exists()]

    def read(self, spec: TableSpec, since: datetime | None = None) -> DataFrame:
        """Read a table's current rows; see ``Table.read``."""
        return self.table(spec).read(since)

    def create_views(self) -> None:
        """Register a temp view of each table's current snapshot for use in ``spark.sql``.

        Views are named ``<name>`` for declared tables and ``<layer>_<name>`` for all others.
        """
        for table in self.tables():
            if table.spec not in WAREHOUSE_TABLES:
                table.read().createOrReplaceTempView(
                    f"`{table.spec.layer}_{table.spec.name}`"
                )
        for spec in WAREHOUSE_TABLES:
            self.table(spec).read_with_days().createOrReplaceTempView(spec.name)


def scan_parquet(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read Parquet with a declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(spec.ddl).parquet(path).select(*spec.quoted_columns)


def infer_table_spec(layer: str, name: str, rows: DataFrame) -> TableSpec:
    """Build a table spec from a DataFrame's schema, with no constraints."""
    # Unlike simpleString, toDDL quotes the names of nested fields.
    types = {
        field.name: StructType().add("x", field.dataType).toNullable().toDDL()[2:]
        for field in rows.schema
    }
    return TableSpec(
        layer,
        name,
        tuple(
            Field(column, ddl) for column, ddl in types.items() if column != WRITE_ID
        ),
    )


def _cast_to_declared_columns(
    spec: TableSpec, input_columns: Sequence[str]
) -> list[str]:
    quoted_names = {name: f"`{name}`" for name in input_columns}
    return [
        f"cast({quoted_names.get(f.name, 'null')} as {f.data_type}) as `{f.name}`"
        for f in spec.fields
    ]


def _unique_row_numbers() -> Column:
    """Generate unique row numbers in a single pass.

    Each number packs the row's offset in its partition, the partition ID and the bit length of that ID.
    With evenly sized partitions, values stay below 64 times the row count, regardless of the partition count.
    """
    partition_id = spark_partition_id()
    row_offset = monotonically_increasing_id() % 2**33
    partition_bits = length(F.bin(partition_id))
    return (
        (call_function("shiftleft", row_offset, partition_bits) + partition_id) * 32
        + partition_bits
        - 1
    )
