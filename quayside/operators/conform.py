"""Conform rows to a table's declared schema, flagging invalid rows instead of failing the batch."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
    when,
)

from quayside.functions.numbers import INTEGER_TYPES, fit, is_number, parse_number
from quayside.functions.times import timestamp_literal, parse_time
from quayside.operators.lookup import lookup
from quayside.operators.validation import first_violated_rule
from quayside.schemas import ID, Field, TableSpec


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    as_of: datetime,
    rule_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast ``df`` to the table's schema and set a rejection ``reason`` on each invalid row.

    Missing columns take their defaults, while explicit nulls stay null. The reason
    names the first invalid column: ``<column>_missing``, ``_too_long``, ``_out_of_range`` or
    ``_unreadable``, unless ``rule_aliases`` overrides that name. Existing reasons are
    preserved, as are columns that are not in the schema.
    """
    fields = [field for field in spec.fields if field != ID]
    df = with_defaults(df, spec, as_of)
    source_types = dict(df.dtypes)
    casts, rules = {}, {}
    for field in fields:
        raw_value = col(field.name)
        source_type = source_types[field.name]
        casts[f"_typed_{field.name}"] = _convert(
            raw_value, source_type, field.data_type
        )
        rules |= _field_constraints(field, raw_value)
        if source_type != field.data_type:
            cast_failed = raw_value.isNotNull() & col(f"_typed_{field.name}").isNull()
            if _is_exact_number(field.data_type):
                rules[f"{field.name}_out_of_range"] = cast_failed & is_number(raw_value)
            rules[f"{field.name}_unreadable"] = cast_failed

    reason = first_violated_rule(_rename_rules(rules, rule_aliases or {}))
    if "reason" in source_types:
        reason = coalesce("reason", reason)
    typed_cols = {field.name: col(f"_typed_{field.name}") for field in fields}
    return (
        df.withColumns(casts)
        .withColumn("reason", reason)
        .withColumns(typed_cols)
        .drop(*casts)
    )


def with_defaults(df: DataFrame, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Add the schema columns missing from ``df``, except the id, filled with their defaults or null."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            field.name: (
                timestamp_literal(as_of)
                if field.stamped
                else lit(field.default).cast(field.data_type)
            )
            for field in spec.fields
            if field != ID and field.name not in existing_cols
        }
    )


def accepted_rows(conformed: DataFrame) -> DataFrame:
    """Return the conformed rows that passed validation."""
    return conformed.where("reason is null")


def rejected_rows(conformed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the conformed rows to quarantine, with a ``rejected_at`` timestamp."""
    return conformed.where("reason is not null").withColumn(
        "rejected_at", timestamp_literal(as_of)
    )


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each of the table's declared constraints. Parquet enforces none of them.

    Rules are named as in ``conform_to_schema``. "id_repeated" and "key_repeated" count duplicates after the first row.
    """
    fields = [field for field in spec.fields if field.name in df.columns]
    rules = {
        name: violated
        for field in fields
        for name, violated in _field_constraints(field, col(field.name)).items()
    }
    counts = df.agg(
        *(count_if(violated).alias(name) for name, violated in rules.items())
    )
    violations = counts.unpivot([], list(rules), "rule", "n_rows")
    if ID in fields:
        violations = violations.union(
            df.agg(lit("id_repeated"), count("id") - count_distinct("id"))
        )
    if spec.key:
        violations = violations.union(
            df.agg(lit("key_repeated"), count("*") - count_distinct(struct(*spec.key)))
        )
    return violations


def with_constraint_violation(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reason``, the first constraint type each row violates: "not_null", "max_length" or "unique".

    All rows that share an id or a key violate "unique", even if their duplicates also fail another constraint.
    """
    fields = [field for field in spec.fields if field.name in df.columns]
    flagged = df
    for name, columns in {"_same_id": [ID.name], "_same_key": spec.key}.items():
        duplicates = (
            df.groupBy(*columns).agg(count("*").alias(name)).where(col(name) > 1)
        )
        flagged = lookup(flagged, duplicates, columns)
    reason = coalesce(
        *(
            when(col(field.name).isNull(), "not_null")
            for field in fields
            if field.required
        ),
        *(
            when(length(field.name) > field.max_length, "max_length")
            for field in fields
            if field.max_length
        ),
        when(coalesce("_same_id", "_same_key").isNotNull(), "unique"),
    )
    return flagged.select(*df.columns, reason.alias("reason"))


def _field_constraints(field: Field, value: Column) -> dict[str, Column]:
    rules = {f"{field.name}_missing": value.isNull()} if field.required else {}
    if field.max_length is not None:
        rules[f"{field.name}_too_long"] = length(value) > field.max_length
    return rules


def _convert(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return value
    if source_type == "string" and target_type == "timestamp":
        return parse_time(value)
    if source_type == "string" and _is_exact_number(target_type):
        return parse_number(value, target_type)
    return fit(value, target_type)


def _is_exact_number(data_type: str) -> bool:
    return data_type in INTEGER_TYPES or data_type.startswith("decimal")


def _rename_rules(
    rules: Mapping[str, Column], rule_aliases: Mapping[str, str]
) -> dict[str, Column]:
    """Rename rules. Rules that map to the same name are combined with OR, at the position of the first."""
    merged: dict[str, Column] = {}
    for name, violated in rules.items():
        name = rule_aliases.get(name, name)
        merged[name] = merged[name] | violated if name in merged else violated
    return merged
