"""Load raw exports into the warehouse, applying its declared defaults and constraints.

A database rejects a whole batch for one invalid row. This job loads every row that the database
would accept, and quarantines the rest with a reject reason. Validation carries only the key columns
and its results, which are joined back to the full rows at the end.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import start_of_day
from millrace.operators.frames import create_summary_df
from millrace.operators.lookup import LookupLimits, lookup_join
from millrace.operators.versions import first_versions
from millrace.quality.rules import (
    in_rule_scope,
    check_rules,
    length_rules,
    required_rules,
)
from millrace.session import job_pool, run_concurrently
from millrace.sources.exports import Export, open_export, parse_field
from millrace.sources.scratch import checkpoint, checkpoint_with_metrics
from millrace.sources.store import StagedVersion, TableStore
from millrace.tables import (
    SEQUENCE_COLUMN,
    SNAPSHOT_DATE,
    TABLES,
    ComputedValue,
    Field,
    Table,
)
from millrace.warehouse.layout import (
    QUARANTINE_FOLDER,
    conform_to_schema,
    record_completed_load,
)
from millrace.warehouse.load import LoadError

REJECT_REASON_COLUMN = "reject_reason"

# In order of precedence: a row is rejected for the first type of constraint it violates.
REJECT_REASONS = (
    "bad_required",
    "bad_length",
    "bad_check",
    "bad_reference",
    "bad_unique",
)

REPORT_SCHEMA = "table_name string, " + ", ".join(
    f"{name} bigint"
    for name in ("rows_offered", *REJECT_REASONS, "rows_loaded", "defaults_applied")
)

_DEFAULTS, _HIT = "_defaults", "_hit"


@dataclass(frozen=True)
class _ValidationResult:
    accepted: StagedVersion
    refused: StagedVersion
    counts: tuple[int, ...]


def warehouse_checked_load(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    limits: LookupLimits = LookupLimits(),
) -> DataFrame:
    """Overwrite the warehouse tables with the exported rows that satisfy all declared constraints.

    Deduplication keeps the first exported row per id. Missing values take their default; 'now' is the
    start of ``snapshot``. Rejections cascade to child rows, and unique constraint conflicts keep the
    lowest id. Rejected rows are written, as exported, to ``quarantine/<table>``.

    Nothing is published until every table is staged and reconciled. Returns per-table counts of input
    rows, rejected rows by reason, loaded rows, and defaults applied to the loaded rows.
    """
    exports = run_concurrently(
        spark, lambda table: open_export(spark, raw_folder, table), TABLES.values()
    )
    warehouse = TableStore.at(spark, warehouse_folder, "warehouse")

    # Submit parents first, so a table only blocks on jobs that have already started.
    futures: dict[str, Future] = {}
    with job_pool(spark) as submit:
        for export in exports:
            futures[export.table.name] = submit(
                _validate_export, export, warehouse, snapshot, futures, limits
            )
        results = {name: future.result() for name, future in futures.items()}

    for result in results.values():
        result.refused.publish()
        result.accepted.publish()
    record_completed_load(warehouse)
    return create_summary_df(
        spark,
        [(name, *result.counts) for name, result in results.items()],
        REPORT_SCHEMA,
    )


def _validate_export(
    export: Export,
    warehouse: TableStore,
    snapshot: date,
    others: Mapping[str, Future],
    limits: LookupLimits,
) -> _ValidationResult:
    table, export = export.table, export.parsed_once()
    validation_df = first_versions(_validate_rows(export, snapshot), table.id)
    for field in table.foreign_keys:
        parent = others[field.parent.table].result().accepted
        validation_df = _reject_orphans(
            validation_df, table, field, parent, export.rows, limits
        )
    if table.unique:
        validation_df = _reject_duplicates(checkpoint(validation_df), table)
    # This is the only shuffle of full rows. The join reuses the partitioning from deduplication.
    flagged_df = first_versions(export.rows, table.id).join(
        validation_df.select(table.id, _DEFAULTS, REJECT_REASON_COLUMN),
        table.id,
        "left",
    )

    is_valid = F.col(REJECT_REASON_COLUMN).isNull()
    flagged_df, counts = checkpoint_with_metrics(
        flagged_df,
        F.count("*").alias("offered"),
        *(
            F.count_if(F.col(REJECT_REASON_COLUMN) == reason).alias(reason)
            for reason in REJECT_REASONS
        ),
        F.sum(F.when(is_valid, F.col(_DEFAULTS))).alias("defaults"),
    )
    accepted = warehouse.draft(
        table.name,
        conform_to_schema(
            table,
            flagged_df.where(is_valid).select(*_columns_with_defaults(table, snapshot)),
        ),
    )
    rejected = warehouse.draft(
        f"{QUARANTINE_FOLDER}/{table.name}", flagged_df.where(~is_valid).drop(_DEFAULTS)
    )
    loaded_count = accepted.rows.count()
    if loaded_count + rejected.rows_sent != counts["offered"]:
        raise LoadError(
            f"{table.name}: loaded and refused rows do not add up to the {counts['offered']} offered"
        )
    reject_counts = (counts[reason] for reason in REJECT_REASONS)
    return _ValidationResult(
        accepted,
        rejected,
        (counts["offered"], *reject_counts, loaded_count, counts["defaults"] or 0),
    )


def _columns_with_defaults(table: Table, snapshot: date) -> list[Column]:
    """Return the table's parsed columns, with defaults applied to missing values."""

    def parse_with_default(field: Field) -> Column:
        if field.default is None:
            return parse_field(field)
        default = (
            start_of_day(snapshot)
            if field.default is ComputedValue.NOW
            else F.lit(field.default)
        )
        return F.coalesce(parse_field(field), default)

    return [parse_with_default(field).alias(field.name) for field in table.fields]


def _validate_rows(export: Export, snapshot: date) -> DataFrame:
    """Return each exported row's keys, number of defaults applied, and first row-level violation."""
    table = export.table
    null_flags = (
        parse_field(field).isNull().cast("int")
        for field in table.fields
        if field.default is not None
    )
    rule_groups = zip(
        REJECT_REASONS, (required_rules(table), length_rules(table), check_rules(table))
    )
    violations = (
        F.when(F.expr(" OR ".join(rule.broken for rule in rules)), reason)
        for reason, rules in rule_groups
        if rules
    )
    parsed_df = export.rows.select(
        reduce(add, null_flags).alias(_DEFAULTS),
        *_columns_with_defaults(table, snapshot),
        SEQUENCE_COLUMN,
    )
    return parsed_df.select(
        *table.key_columns,
        SEQUENCE_COLUMN,
        _DEFAULTS,
        F.coalesce(*violations).alias(REJECT_REASON_COLUMN),
    )


def _reject_where(df: DataFrame, reason: str, condition: Column) -> DataFrame:
    return df.withColumn(
        REJECT_REASON_COLUMN,
        F.coalesce(REJECT_REASON_COLUMN, F.when(condition, reason)),
    ).drop(_HIT)


def _reject_orphans(
    df: DataFrame,
    table: Table,
    field: Field,
    parent: StagedVersion,
    export_df: DataFrame,
    limits: LookupLimits,
) -> DataFrame:
    role = field.parent.role
    eligible_parents = (
        parent.rows.where(F.col("company_role") == role) if role else parent.rows
    )
    parent_ids = eligible_parents.select(
        F.col(TABLES[field.parent.table].id).alias(field.name), F.lit(True).alias(_HIT)
    )
    joined_df = lookup_join(
        df,
        parent_ids,
        [field.name],
        row_id=table.id,
        dimension_rows=parent.rows_sent,
        keys_like=export_df,
        limits=limits,
    )
    is_orphan = F.col(field.name).isNotNull() & F.col(_HIT).isNull()
    return _reject_where(joined_df, "bad_reference", is_orphan).select(*df.columns)


def _reject_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Enforce unique constraints on otherwise valid rows, keeping the lowest id. Nulls compare as equal.

    The retained rows are joined back by id, not by value, so a frequent value cannot skew the join.
    """
    valid_df = df.where(F.col(REJECT_REASON_COLUMN).isNull())
    for constraint in table.unique:
        min_ids = (
            valid_df.where(in_rule_scope(constraint))
            .groupBy(*constraint.columns)
            .agg(F.min(table.id).alias(table.id))
        )
        joined_df = df.join(
            min_ids.select(table.id, F.lit(True).alias(_HIT)), table.id, "left"
        )
        df = _reject_where(
            joined_df, "bad_unique", in_rule_scope(constraint) & F.col(_HIT).isNull()
        )
    return df
