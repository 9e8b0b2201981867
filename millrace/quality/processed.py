"""Report the rule violations that remain in the processed tables.

Cleaning imputes missing values without validating them, and imputation can itself cause violations:
missing foreign keys become 0, and all missing emails get the same placeholder. The plain load does no
validation either, so this report shows in advance what a database enforcing these rules would reject.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cleaning.single_tables import process_table
from millrace.operators.frames import stacked, create_summary_df
from millrace.quality.rules import (
    in_rule_scope,
    check_rules,
    length_rules,
    required_rules,
)
from millrace.session import run_concurrently
from millrace.sources.scratch import new_scratch_folder
from millrace.sources.store import TableStore
from millrace.tables import SNAPSHOT_DATE, TABLES, Field, Table, UniqueConstraint

log = logging.getLogger(__name__)

VIOLATIONS_TABLE = "rule_violations"
REPORT_SCHEMA = (
    "table_name string, column_name string, rule_kind string, "
    "rows_checked bigint, violations bigint, first_violating_id bigint"
)


def dq_processed_rules(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Dry-run the cleaning step in a scratch folder and validate its output with :func:`check_processed`."""
    processed_folder = new_scratch_folder(spark, "processed")
    run_concurrently(
        spark,
        lambda name: process_table(spark, raw_folder, name, processed_folder, snapshot),
        TABLES,
    )
    return check_processed(spark, processed_folder, output_folder)


def check_processed(
    spark: SparkSession, processed_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Validate the processed tables without modifying them, and write one report row per declared rule.

    The report is written to ``processed_folder`` by default. Imputed values are validated like any
    others, column defaults are not applied, and a row is counted under every rule it violates.
    For unique constraints, every duplicate except the row with the lowest id is a violation.
    """
    store = TableStore(spark, processed_folder)
    tables = {name: store.read(name) for name in TABLES}

    def validate_table(table: Table) -> list[tuple]:
        df = tables[table.name]
        foreign_key_checks = (
            _check_foreign_key(table, field, tables) for field in table.foreign_keys
        )
        uniqueness_checks = (
            _check_uniqueness(table, rule, df) for rule in table.unique
        )
        row_count = df.count()
        results = stacked(
            [_check_row_rules(table, df), *foreign_key_checks, *uniqueness_checks]
        ).collect()
        return [
            (table.name, column, kind, row_count, count or 0, first_id)
            for column, kind, count, first_id in results
        ]

    report_rows = [
        row
        for rows in run_concurrently(spark, validate_table, TABLES.values())
        for row in rows
    ]
    if failed_rule_count := sum(violations > 0 for *_, violations, _ in report_rows):
        log.warning(
            "the processed tables break %d of %d declared rules; see %s",
            failed_rule_count,
            len(report_rows),
            VIOLATIONS_TABLE,
        )
    output_store = TableStore(spark, output_folder or processed_folder)
    return output_store.write(
        VIOLATIONS_TABLE,
        create_summary_df(spark, report_rows, REPORT_SCHEMA).coalesce(1),
    )


def _violation_columns(
    column: str, kind: str, violations: Column, first_id: Column
) -> list[Column]:
    return [
        F.lit(column).alias("column"),
        F.lit(kind).alias("kind"),
        violations.alias("count"),
        first_id.alias("id"),
    ]


def _check_row_rules(table: Table, df: DataFrame) -> DataFrame:
    result_structs = (
        F.struct(
            *_violation_columns(
                column,
                kind,
                F.count_if(F.expr(predicate)),
                F.min(F.when(F.expr(predicate), F.col(table.id))),
            )
        )
        for column, kind, predicate in (
            *required_rules(table),
            *length_rules(table),
            *check_rules(table),
        )
    )
    return df.agg(F.array(*result_structs).alias("findings")).select(
        F.inline("findings")
    )


def _check_foreign_key(
    table: Table, field: Field, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan rows, aggregating by key first so a heavily referenced parent cannot skew the join."""
    parent_df = tables[field.parent.table]
    role = field.parent.role
    eligible_df = parent_df.where(F.col("company_role") == role) if role else parent_df
    parent_ids_df = eligible_df.select(
        F.col(TABLES[field.parent.table].id).alias(field.name)
    )
    key_counts_df = (
        tables[table.name]
        .groupBy(field.name)
        .agg(F.count("*").alias("rows"), F.min(table.id).alias("id"))
    )
    orphans_df = key_counts_df.dropna(subset=field.name).join(
        parent_ids_df, field.name, "anti"
    )
    return orphans_df.agg(
        *_violation_columns(field.name, "reference", F.sum("rows"), F.min("id"))
    )


def _check_uniqueness(table: Table, rule: UniqueConstraint, df: DataFrame) -> DataFrame:
    """Count unique constraint violations. The join key is the id, so a frequent value cannot become a hot key."""
    in_scope_df = df.where(in_rule_scope(rule))
    lowest_ids_df = in_scope_df.groupBy(*rule.columns).agg(
        F.min(table.id).alias(table.id)
    )
    duplicates_df = in_scope_df.select(table.id).join(lowest_ids_df, table.id, "anti")
    return duplicates_df.agg(
        *_violation_columns(rule.columns[-1], "unique", F.count("*"), F.min(table.id))
    )
