"""Data quality reports on the warehouse's declared key, check, not-null and length constraints.

Except in the primary key report, rows are deduplicated by id, keeping the first exported row.
No imputation is applied beforehand, and missing-value markers are treated as nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.frames import stacked, create_summary_df
from millrace.operators.versions import content_hash, first_versions
from millrace.quality.rules import (
    RowRule,
    in_rule_scope,
    check_rules,
    default_rules,
    length_rules,
    required_rules,
)
from millrace.sources.exports import open_export
from millrace.tables import SEQUENCE_COLUMN, TABLES, ForeignKey, Table, UniqueConstraint

# Each row's rule results are packed into a single bigint bitmask, using two bits per rule.
_BROKEN, _UNDECIDED = 1, 2
_MAX_RULES = 31


def _read_row_versions(
    spark: SparkSession, raw_folder: str, table: Table, *columns: Column | str
) -> DataFrame:
    """Read only the ``id``, ``columns`` and sequence number of each exported row, to keep shuffles small."""
    return open_export(spark, raw_folder, table).values.select(
        F.col(table.id).alias("id"), *columns, SEQUENCE_COLUMN
    )


def _index_to_label(number: str, labels: list[str], alias: str) -> Column:
    """Map an index column to its label. Tables and rules are shuffled as integers and labeled afterwards."""
    return F.get(F.lit(labels), F.col(number)).alias(alias)


def dq_primary_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report ids exported more than once. One version means exact duplicates; several mean a conflict."""

    def read_row_hashes(table_index: int, table: Table) -> DataFrame:
        export_df = open_export(spark, raw_folder, table).rows
        key_columns = F.lit(table_index).alias("source"), F.col(table.id).alias(
            "id_value"
        )
        return export_df.select(
            *key_columns, content_hash(export_df).alias("content"), SEQUENCE_COLUMN
        )

    id_counts_df = (
        stacked(
            read_row_hashes(table_index, table)
            for table_index, table in enumerate(TABLES.values())
        )
        .groupBy("source", "id_value", "content")
        .agg(
            F.count("*").alias("copies"),
            F.min(SEQUENCE_COLUMN).alias("first"),
            F.max(SEQUENCE_COLUMN).alias("last"),
        )
        .groupBy("source", "id_value")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_export_seq"),
            F.max("last").alias("last_export_seq"),
        )
    )
    return id_counts_df.where(F.col("row_count") > 1).select(
        _index_to_label("source", list(TABLES), "table_name"), *id_counts_df.columns[1:]
    )


def dq_unique_values(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report duplicate values that violate a unique constraint.

    Nulls compare as equal, as in a SQL Server unique index. Composite keys are formatted as ``a:b``.
    """
    rules = [(table, rule) for table in TABLES.values() for rule in table.unique]

    def read_constraint_values(
        rule_index: int, table: Table, rule: UniqueConstraint
    ) -> DataFrame:
        parts = [F.col(name).cast("string") for name in rule.columns]
        value = (
            parts[0]
            if len(parts) == 1
            else F.concat_ws(":", *(F.coalesce(p, F.lit("")) for p in parts))
        )
        columns = (
            F.lit(rule_index).alias("rule"),
            value.alias("shared_value"),
            in_rule_scope(rule).alias("bound"),
        )
        return _read_row_versions(spark, raw_folder, table, *columns)

    value_counts_df = (
        first_versions(
            stacked(
                read_constraint_values(rule_index, *rule)
                for rule_index, rule in enumerate(rules)
            ),
            "id",
            "rule",
        )
        .where("bound")
        .groupBy("rule", "shared_value")
        .agg(
            F.count("*").alias("id_count"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        )
    )
    return value_counts_df.where(F.col("id_count") > 1).select(
        _index_to_label("rule", [table.name for table, _ in rules], "table_name"),
        _index_to_label("rule", [rule.name for _, rule in rules], "rule_name"),
        *value_counts_df.columns[1:],
    )


def dq_foreign_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count null references and orphan rows for each foreign key.

    A reference to a company with the wrong role counts as an orphan. Rows are aggregated by key before
    the join to avoid skew: even a parent with a third of all child rows joins as a single row.
    """
    foreign_keys = [
        (table, field) for table in TABLES.values() for field in table.foreign_keys
    ]
    targets = list(dict.fromkeys(field.parent for _, field in foreign_keys))
    foreign_keys_df = create_summary_df(
        spark,
        [
            (key_index, table.name, field.name, field.parent.table)
            for key_index, (table, field) in enumerate(foreign_keys)
        ],
        "key int, table_name string, column_name string, parent_table string",
    )

    def read_foreign_key_values(table: Table) -> DataFrame:
        key_structs = (
            F.struct(
                F.lit(foreign_keys.index((table, field))).alias("key"),
                F.lit(targets.index(field.parent)).alias("target"),
                F.col(field.name).alias("value"),
            )
            for field in table.foreign_keys
        )
        versions_df = _read_row_versions(
            spark, raw_folder, table, *(field.name for field in table.foreign_keys)
        )
        return first_versions(versions_df, "id").select(F.inline(F.array(*key_structs)))

    def read_parent_ids(parent: ForeignKey) -> DataFrame:
        is_eligible = (
            F.col("company_role") == parent.role if parent.role else F.lit(True)
        )
        parent_df = first_versions(
            _read_row_versions(
                spark, raw_folder, TABLES[parent.table], is_eligible.alias("found")
            ),
            "id",
        )
        target = F.lit(targets.index(parent)).alias("target")
        return parent_df.where("found").select(
            target, F.col("id").alias("value"), "found"
        )

    value, row_count = F.col("value"), F.col("count")
    is_orphan = value.isNotNull() & F.col("found").isNull()
    counts_df = (
        stacked(
            read_foreign_key_values(table)
            for table in TABLES.values()
            if table.foreign_keys
        )
        .groupBy("key", "target", "value")
        .count()
        .join(stacked(map(read_parent_ids, targets)), ["target", "value"], "left")
        .groupBy("key")
        .agg(
            F.sum(row_count).alias("rows_checked"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_references"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    return foreign_keys_df.join(counts_df, "key", "left").drop("key").fillna(0)


def _build_row_rule_report(
    spark: SparkSession, raw_folder: str, rules_of: Callable[[Table], list[RowRule]]
) -> DataFrame:
    """Build a report with one row per rule, using one scan per table with rules and one shared shuffle.

    Each row is reduced to a bitmask of rule results before deduplication. Rows are then counted
    per bitmask, so only the distinct bitmasks have to be unpacked into per-rule results.
    """
    table_rules = [
        (table, rules) for table in TABLES.values() if (rules := rules_of(table))
    ]

    def evaluate_rules(
        table_index: int, table: Table, rules: list[RowRule]
    ) -> DataFrame:
        if len(rules) > _MAX_RULES:
            raise ValueError(
                f"{table.name} has more than {_MAX_RULES} rules for one report"
            )
        rule_exprs = (
            f"coalesce(int({r.broken}), {_UNDECIDED}) * {4**rule_index}L"
            for rule_index, r in enumerate(rules)
        )
        bitmask = F.expr(" + ".join(rule_exprs)).alias("verdicts")
        return _read_row_versions(
            spark, raw_folder, table, F.lit(table_index).alias("source"), bitmask
        )

    bitmask_counts_df = (
        first_versions(
            stacked(
                evaluate_rules(table_index, *entry)
                for table_index, entry in enumerate(table_rules)
            ),
            "id",
            "source",
        )
        .groupBy("source", "verdicts")
        .agg(F.count("*").alias("rows"), F.min("id").alias("id"))
    )
    rule_index = F.explode(F.sequence(F.lit(0), F.lit(_MAX_RULES - 1))).alias("place")
    rule_result = F.expr("shiftright(verdicts, 2 * place) & 3")
    row_count = F.col("rows")
    results_df = (
        bitmask_counts_df.select("*", rule_index)
        .groupBy("source", "place")
        .agg(
            F.sum(row_count).alias("rows_checked"),
            F.sum(F.when(rule_result == _UNDECIDED, row_count)).alias("undecided_rows"),
            F.sum(F.when(rule_result == _BROKEN, row_count)).alias("violations"),
            F.min(F.when(rule_result == _BROKEN, F.col("id"))).alias(
                "first_violating_id"
            ),
        )
    )
    rules_df = create_summary_df(
        spark,
        [
            (table_index, rule_index, table.name, rule.column, rule.kind)
            for table_index, (table, rules) in enumerate(table_rules)
            for rule_index, rule in enumerate(rules)
        ],
        "source int, place int, table_name string, column_name string, kind string",
    )
    report_df = rules_df.join(results_df, ["source", "place"], "left").drop(
        "source", "place"
    )
    return report_df.fillna(0, ["rows_checked", "undecided_rows", "violations"])


def dq_check_rules(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count the rows where each range, allowed-value or date-order check fails or evaluates to null."""
    return _build_row_rule_report(spark, raw_folder, check_rules).withColumnRenamed(
        "kind", "check_kind"
    )


def dq_required_and_lengths(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count the rows that are missing a required value or exceed a warehouse column's maximum length."""
    report_df = _build_row_rule_report(
        spark, raw_folder, lambda table: required_rules(table) + length_rules(table)
    )
    return report_df.drop("undecided_rows").withColumnRenamed("kind", "rule_kind")


def dq_default_values(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count the rows where each column default would replace a missing or unparseable value."""
    column_mapping = {
        "kind": "default_value",
        "violations": "defaulted_rows",
        "first_violating_id": "first_defaulted_id",
    }
    return (
        _build_row_rule_report(spark, raw_folder, default_rules)
        .drop("undecided_rows")
        .withColumnsRenamed(column_mapping)
    )
