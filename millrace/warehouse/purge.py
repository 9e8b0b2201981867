"""Purge old orders and retired master records from the warehouse.

Rows that reference a purged record are handled according to their foreign key: a cascading key deletes
the row, and an optional key is set to null. Any other foreign key blocks the deletion of that record
only. Only ids are compared, and each table is rewritten at most once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import parse_number
from millrace.operators.frames import stacked, create_summary_df
from millrace.operators.lookup import LookupLimits, lookup_join
from millrace.session import run_concurrently
from millrace.sources.scratch import checkpoint_with_metrics
from millrace.sources.store import StagedVersion, TableStore
from millrace.tables import TABLES, Table
from millrace.warehouse.layout import (
    apply_storage_layout,
    open_warehouse,
    record_completed_load,
)
from millrace.warehouse.load import LoadError

REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_blocked bigint, "
    "rows_cascaded bigint, references_nulled bigint, rows_after bigint"
)

_HIT = "_hit"
_DELETED = "_deleted"
_CASCADED = "_cascaded"
_NULLED = "_nulled"


@dataclass(frozen=True)
class _DeletePlan:
    """The ``ids`` to delete from one table, with counts of the allowed and blocked deletes."""

    ids: DataFrame
    granted: int
    blocked: int


def build_purge_predicates(cutoff: date) -> dict[str, Column]:
    """Return the purge predicate for each table. Order matters: each delete plan accounts for the earlier ones."""
    inactive = parse_number("is_active") == 0
    return {
        "production_orders": F.col("scheduled_end_date") < cutoff,
        "purchase_orders": F.col("order_date") < cutoff,
        "machines": F.col("machine_status") == "Decommissioned",
        "operators": inactive,
        "companies": inactive,
    }


def purge_warehouse(
    spark: SparkSession,
    warehouse_folder: str,
    cutoff: date,
    limits: LookupLimits = LookupLimits(),
) -> DataFrame:
    """Purge orders from before ``cutoff``, decommissioned machines, and inactive operators and companies.

    Reports see the old state until all tables are written and reconciled, and an interrupted purge is safe
    to rerun. Purged rows remain in the superseded versions until those expire. Note that cleaning
    defaults a missing ``is_active`` to 0, whereas the validated load defaults it to 1.

    Returns one row per table with the row counts before and after, the numbers of deleted, blocked and
    cascade-deleted rows, and the number of foreign keys set to null.
    """
    warehouse = TableStore(spark, warehouse_folder)
    tables = open_warehouse(spark, warehouse_folder).tables
    plans: dict[str, _DeletePlan] = {}
    for name, predicate in build_purge_predicates(cutoff).items():
        if name in tables:
            plans[name] = _plan_deletes(TABLES[name], predicate, tables, plans, limits)

    def stage_purged_table(name: str) -> tuple[StagedVersion | None, tuple]:
        marked_df = _mark_purge_actions(TABLES[name], tables[name], plans, limits)
        plan = plans.get(name)
        deleted, blocked = (plan.granted, plan.blocked) if plan else (0, 0)
        nulled = F.zeroifnull(F.sum(F.when(_is_retained(), F.col(_NULLED))))
        rows_before, cascaded, nulled = marked_df.agg(
            F.count("*"), F.count_if(_CASCADED), nulled
        ).first()
        retained_df = apply_storage_layout(
            TABLES[name], marked_df.where(_is_retained()).select(*tables[name].columns)
        )
        staged = (
            warehouse.draft(name, retained_df)
            if deleted or cascaded or nulled
            else None
        )
        rows_after = (staged.rows if staged else warehouse.read(name)).count()
        if deleted + cascaded + rows_after != rows_before:
            raise LoadError(
                f"{name}: {deleted + cascaded} of {rows_before} rows were removed but {rows_after} are stored"
            )
        return staged, (
            name,
            rows_before,
            deleted,
            blocked,
            cascaded,
            nulled,
            rows_after,
        )

    staged_versions, report_rows = zip(
        *run_concurrently(spark, stage_purged_table, tables)
    )
    # Publish child tables first so that even readers of individual tables never see newly orphaned rows.
    for staged in filter(None, reversed(staged_versions)):
        staged.publish()
    record_completed_load(warehouse)
    return create_summary_df(spark, report_rows, REPORT_SCHEMA)


def _plan_deletes(
    table: Table,
    predicate: Column,
    tables: Mapping[str, DataFrame],
    plans: Mapping[str, _DeletePlan],
    limits: LookupLimits,
) -> _DeletePlan:
    """Plan deletes for matching ids that no retained row blocks. Partial aggregation handles skewed parent keys."""

    def select_flagged_ids(df: DataFrame, column: str, blocks: bool) -> DataFrame:
        return df.select(F.col(column).alias("id"), F.lit(blocks).alias("blocks"))

    blocking_refs = (
        select_flagged_ids(
            _mark_purge_actions(TABLES[name], df, plans, limits).where(_is_retained()),
            field.name,
            blocks=True,
        )
        for name, df in tables.items()
        for field in TABLES[name].foreign_keys
        if field.parent.table == table.name and field.required and not field.cascades
    )
    by_id = stacked(
        [
            select_flagged_ids(
                tables[table.name].where(predicate), table.id, blocks=False
            ),
            *blocking_refs,
        ]
    ).groupBy("id")
    flags_df = by_id.agg(
        F.bool_or("blocks").alias("blocked"),
        F.bool_or(~F.col("blocks")).alias("requested"),
    )
    is_deletable = ~F.col("blocked")
    candidates_df, counts = checkpoint_with_metrics(
        flags_df.where("requested"),
        F.count_if(is_deletable).alias("granted"),
        F.count_if("blocked").alias("blocked"),
    )
    return _DeletePlan(candidates_df.where(is_deletable).select("id"), **counts)


def _mark_purge_actions(
    table: Table, df: DataFrame, plans: Mapping[str, _DeletePlan], limits: LookupLimits
) -> DataFrame:
    """Flag direct and cascading deletes in ``df``, and null out and count optional foreign keys to deleted rows."""
    marked_df = df.withColumns(
        {_DELETED: F.lit(False), _CASCADED: F.lit(False), _NULLED: F.lit(0)}
    )
    is_match = F.col(_HIT).isNotNull()
    actions = [(table.id, table.name, {_DELETED: is_match})]
    for field in table.foreign_keys:
        if field.cascades:
            actions.append(
                (
                    field.name,
                    field.parent.table,
                    {_CASCADED: F.col(_CASCADED) | is_match},
                )
            )
        elif not field.required:
            set_null = {
                field.name: F.when(~is_match, F.col(field.name)),
                _NULLED: F.col(_NULLED) + is_match.cast("int"),
            }
            actions.append((field.name, field.parent.table, set_null))
    for join_key, parent, updates in actions:
        if (plan := plans.get(parent)) and plan.granted:
            deleted_ids_df = plan.ids.select(
                F.col("id").alias(join_key), F.lit(True).alias(_HIT)
            )
            join_options = {
                "dimension_rows": plan.granted,
                "keys_like": df,
                "limits": limits,
            }
            marked_df = (
                lookup_join(
                    marked_df,
                    deleted_ids_df,
                    [join_key],
                    row_id=table.id,
                    **join_options,
                )
                .withColumns(updates)
                .drop(_HIT)
            )
    return marked_df


def _is_retained() -> Column:
    return ~(F.col(_DELETED) | F.col(_CASCADED))
