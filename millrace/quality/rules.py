"""Declared row-level validation rules, expressed as predicates over an export's values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.tables import ComputedValue, Table, UniqueConstraint


class RowRule(NamedTuple):
    """A row-level rule. The SQL predicate ``broken`` is true for a violation, and null if a value it needs is missing."""

    column: str
    kind: str
    broken: str


def required_rules(table: Table) -> list[RowRule]:
    return [
        RowRule(f.name, "required", f"{f.name} IS NULL")
        for f in table.fields
        if f.required
    ]


def length_rules(table: Table) -> list[RowRule]:
    """Return the table's maximum-length rules. Lengths are counted in Unicode code points."""
    return [
        RowRule(f.name, "length", f"length({f.name}) > {f.max_length}")
        for f in table.fields
        if f.max_length
    ]


def check_rules(table: Table) -> list[RowRule]:
    return [
        RowRule(f.name, f.check.kind, f"NOT ({f.check.condition(f.name)})")
        for f in table.fields
        if f.check
    ]


def default_rules(table: Table) -> list[RowRule]:
    """Return rules that flag nulls in columns with a default. Each rule's ``kind`` is the default as a string."""
    return [
        RowRule(
            f.name,
            "now" if f.default is ComputedValue.NOW else str(f.default),
            f"{f.name} IS NULL",
        )
        for f in table.fields
        if f.default is not None
    ]


def in_rule_scope(rule: UniqueConstraint) -> Column:
    """Return a predicate for the rows covered by a unique constraint, which may be limited to one company role."""
    return F.col("company_role").eqNullSafe(rule.role) if rule.role else F.lit(True)
