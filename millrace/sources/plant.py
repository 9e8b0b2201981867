"""Plant data sources for reports, providing typed tables deduplicated by id."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.versions import DuplicateKeyFilter, first_versions
from millrace.sources.exports import Export, open_export, parse_field
from millrace.sources.scratch import checkpoint_to_parquet
from millrace.tables import CUSTOMER, SEQUENCE_COLUMN, SUPPLIER, TABLES, Table


class Plant(ABC):
    """A source of plant records. Reports run unchanged on raw exports and on the warehouse."""

    def records(self, table: str, *columns: Column | str) -> DataFrame:
        """Return one row per id in ``table``, with the id column followed by ``columns``.

        A column may be any named row-level expression. Reducing long text to a flag here, rather
        than downstream, keeps the text out of the deduplication shuffle.
        """
        return self._records(TABLES[table], columns)

    def wide_records(self, table: str, *columns: Column | str) -> DataFrame:
        """Like :meth:`records`, but for projections wide enough to justify an initial id-only scan."""
        return self.records(table, *columns)

    @abstractmethod
    def rows(self, table: str) -> DataFrame:
        """Return the typed rows of ``table`` without deduplicating, avoiding a shuffle when duplicates are harmless."""

    def summable(
        self, build_measures: Callable[[Plant], DataFrame], *keys: str
    ) -> DataFrame:
        """Return the rows from ``build_measures``, for reports that only sum non-key columns by a subset of ``keys``.

        Subclasses may return the rows pre-aggregated by ``keys`` instead.
        """
        return build_measures(self)

    def customers(self, *columns: Column | str) -> DataFrame:
        """Return ``customer_id``, ``customer_name`` and ``columns`` for each customer."""
        return self._companies(CUSTOMER, "customer", columns)

    def suppliers(self, *columns: Column | str) -> DataFrame:
        """Return ``supplier_id``, ``supplier_name`` and ``columns`` for each supplier."""
        return self._companies(SUPPLIER, "supplier", columns)

    def _companies(
        self, role: str, prefix: str, columns: tuple[Column | str, ...]
    ) -> DataFrame:
        name_column = F.col("company_name").alias(f"{prefix}_name")
        companies_df = self.records("companies", "company_role", name_column, *columns)
        filtered_df = companies_df.where(F.col("company_role") == role).drop(
            "company_role"
        )
        return filtered_df.withColumnRenamed("company_id", f"{prefix}_id")

    @abstractmethod
    def _records(
        self, table: Table, columns: tuple[Column | str, ...]
    ) -> DataFrame: ...


class ExportedPlant(Plant):
    """A source backed by raw exports. Deduplication keeps the first exported row per id, before any filtering."""

    def __init__(self, spark: SparkSession, raw_folder: str):
        self.spark = spark
        self.raw_folder = raw_folder

    def rows(self, table: str) -> DataFrame:
        return self._typed(open_export(self.spark, self.raw_folder, TABLES[table]))

    def wide_records(self, table: str, *columns: Column | str) -> DataFrame:
        export = open_export(self.spark, self.raw_folder, TABLES[table])
        key = TABLES[table].id
        df = self._typed(export.parsed_once()).select(key, *columns, SEQUENCE_COLUMN)
        unique_df, duplicates_df = DuplicateKeyFilter(df, key).split(df)
        return unique_df.unionByName(first_versions(duplicates_df, key)).drop(
            SEQUENCE_COLUMN
        )

    @staticmethod
    def _typed(export: Export) -> DataFrame:
        parsed_columns = {
            field.name: parse_field(field)
            for field in export.table.fields
            if field.hand_typed
        }
        return (
            export.rows.withColumns(parsed_columns) if parsed_columns else export.rows
        )

    def _records(self, table: Table, columns: tuple[Column | str, ...]) -> DataFrame:
        return first_versions(
            self.rows(table.name).select(table.id, *columns, SEQUENCE_COLUMN), table.id
        ).drop(SEQUENCE_COLUMN)


class StoredPlant(Plant):
    """A source backed by already deduplicated tables, so reads need no shuffle.

    Cleaning fills missing foreign keys with 0. These are converted back to null unless the parent table has
    id 0, so that reports never rank a nonexistent machine or customer. All other imputed values are kept.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)
        self._results: dict[Hashable, Future] = {}

    def rows(self, table: str) -> DataFrame:
        fields = TABLES[table].fields
        numeric_columns = {
            f.name: F.col(f.name).cast("double")
            for f in fields
            if f.hand_typed and not f.is_time
        }
        nullable_foreign_keys = {
            f.name: F.nullifzero(f.name)
            for f in fields
            if f.parent and not self._has_zero(f.parent.table)
        }
        return self.tables[table].withColumns(numeric_columns | nullable_foreign_keys)

    def _records(self, table: Table, columns: tuple[Column | str, ...]) -> DataFrame:
        return self.rows(table.name).select(table.id, *columns)

    def _has_zero(self, table: str) -> bool:
        df = self.tables.get(table)
        return df is not None and self._once(
            table, lambda: not df.where(F.col(TABLES[table].id) == 0).isEmpty()
        )

    def _once(self, cache_key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the result of ``compute``, memoized by ``cache_key``. The first thread runs it while others wait."""
        future: Future = Future()
        if self._results.setdefault(cache_key, future) is future:
            try:
                future.set_result(compute())
            except Exception as exc:
                future.set_exception(exc)
        return self._results[cache_key].result()


class SharedPlant(StoredPlant):
    """A stored source that shares pre-aggregated subtotals across reports to avoid repeated fact table scans."""

    def summable(
        self, build_measures: Callable[[Plant], DataFrame], *keys: str
    ) -> DataFrame:
        def compute_subtotals() -> DataFrame:
            df = build_measures(self)
            sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
            return checkpoint_to_parquet(df.groupBy(*keys).agg(*sums), "subtotals")

        return self._once((build_measures, keys), compute_subtotals)


Source = Plant | str


def open_plant(spark: SparkSession, source: Source) -> Plant:
    """Return ``source`` if it is a :class:`Plant`; otherwise open it as a folder of raw exports."""
    return source if isinstance(source, Plant) else ExportedPlant(spark, source)
