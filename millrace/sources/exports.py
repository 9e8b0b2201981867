"""Raw exports: one Parquet or CSV file, or folder of files, for each plant table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import (
    parse_exported_value,
    parse_number,
    parse_timestamp,
    null_if_missing,
)
from millrace.sources.csv import ExportError, read_csv_text
from millrace.sources.files import Folder
from millrace.sources.scratch import checkpoint_to_parquet
from millrace.tables import SEQUENCE_COLUMN, TEXT, Field, Table


@dataclass(frozen=True)
class Export:
    """The raw export of one table, including duplicates and invalid values.

    ``delivered`` holds the unmodified source columns: typed for Parquet, all strings for CSV.
    """

    table: Table
    delivered: DataFrame
    is_text: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows cast to the export schema. String columns, including manually entered ones, are unchanged."""
        if not self.is_text:
            return self.delivered
        column_types = self.table.export_types.items()
        return self.delivered.withColumns(
            {
                name: parse_exported_value(name, dtype)
                for name, dtype in column_types
                if dtype != TEXT
            }
        )

    @property
    def values(self) -> DataFrame:
        """The rows with manually entered fields parsed and missing or unparseable values set to null."""
        columns = (parse_field(field).alias(field.name) for field in self.table.fields)
        return self.rows.select(*columns, SEQUENCE_COLUMN)

    def parsed_once(self) -> Export:
        """Return an export suited to repeated scans. CSV input is checkpointed to Parquet, still as strings."""
        return (
            replace(
                self, delivered=checkpoint_to_parquet(self.delivered, self.table.name)
            )
            if self.is_text
            else self
        )

    def is_missing(self, field: Field) -> Column:
        """Return a predicate on ``delivered`` that is true if the field is null or a missing-value marker."""
        is_string = self.is_text or field.export_type == TEXT
        return (
            null_if_missing(field.name) if is_string else F.col(field.name)
        ).isNull()

    def is_unusable(self, field: Field) -> Column:
        """Return a predicate on ``delivered`` that is true if the field is missing or cannot be parsed as its type."""
        if self.is_text and field.export_type != TEXT:
            return parse_exported_value(field.name, field.type).isNull()
        return parse_field(field).isNull()


def parse_field(field: Field) -> Column:
    """Parse an export field, returning null if missing or unparseable. Manually entered numbers become doubles."""
    if field.hand_typed:
        return (
            parse_timestamp(field.name).cast(field.type)
            if field.is_time
            else parse_number(field.name)
        )
    return null_if_missing(field.name) if field.type == TEXT else F.col(field.name)


def open_export(spark: SparkSession, raw_folder: str, table: Table) -> Export:
    """Open ``<table>.parquet`` in ``raw_folder``, falling back to ``<table>.csv``.

    If the CSV files have no sequence column, rows are numbered by file name, then line.
    """
    folder = Folder(spark, raw_folder)
    parquet_name = f"{table.name}.parquet"
    csv_name = f"{table.name}.csv"
    if folder.exists(parquet_name):
        return Export(
            table,
            spark.read.schema(table.export_schema).parquet(
                f"{folder.path}/{parquet_name}"
            ),
        )
    if folder.exists(csv_name):
        raw_df = read_csv_text(
            spark,
            f"{folder.path}/{csv_name}",
            list(table.export_types),
            SEQUENCE_COLUMN,
        )
        return Export(table, raw_df, is_text=True)
    raise ExportError(f"{folder.path} holds neither {parquet_name} nor {csv_name}")
