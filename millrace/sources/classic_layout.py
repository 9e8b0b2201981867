"""Import exports that use the classic SQL Server plant database layout.

The classic layout has CamelCase names, no sequence column, and separate customer and supplier tables
with overlapping ids. The import produces standard raw exports that any job can read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.frames import stacked
from millrace.session import run_concurrently
from millrace.sources.csv import ExportError, read_csv_text
from millrace.sources.exports import Export
from millrace.sources.files import Folder
from millrace.tables import (
    COMPANIES,
    CUSTOMER,
    SEQUENCE_COLUMN,
    SUPPLIER,
    TABLES,
    Field,
    Table,
)

# Classic ids are 32-bit, so supplier ids shifted by this offset cannot collide with customer ids.
SUPPLIER_ID_OFFSET = 10_000_000_000

# Classic names that cannot be derived by converting our names to CamelCase.
CLASSIC_TABLES = {"sensor_readings": "MachineSensorData"}
CLASSIC_COLUMNS = {
    "order_status": "Status",
    "order_line_id": "PurchaseOrderLineID",
    "machine_status": "Status",
    "bay": "Location",
    "work_shift": "Shift",
    "order_number": "ProductionOrderNumber",
    "reading_id": "SensorReadingID",
    "reading_time": "ReadingTimestamp",
    "power_kw": "PowerConsumptionKW",
    "inspector_id": "InspectorOperatorID",
    "inspection_result": "Result",
    "work_description": "DescriptionOfWork",
    "maintenance_cost": "Cost",
    "maintenance_status": "Status",
    "shipment_status": "Status",
}


def import_classic(
    spark: SparkSession, classic_folder: str, raw_folder: str
) -> list[str]:
    """Write a Parquet export for each table in ``classic_folder`` and return the imported table names.

    Values are preserved, except that ``SUPPLIER_ID_OFFSET`` is added to supplier ids.
    """
    folder = Folder(spark, classic_folder)

    def import_table(table: Table) -> str | None:
        source_dfs = [
            _read_classic_csv(spark, f"{folder.path}/{file_name}", table, role)
            for file_name, role in _get_source_files(table)
            if folder.exists(file_name)
        ]
        if not source_dfs:
            return None
        stacked(source_dfs).write.parquet(f"{raw_folder}/{table.name}.parquet")
        return table.name

    imported_tables = [
        name for name in run_concurrently(spark, import_table, TABLES.values()) if name
    ]
    if not imported_tables:
        raise ExportError(f"{folder.path} holds no table in the classic layout")
    return imported_tables


def _get_source_files(table: Table) -> list[tuple[str, str | None]]:
    if table is COMPANIES:
        return [(f"{role}s.csv", role) for role in (CUSTOMER, SUPPLIER)]
    return [
        (
            CLASSIC_TABLES.get(table.name, table.name.title().replace("_", ""))
            + ".csv",
            None,
        )
    ]


def _read_classic_csv(
    spark: SparkSession, path: str, table: Table, role: str | None
) -> DataFrame:
    raw_df = read_csv_text(spark, path, position=SEQUENCE_COLUMN)
    column_lookup = {name.lower(): name for name in raw_df.columns}

    def get_source_column(field: Field) -> Column:
        if field.name == "company_role":
            return F.lit(role)
        if field.role not in (None, role):
            return F.lit(None).cast("string")
        classic_name = CLASSIC_COLUMNS.get(
            field.name, field.name.replace("company", role or "").replace("_", "")
        )
        if classic_name.lower() not in column_lookup:
            raise ExportError(f"{path} has no column for {field.name}")
        return F.col(column_lookup[classic_name.lower()])

    renamed_df = raw_df.select(
        *(get_source_column(field).alias(field.name) for field in table.fields),
        SEQUENCE_COLUMN,
    )
    df = Export(table, renamed_df, is_text=True).rows
    supplier_id_columns = [
        field.name for field in table.foreign_keys if field.parent.role == SUPPLIER
    ]
    for name in [table.id] if role == SUPPLIER else supplier_id_columns:
        df = df.withColumn(name, F.col(name) + SUPPLIER_ID_OFFSET)
    return df
