import csv
import gzip
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.cleaning.single_tables import etl_companies, etl_purchase_orders
from millrace.sources import scratch
from millrace.sources.classic_layout import SUPPLIER_ID_OFFSET, import_classic
from millrace.sources.csv import ExportError, read_csv, read_csv_text, write_csv
from millrace.sources.exports import open_export
from millrace.sources.merge_table import ChangeSet, MergeTable
from millrace.sources.store import TableStore
from millrace.tables import PRODUCTION_LOGS, PURCHASE_ORDER_LINES, TABLES
from tests.support import (
    assert_dataframes_equal,
    collect_by_key,
    configured,
    frame,
    query,
)

# Synthetic notes covering edge cases that commonly split or merge CSV rows.
NOTES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "ends in \\",
    '\\"',
    "two\nlines",
    "old\r\nlines",
    "lone\rreturn",
    "\n",
    " pad ",
]
NOTES += ["#hash", "nul\0", "größe ⚠ 😀", "x" * 50_000]

ORDER_LINE_HEADER = list(PURCHASE_ORDER_LINES.export_types)

# File names and headers of the classic-layout tables that contain no supplier IDs.
CLASSIC_FILES = {
    "machines": """Machines.csv
        MachineID MachineCode MachineName MachineType Manufacturer InstallationDate Status Location CreatedAt""",
    "operators": "Operators.csv OperatorID EmployeeCode FullName Shift Certification HireDate IsActive CreatedAt",
    "purchase_order_lines": """PurchaseOrderLines.csv
        PurchaseOrderLineID PurchaseOrderID ItemID QuantityOrdered QuantityReceived UnitPrice""",
    "production_orders": """ProductionOrders.csv
        ProductionOrderID ProductionOrderNumber ItemID CustomerID PlannedQuantity ActualQuantity
        ScheduledStartDate ScheduledEndDate Status Priority CreatedAt""",
    "sensor_readings": """MachineSensorData.csv
        SensorReadingID MachineID ReadingTimestamp Temperature Vibration Pressure RPM PowerConsumptionKW IsAnomaly""",
    "production_logs": """ProductionLogs.csv
        ProductionLogID ProductionOrderID MachineID OperatorID LogDate ShiftStartTime ShiftEndTime
        UnitsProduced UnitsScrapped DowntimeMinutes Notes""",
    "quality_inspections": """QualityInspections.csv
        InspectionID ProductionOrderID InspectorOperatorID InspectionDate InspectionType Result
        DefectCategory DefectCount Remarks""",
    "maintenance_logs": """MaintenanceLogs.csv
        MaintenanceLogID MachineID OperatorID MaintenanceType StartTime EndTime DescriptionOfWork Cost Status""",
    "shipments": """Shipments.csv
        ShipmentID ShipmentNumber ProductionOrderID CustomerID ShippedQuantity ShipmentDate
        EstimatedArrivalDate ActualArrivalDate Carrier TrackingNumber Status""",
}


def write_file(path: Path, rows, line_end="\n", encoding="utf-8") -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_read_csv_preserves_free_text_across_multiple_files(
    spark, tmp_path, line_end, encoding
):
    rows = [(row_id, note, note) for row_id, note in enumerate(NOTES)]
    for part in range(3):
        write_file(
            tmp_path / f"{part}.csv",
            [("id", "inner", "last"), *rows[part::3]],
            line_end,
            encoding,
        )
    assert (
        sorted(
            read_csv(
                spark, str(tmp_path), {"id": "int", "inner": "string", "last": "string"}
            ).collect()
        )
        == rows
    )


def test_csv_write_read_round_trip(spark, awkward_plant, tmp_path):
    logs_df = open_export(spark, awkward_plant, PRODUCTION_LOGS).rows
    write_csv(logs_df.repartition(3), str(tmp_path / "production_logs.csv"))
    expected_df = logs_df.withColumn("notes", F.nullif("notes", F.lit("")))
    assert_dataframes_equal(
        open_export(spark, str(tmp_path), PRODUCTION_LOGS).rows, expected_df
    )


def test_unparseable_values_become_null_without_dropping_rows(spark, tmp_path):
    types = {
        "n": "int",
        "amount": "decimal(6,3)",
        "day": "date",
        "at": "timestamp_ntz",
        "word": "string",
    }
    rows = [
        ("word", "extra", "at", "day", "amount", "n"),
        ("ok", "", "2025-03-09 02:30:00.123", "2025-01-31", " 1.250 ", "12.0"),
        ("NA", "", "noon", "2025-02-30", "1000", "12.5"),
        ("", "", "2025", "2025", "NaN", "99999999999"),
    ]
    actual = read_csv(spark, write_file(tmp_path / "a.csv", rows), types).collect()
    assert actual[0] == (
        12,
        Decimal("1.25"),
        date(2025, 1, 31),
        datetime(2025, 3, 9, 2, 30, 0, 123_000),
        "ok",
    )
    assert actual[1:] == [(None,) * 5] * 2


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_export_without_string_columns_is_split_into_partitions(
    spark, tmp_path, line_end
):
    lines = [(n, n % 7, None, Decimal("1.5"), None, Decimal(n), n) for n in range(2000)]
    write_file(
        tmp_path / "purchase_order_lines.csv",
        [ORDER_LINE_HEADER, *lines],
        line_end,
        "utf-8-sig",
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = open_export(spark, str(tmp_path), PURCHASE_ORDER_LINES).rows
        assert sorted(df.collect()) == lines
        assert df.select(F.spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("table", TABLES.values(), ids=TABLES)
def test_line_break_in_non_string_column_preserves_row(spark, tmp_path, table):
    # The values are synthetic and deliberately malformed.
    corrupt_col = next(
        field.name for field in table.fields[1:] if field.type != "string"
    )
    for row_id, value in enumerate(["1\n2", "1\r2", "4,2"]):
        row = dict.fromkeys(table.export_types) | {
            table.id: row_id,
            corrupt_col: value,
            "export_seq": row_id,
        }
        write_file(
            tmp_path / f"{table.name}.csv" / f"{row_id}.csv", [row, row.values()]
        )
    df = open_export(spark, str(tmp_path), table).values.select(
        table.id, corrupt_col, "export_seq"
    )
    assert sorted(df.collect()) == [(0, None, 0), (1, None, 1), (2, None, 2)]


@pytest.mark.parametrize("line_ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_read_csv_handles_mixed_line_endings_across_files(spark, tmp_path, line_ends):
    rows = [
        (row_id, note, note)
        for row_id, note in enumerate(note for note in NOTES for _ in line_ends)
    ]
    for row in rows:
        write_file(
            tmp_path / f"[{row[0]:02}] {{a}}*.csv",
            [("id", "inner", "last"), row],
            line_ends[row[0] % 2],
        )
    assert (
        sorted(
            read_csv(
                spark, str(tmp_path), {"id": "int", "inner": "string", "last": "string"}
            ).collect()
        )
        == rows
    )


def test_read_csv_handles_gzip_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id\n1\n"))
    assert read_csv(spark, str(tmp_path), {"id": "int"}).collect() == [(1,)]


@pytest.mark.parametrize(
    "files",
    [
        {},
        {"a.csv": ""},
        {"a.csv": "\n"},
        {"a.csv": "id\n1\n", "b.csv": ""},
        {"a.csv": "other\n1\n"},
    ],
)
def test_read_csv_rejects_missing_empty_or_wrong_schema_input(spark, tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    with pytest.raises(ExportError):
        read_csv(spark, str(tmp_path), {"id": "int"})


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", [("x", "y"), (1, 2)])
    write_file(tmp_path / "b.csv", [("y", "x"), (2, 1)])
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"x": "int", "y": "int"}).collect()


def test_missing_position_column_falls_back_to_file_order(spark, tmp_path):
    write_file(tmp_path / "a 1+1 50%.csv", [("word",), ("first",), ("second",)])
    write_file(tmp_path / "b é.csv", [("word",), ("third" * 999,), ("fourth",)])
    df = read_csv_text(spark, str(tmp_path), position="at").orderBy(
        F.col("at").cast("bigint")
    )
    assert [row.word[:6] for row in df.collect()] == [
        "first",
        "second",
        "thirdt",
        "fourth",
    ]


def test_import_classic_converts_to_raw_exports(spark, tmp_path):
    # Synthetic companies; a customer and a supplier share ID 1.
    def build_company_header(role, *extra_cols):
        contact_cols = ("ContactPerson", "Email", "Phone", "Country", "Address")
        return [
            f"{role}ID",
            f"{role}Code",
            f"{role}Name",
            *contact_cols,
            *extra_cols,
            "IsActive",
            "CreatedAt",
        ]

    empty_contact = [""] * 5
    classic_dir = tmp_path / "classic"
    raw_dir = str(tmp_path / "raw")
    customers = [
        (1, "C1", name, *empty_contact, 1, "2024-01-01")
        for name in ("First, Ltd", "Second")
    ]
    write_file(
        classic_dir / "Customers.csv", [build_company_header("Customer"), *customers]
    )
    suppliers = [(1, "S1", "Steel", *empty_contact, 4.5, 0, "")]
    write_file(
        classic_dir / "Suppliers.csv",
        [build_company_header("Supplier", "QualityRating"), *suppliers],
    )
    header = "PurchaseOrderID PONumber SupplierID OrderDate ExpectedDeliveryDate Status TotalAmount CreatedAt"
    orders = [(7, "P7", 1, "2025-12-01", "2025-12-30", "Shipped", 9.5, "")]
    write_file(classic_dir / "PurchaseOrders.csv", [header.split(), *orders])

    assert import_classic(spark, str(classic_dir), raw_dir) == [
        "companies",
        "purchase_orders",
    ]
    companies = collect_by_key(
        etl_companies(spark, raw_dir).select(
            "company_id", "company_name", "quality_rating"
        ),
        "company_id",
    )
    supplier_id = SUPPLIER_ID_OFFSET + 1
    assert companies == {
        1: (1, "First, Ltd", None),
        supplier_id: (supplier_id, "Steel", 4.5),
    }
    order = etl_purchase_orders(spark, raw_dir).first()
    assert (order.supplier_id, order.order_status, order.supplier_delay_days) == (
        supplier_id,
        "Shipped",
        2,
    )


def test_import_classic_preserves_all_columns(spark, awkward_plant, tmp_path):
    classic_dir = tmp_path / "classic"
    raw_dir = str(tmp_path / "raw")
    export_queries = {
        name: f"SELECT * EXCLUDE (export_seq) FROM {name}" for name in CLASSIC_FILES
    }
    for name, layout in CLASSIC_FILES.items():
        file_name, *header = layout.split()
        rows = [
            row.values()
            for row in query(awkward_plant, export_queries[name]).to_pylist()
        ]
        write_file(classic_dir / file_name, [header, *rows])

    def count_normalized_rows(folder, name):
        rows = query(folder, export_queries[name]).to_pylist()
        return Counter(
            tuple(None if value == "" else value for value in row.values())
            for row in rows
        )

    assert import_classic(spark, str(classic_dir), raw_dir) == list(CLASSIC_FILES)
    for name in CLASSIC_FILES:
        assert count_normalized_rows(raw_dir, name) == count_normalized_rows(
            awkward_plant, name
        )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first_version_df = store.write("t", spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "t",
            spark.range(0, 99, 1, 4).where(
                F.assert_true(F.col("id") < 90, "stopped").isNull()
            ),
        )
    assert store.read("t").count() == 5

    store.write("t", spark.range(2))
    assert (first_version_df.count(), store.read("t").count()) == (5, 2)
    assert store.versions("t").superseded()[0] == store.versions("t").path(1)
    store.clear("t")
    assert store.read("t").dtypes == [("id", "bigint")] and store.read("t").isEmpty()


def test_publishing_version_twice_raises(spark, tmp_path):
    draft = TableStore(spark, str(tmp_path)).draft("t", spark.range(1))
    draft.publish()
    with pytest.raises(FileExistsError):
        draft.publish()


def test_merge_table_matches_reference_dict_across_commits_and_compaction(
    spark, tmp_path
):
    schema = "k bigint, v string"
    table, expected = MergeTable(spark, str(tmp_path), ["k"], schema, max_parts=2), {}
    large_key = 2**62
    for step, (upserts, deletes) in enumerate(
        [
            ([1, 2, -large_key, large_key], []),
            ([2, 3], [1]),
            ([], []),
            ([1], [large_key]),
            ([2], [3]),
        ],
        1,
    ):
        removed_df = table.near(
            frame(spark, [(key,) for key in (*upserts, *deletes)], "k bigint")
        )
        added = {key: f"step {step}" for key in upserts}
        table.commit(
            ChangeSet.of(frame(spark, added.items(), schema), removed_df), bookmark=step
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | added
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert table.bookmark() == step

    commits = table.commits_after(0)
    assert len(commits) == 5 < len(table.versions.published())
    last_changes_df = table.changes(commits[-1]).signed
    assert sorted(last_changes_df.collect()) == [
        (2, "step 2", -1),
        (2, "step 5", 1),
        (3, "step 2", -1),
    ]
    table.compact()
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.versions.superseded()) == len(table.versions.written()) - 1


def test_merge_table_prunes_partitions_and_respects_max_parts(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), ["id"], "id bigint", span=1000, max_parts=3
    )
    table.commit(ChangeSet.of(spark.range(20_000), spark.range(0)))
    matched_df = table.near(
        frame(spark, [(5,), (7_500,), (19_999,), (90_000,)], "id bigint")
    )
    assert {Path(file).parts[-3] for file in matched_df.inputFiles()} == {
        "key_range=0",
        "key_range=7",
        "key_range=19",
    }
    assert sorted(matched_df.collect()) == [(5,), (7_500,), (19_999,)]

    for step in range(7):
        table.commit(
            ChangeSet.of(
                spark.range(20_000 + step, 20_001 + step), spark.range(step, step + 1)
            )
        )
        assert all(
            len({version for version, _ in parts}) <= 3
            for parts in table.partitions().values()
        )
    assert all(
        table.partitions()[partition_id] == [(1, 1)] for partition_id in range(1, 20)
    )
    assert_dataframes_equal(table.read(), spark.range(7, 20_007))
    with pytest.raises(ValueError, match="partitions of 1000"):
        MergeTable(spark, str(tmp_path), ["id"], "id bigint").read()


def test_checkpoints_and_scratch_data_use_checkpoint_folder(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    assert scratch.checkpoint_with_count(spark.range(3))[1] == 3
    assert len(set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints) == 1
    assert (
        Path(scratch.new_scratch_folder(spark, "any").removeprefix("file:")).parent
        == checkpoint_dir
    )


def test_checkpoint_folder_is_read_from_cluster_config():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert (
        [scratch.get_checkpoint_folder(session)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )


def test_cluster_without_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stored_and_scratch_tables_are_smaller_than_default_parquet(spark, tmp_path):
    def get_size_bytes(df):
        return sum(
            Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
        )

    text_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "string(id) AS id", "string(hash(id)) AS value"
    )
    text_df.write.parquet(str(tmp_path / "plain"))
    for df in (
        scratch.checkpoint_to_parquet(text_df, "text"),
        TableStore(spark, str(tmp_path)).write("t", text_df),
    ):
        assert get_size_bytes(df) < 0.7 * get_size_bytes(
            spark.read.parquet(str(tmp_path / "plain"))
        )
        assert_dataframes_equal(df, text_df)
