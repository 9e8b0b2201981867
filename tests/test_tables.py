from collections import Counter
from pathlib import Path

from millrace.tables import TABLES, ComputedValue

FIELDS = [field for table in TABLES.values() for field in table.fields]


def test_all_constraints_are_declared():
    assert Counter(field.check.kind for field in FIELDS if field.check) == {
        "bound": 15,
        "list": 11,
        "date_order": 5,
    }
    assert sum(len(table.foreign_keys) for table in TABLES.values()) == 16
    assert sum(len(table.unique) for table in TABLES.values()) == 9


def test_tables_are_in_foreign_key_dependency_order():
    order = list(TABLES)
    for table in TABLES.values():
        assert all(
            order.index(field.parent.table) < order.index(table.name)
            for field in table.foreign_keys
        )


def test_declared_schemas_match_sample_exports(spark, sample_plant):
    for name, table in TABLES.items():
        assert (
            dict(spark.read.parquet(str(Path(sample_plant, f"{name}.parquet"))).dtypes)
            == table.export_types
        )


def test_max_lengths_and_defaults_match_spec():
    assert {field.name: field.max_length for field in FIELDS if field.max_length} == (
        dict.fromkeys(
            ["company_code", "unit_of_measure", "machine_code", "employee_code"], 20
        )
        | dict.fromkeys(
            ["phone", "item_code", "po_number", "order_number", "shipment_number"], 30
        )
        | {
            "machine_type": 50,
            "tracking_number": 60,
            "country": 80,
            "full_name": 120,
            "address": 255,
        }
        | dict.fromkeys(
            [
                "contact_person",
                "warehouse_location",
                "machine_name",
                "manufacturer",
                "bay",
            ],
            100,
        )
        | dict.fromkeys(["certification", "defect_category", "carrier"], 100)
        | dict.fromkeys(["company_name", "email", "item_name"], 150)
        | dict.fromkeys(["notes", "remarks", "work_description"], 500)
    )
    zero_default_cols = "quantity_on_hand reorder_level unit_cost total_amount quantity_received actual_quantity is_anomaly "
    zero_default_cols += (
        "units_produced units_scrapped downtime_minutes defect_count maintenance_cost"
    )
    assert {
        (field.name, field.default) for field in FIELDS if field.default is not None
    } == {
        *((name, 0) for name in zero_default_cols.split()),
        *(
            (name, ComputedValue.NOW)
            for name in ("created_at", "reading_time", "inspection_date")
        ),
        ("is_active", 1),
        ("machine_status", "Operational"),
        ("order_status", "Pending"),
        ("order_status", "Scheduled"),
        ("priority", "Medium"),
        ("maintenance_status", "Scheduled"),
        ("shipment_status", "Preparing"),
    }


def test_check_constraints_match_spec():
    non_negative_cols = "quantity_on_hand unit_cost total_amount quantity_received unit_price actual_quantity "
    non_negative_cols += (
        "units_produced units_scrapped downtime_minutes defect_count maintenance_cost"
    )
    assert {field.check.condition(field.name) for field in FIELDS if field.check} == {
        *(f"{name} >= 0" for name in non_negative_cols.split()),
        *(
            f"{name} > 0"
            for name in ("quantity_ordered", "planned_quantity", "shipped_quantity")
        ),
        "quality_rating BETWEEN 0 AND 5",
        "expected_delivery_date >= order_date",
        "scheduled_end_date >= scheduled_start_date",
        "shift_end_time > shift_start_time",
        "end_time >= start_time",
        "estimated_arrival_date >= shipment_date",
        "item_category IN ('RawMaterial', 'Component', 'SubAssembly', 'FinishedGood', 'Consumable')",
        "machine_status IN ('Operational', 'Idle', 'UnderMaintenance', 'Decommissioned')",
        "work_shift IN ('Day', 'Evening', 'Night')",
        "order_status IN ('Pending', 'Approved', 'Shipped', 'PartiallyReceived', 'Received', 'Cancelled')",
        "order_status IN ('Scheduled', 'InProgress', 'Completed', 'OnHold', 'Cancelled')",
        "priority IN ('Low', 'Medium', 'High', 'Critical')",
        "inspection_type IN ('Incoming', 'InProcess', 'FinalInspection', 'Audit')",
        "inspection_result IN ('Pass', 'Fail', 'ReworkRequired')",
        "maintenance_type IN ('Preventive', 'Corrective', 'Predictive', 'Emergency')",
        "maintenance_status IN ('Scheduled', 'InProgress', 'Completed', 'Cancelled')",
        "shipment_status IN ('Preparing', 'InTransit', 'Delivered', 'Delayed', 'Cancelled')",
    }


def test_nullable_columns_match_spec():
    assert {
        name: " ".join(f.name for f in table.fields[1:] if not f.required)
        for name, table in TABLES.items()
    } == {
        "companies": "company_role contact_person email phone country address quality_rating",
        "inventory_items": "primary_supplier_id warehouse_location",
        "machines": "manufacturer installation_date bay",
        "operators": "certification hire_date",
        "purchase_orders": "expected_delivery_date",
        "purchase_order_lines": "",
        "production_orders": "customer_id",
        "sensor_readings": "temperature vibration pressure rpm power_kw",
        "production_logs": "notes",
        "quality_inspections": "defect_category remarks",
        "maintenance_logs": "operator_id end_time work_description",
        "shipments": "estimated_arrival_date actual_arrival_date carrier tracking_number",
    }
