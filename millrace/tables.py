"""Definitions of the twelve plant tables: schemas, imputation rules and warehouse constraints.

Cleaning, the data-quality reports and both warehouse loads are driven by these declarations,
so a new column or rule is added here and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum

# Default as-of date for computing ages and delays.
SNAPSHOT_DATE = date(2026, 1, 1)

# A row's position in its export. Deduplication keeps the row with the lowest position per id.
SEQUENCE_COLUMN = "export_seq"

# Partition column for time-series tables, in yyyyMM format (e.g. 202503).
MONTH_COLUMN = "record_month"

CUSTOMER = "Customer"
SUPPLIER = "Supplier"
SENSOR_MEASURES = ("temperature", "vibration", "pressure", "rpm", "power_kw")

# Business groupings of the allowed values declared below.
OPEN_PURCHASE_STATUSES = ("Pending", "Approved", "Shipped", "PartiallyReceived")
OPEN_PRODUCTION_STATUSES = ("Scheduled", "InProgress", "OnHold")
FAILED_INSPECTION_RESULTS = ("Fail", "ReworkRequired")
UNPLANNED_MAINTENANCE_TYPES = ("Corrective", "Emergency")

TEXT = "string"
INT = "int"
ID = "bigint"
DATE = "date"
TIME = "timestamp_ntz"
QUANTITY = "decimal(14,3)"


class ComputedValue(Enum):
    """Fill and default values that are computed at runtime."""

    MEDIAN = "the median of the column"
    NOW = "the start of the snapshot day"


@dataclass(frozen=True)
class Check:
    """A CHECK constraint, as a SQL template with ``{}`` for the column name. Nulls pass."""

    kind: str
    template: str

    def condition(self, column: str) -> str:
        return self.template.format(column)


def bound(comparison: str) -> Check:
    return Check("bound", "{} " + comparison)


def one_of(*values: str) -> Check:
    return Check("list", "{} IN (" + ", ".join(f"'{value}'" for value in values) + ")")


def date_order(comparison: str) -> Check:
    return Check("date_order", "{} " + comparison)


@dataclass(frozen=True)
class ForeignKey:
    """The table that a foreign key references and, for companies, the required role."""

    table: str
    role: str | None = None


@dataclass(frozen=True)
class UniqueConstraint:
    """A unique constraint on one or more columns, optionally scoped to one company role."""

    name: str
    columns: tuple[str, ...]
    role: str | None = None


def unique(column: str, role: str | None = None) -> UniqueConstraint:
    return UniqueConstraint(column, (column,), role)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``type`` is the warehouse type; a ``hand_typed`` column is exported as free text instead.
    ``fill`` is the value that cleaning imputes when 'Unknown' or 0 would be wrong, whereas
    ``default`` replaces missing values in the checked warehouse load. A column with a ``role``
    only applies to companies with that role. If ``cascades`` is set, purging the referenced
    ``parent`` row also deletes the child row.
    """

    name: str
    type: str
    hand_typed: bool = False
    flag: bool = False
    role: str | None = None
    fill: str | ComputedValue | None = None
    required: bool = False
    max_length: int | None = None
    default: str | int | ComputedValue | None = None
    check: Check | None = None
    parent: ForeignKey | None = None
    cascades: bool = False

    @property
    def export_type(self) -> str:
        return TEXT if self.hand_typed else self.type

    @property
    def is_time(self) -> bool:
        return self.type in (DATE, TIME)


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key.

    In the warehouse it is partitioned by the month of ``dated_by``, and its files are sorted by ``sorted_by``.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[UniqueConstraint, ...] = ()
    sorted_by: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def key_columns(self) -> list[str]:
        """The primary key and the columns used by foreign key and unique constraints."""
        key_names = {
            self.id,
            "company_role",
            *(name for constraint in self.unique for name in constraint.columns),
        }
        return [
            field.name
            for field in self.fields
            if field.parent or field.name in key_names
        ]

    @property
    def export_types(self) -> dict[str, str]:
        return {field.name: field.export_type for field in self.fields} | {
            SEQUENCE_COLUMN: ID
        }

    @property
    def export_schema(self) -> str:
        return ", ".join(f"{name} {type_}" for name, type_ in self.export_types.items())

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _amount_field(name: str, type_: str) -> Field:
    return Field(name, type_, required=True, default=0, check=bound(">= 0"))


def _status_field(name: str, *values: str) -> Field:
    return Field(name, TEXT, required=True, default=values[0], check=one_of(*values))


def _required_text(name: str, max_length: int) -> Field:
    return Field(name, TEXT, required=True, max_length=max_length)


def _required_key(name: str, table: str, role: str | None = None) -> Field:
    return Field(name, ID, required=True, parent=ForeignKey(table, role))


def _cascading_key(name: str, table: str) -> Field:
    return Field(name, ID, required=True, parent=ForeignKey(table), cascades=True)


def _timestamp_field(name: str, hand_typed: bool = False) -> Field:
    return Field(
        name, TIME, hand_typed=hand_typed, required=True, default=ComputedValue.NOW
    )


_IS_ACTIVE = Field(
    "is_active", INT, hand_typed=True, flag=True, required=True, default=1
)

COMPANIES = Table(
    "companies",
    (
        Field("company_id", ID),
        Field("company_role", TEXT),
        _required_text("company_code", 20),
        _required_text("company_name", 150),
        Field("contact_person", TEXT, max_length=100),
        Field("email", TEXT, max_length=150, fill="unknown@unknown.com"),
        Field("phone", TEXT, max_length=30),
        Field("country", TEXT, max_length=80),
        Field("address", TEXT, max_length=255),
        Field(
            "quality_rating",
            "decimal(3,2)",
            hand_typed=True,
            role=SUPPLIER,
            fill=ComputedValue.MEDIAN,
            check=bound("BETWEEN 0 AND 5"),
        ),
        _IS_ACTIVE,
        _timestamp_field("created_at", hand_typed=True),
    ),
    unique=(unique("company_code"), unique("email", CUSTOMER)),
)

INVENTORY_ITEMS = Table(
    "inventory_items",
    (
        Field("item_id", ID),
        _required_text("item_code", 30),
        _required_text("item_name", 150),
        Field(
            "item_category",
            TEXT,
            required=True,
            check=one_of(
                "RawMaterial", "Component", "SubAssembly", "FinishedGood", "Consumable"
            ),
        ),
        _required_text("unit_of_measure", 20),
        _amount_field("quantity_on_hand", QUANTITY),
        Field("reorder_level", QUANTITY, required=True, default=0),
        Field(
            "unit_cost",
            "decimal(14,2)",
            fill=ComputedValue.MEDIAN,
            required=True,
            default=0,
            check=bound(">= 0"),
        ),
        Field("primary_supplier_id", ID, parent=ForeignKey("companies", SUPPLIER)),
        Field("warehouse_location", TEXT, max_length=100, fill="Unassigned"),
        _timestamp_field("created_at"),
    ),
    unique=(unique("item_code"),),
)

MACHINES = Table(
    "machines",
    (
        Field("machine_id", ID),
        _required_text("machine_code", 20),
        _required_text("machine_name", 100),
        _required_text("machine_type", 50),
        Field("manufacturer", TEXT, max_length=100),
        Field("installation_date", DATE, hand_typed=True),
        _status_field(
            "machine_status",
            "Operational",
            "Idle",
            "UnderMaintenance",
            "Decommissioned",
        ),
        Field("bay", TEXT, max_length=100, fill="Unassigned"),
        _timestamp_field("created_at", hand_typed=True),
    ),
    unique=(unique("machine_code"),),
)

OPERATORS = Table(
    "operators",
    (
        Field("operator_id", ID),
        _required_text("employee_code", 20),
        _required_text("full_name", 120),
        Field(
            "work_shift", TEXT, required=True, check=one_of("Day", "Evening", "Night")
        ),
        Field("certification", TEXT, max_length=100, fill="None"),
        Field("hire_date", DATE, hand_typed=True),
        _IS_ACTIVE,
        _timestamp_field("created_at", hand_typed=True),
    ),
    unique=(unique("employee_code"),),
)

PURCHASE_ORDERS = Table(
    "purchase_orders",
    (
        Field("purchase_order_id", ID),
        _required_text("po_number", 30),
        _required_key("supplier_id", "companies", SUPPLIER),
        Field("order_date", DATE, required=True),
        Field("expected_delivery_date", DATE, check=date_order(">= order_date")),
        _status_field("order_status", *OPEN_PURCHASE_STATUSES, "Received", "Cancelled"),
        _amount_field("total_amount", "decimal(16,2)"),
        _timestamp_field("created_at"),
    ),
    unique=(unique("po_number"),),
    sorted_by=("supplier_id",),
)

PURCHASE_ORDER_LINES = Table(
    "purchase_order_lines",
    (
        Field("order_line_id", ID),
        _cascading_key("purchase_order_id", "purchase_orders"),
        _required_key("item_id", "inventory_items"),
        Field("quantity_ordered", QUANTITY, required=True, check=bound("> 0")),
        _amount_field("quantity_received", QUANTITY),
        Field("unit_price", "decimal(14,2)", required=True, check=bound(">= 0")),
    ),
    unique=(UniqueConstraint("order_item", ("purchase_order_id", "item_id")),),
)

PRODUCTION_ORDERS = Table(
    "production_orders",
    (
        Field("production_order_id", ID),
        _required_text("order_number", 30),
        _required_key("item_id", "inventory_items"),
        Field("customer_id", ID, parent=ForeignKey("companies", CUSTOMER)),
        Field("planned_quantity", QUANTITY, required=True, check=bound("> 0")),
        _amount_field("actual_quantity", QUANTITY),
        Field("scheduled_start_date", DATE, required=True),
        Field(
            "scheduled_end_date",
            DATE,
            required=True,
            check=date_order(">= scheduled_start_date"),
        ),
        _status_field(
            "order_status",
            "Scheduled",
            "InProgress",
            "Completed",
            "OnHold",
            "Cancelled",
        ),
        Field(
            "priority",
            TEXT,
            fill="Medium",
            required=True,
            default="Medium",
            check=one_of("Low", "Medium", "High", "Critical"),
        ),
        _timestamp_field("created_at"),
    ),
    unique=(unique("order_number"),),
    sorted_by=("order_status", "item_id"),
)

SENSOR_READINGS = Table(
    "sensor_readings",
    (
        Field("reading_id", ID),
        _cascading_key("machine_id", "machines"),
        _timestamp_field("reading_time"),
        Field("temperature", "decimal(8,3)", fill=ComputedValue.MEDIAN),
        Field("vibration", "decimal(8,3)", fill=ComputedValue.MEDIAN),
        Field("pressure", "decimal(8,3)", fill=ComputedValue.MEDIAN),
        Field("rpm", "decimal(10,2)", fill=ComputedValue.MEDIAN),
        Field("power_kw", "decimal(10,3)", fill=ComputedValue.MEDIAN),
        Field("is_anomaly", INT, flag=True, required=True, default=0),
    ),
    sorted_by=("machine_id", "reading_time"),
    dated_by="reading_time",
)

PRODUCTION_LOGS = Table(
    "production_logs",
    (
        Field("production_log_id", ID),
        _cascading_key("production_order_id", "production_orders"),
        _required_key("machine_id", "machines"),
        _required_key("operator_id", "operators"),
        Field("log_date", DATE, required=True),
        Field("shift_start_time", TIME, required=True),
        Field(
            "shift_end_time",
            TIME,
            required=True,
            check=date_order("> shift_start_time"),
        ),
        _amount_field("units_produced", QUANTITY),
        _amount_field("units_scrapped", QUANTITY),
        _amount_field("downtime_minutes", INT),
        Field("notes", TEXT, max_length=500, fill="None"),
    ),
    sorted_by=("machine_id", "log_date"),
    dated_by="log_date",
)

QUALITY_INSPECTIONS = Table(
    "quality_inspections",
    (
        Field("inspection_id", ID),
        _cascading_key("production_order_id", "production_orders"),
        _required_key("inspector_id", "operators"),
        _timestamp_field("inspection_date", hand_typed=True),
        Field(
            "inspection_type",
            TEXT,
            required=True,
            check=one_of("Incoming", "InProcess", "FinalInspection", "Audit"),
        ),
        Field(
            "inspection_result",
            TEXT,
            required=True,
            check=one_of("Pass", *FAILED_INSPECTION_RESULTS),
        ),
        Field("defect_category", TEXT, max_length=100, fill="None"),
        Field(
            "defect_count",
            INT,
            hand_typed=True,
            required=True,
            default=0,
            check=bound(">= 0"),
        ),
        Field("remarks", TEXT, max_length=500, fill="None"),
    ),
    sorted_by=("production_order_id",),
)

MAINTENANCE_LOGS = Table(
    "maintenance_logs",
    (
        Field("maintenance_log_id", ID),
        _cascading_key("machine_id", "machines"),
        Field("operator_id", ID, parent=ForeignKey("operators")),
        Field(
            "maintenance_type",
            TEXT,
            required=True,
            check=one_of("Preventive", "Corrective", "Predictive", "Emergency"),
        ),
        Field("start_time", TIME, required=True),
        Field("end_time", TIME, check=date_order(">= start_time")),
        Field("work_description", TEXT, max_length=500, fill="None"),
        _amount_field("maintenance_cost", "decimal(12,2)"),
        _status_field(
            "maintenance_status", "Scheduled", "InProgress", "Completed", "Cancelled"
        ),
    ),
    sorted_by=("machine_id",),
)

SHIPMENTS = Table(
    "shipments",
    (
        Field("shipment_id", ID),
        _required_text("shipment_number", 30),
        _required_key("production_order_id", "production_orders"),
        _required_key("customer_id", "companies", CUSTOMER),
        Field("shipped_quantity", QUANTITY, required=True, check=bound("> 0")),
        Field("shipment_date", DATE, required=True),
        Field("estimated_arrival_date", DATE, check=date_order(">= shipment_date")),
        Field("actual_arrival_date", DATE),
        Field("carrier", TEXT, max_length=100),
        Field("tracking_number", TEXT, max_length=60),
        _status_field(
            "shipment_status",
            "Preparing",
            "InTransit",
            "Delivered",
            "Delayed",
            "Cancelled",
        ),
    ),
    unique=(unique("shipment_number"),),
    sorted_by=("customer_id",),
    dated_by="shipment_date",
)

# Listed in dependency order (parents first), which is also the warehouse load order.
TABLES = {
    table.name: table
    for table in (
        COMPANIES,
        INVENTORY_ITEMS,
        MACHINES,
        OPERATORS,
        PURCHASE_ORDERS,
        PURCHASE_ORDER_LINES,
        PRODUCTION_ORDERS,
        SENSOR_READINGS,
        PRODUCTION_LOGS,
        QUALITY_INSPECTIONS,
        MAINTENANCE_LOGS,
        SHIPMENTS,
    )
}
