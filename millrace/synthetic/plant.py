"""Synthetic manufacturing plant data that satisfies every declared data quality rule.

Each table is a projection over a range of ids, so it is generated in parallel at any scale. Only the
purchase order lines are shuffled, to deduplicate order-item pairs and to compute order totals.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.versions import first_versions
from millrace.session import run_concurrently
from millrace.sources.csv import write_csv
from millrace.synthetic.draws import RowSampler, add_seconds
from millrace.tables import CUSTOMER, SEQUENCE_COLUMN, SUPPLIER, TABLES, Table
from millrace.warehouse.backfill import recompute_order_totals

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2025, 12, 31)
ROWS_PER_TASK = 2_000_000

# Row counts at scale factor 1.
ROWS = {
    "customers": 40,
    "suppliers": 60,
    "inventory_items": 250,
    "purchase_orders": 400,
    "purchase_order_lines": 1200,
    "machines": 35,
    "operators": 80,
    "production_orders": 500,
    "production_logs": 5000,
    "sensor_readings": 20000,
    "quality_inspections": 1000,
    "maintenance_logs": 600,
    "shipments": 400,
}

# Sampling weights for categorical columns, in percent.
PURCHASE_STATUSES = {
    "Pending": 10,
    "Approved": 15,
    "Shipped": 15,
    "PartiallyReceived": 10,
    "Received": 45,
    "Cancelled": 5,
}
MACHINE_STATUSES = {
    "Operational": 72,
    "Idle": 15,
    "UnderMaintenance": 10,
    "Decommissioned": 3,
}
ORDER_STATUSES = {
    "Scheduled": 15,
    "InProgress": 20,
    "Completed": 50,
    "OnHold": 10,
    "Cancelled": 5,
}
PRIORITIES = {"Low": 25, "Medium": 40, "High": 25, "Critical": 10}
INSPECTION_TYPES = {"Incoming": 25, "InProcess": 35, "FinalInspection": 30, "Audit": 10}
INSPECTION_RESULTS = {"Pass": 82, "Fail": 9, "ReworkRequired": 9}
JOB_TYPES = {"Preventive": 45, "Corrective": 30, "Predictive": 15, "Emergency": 10}
JOB_STATUSES = {"Scheduled": 10, "InProgress": 10, "Completed": 75, "Cancelled": 5}
SHIPMENT_STATUSES = {
    "Preparing": 10,
    "InTransit": 20,
    "Delivered": 55,
    "Delayed": 10,
    "Cancelled": 5,
}

# (min, max) ranges by category: item cost, maintenance hours and cost, and fraction received or produced.
UNIT_COSTS = {
    "RawMaterial": (15, 400),
    "Component": (5, 250),
    "SubAssembly": (500, 8000),
    "FinishedGood": (20000, 250000),
    "Consumable": (2, 100),
}
JOB_HOURS = {
    "Preventive": (1, 6),
    "Corrective": (2, 12),
    "Predictive": (1, 8),
    "Emergency": (4, 24),
}
JOB_COSTS = {
    "Preventive": (200, 1500),
    "Corrective": (800, 6000),
    "Predictive": (500, 4000),
    "Emergency": (2000, 15000),
}
PART_RECEIVED = {"Received": (1, 1), "PartiallyReceived": (0.2, 0.85)}
PART_MADE = {"Completed": (0.9, 1.0), "InProgress": (0.1, 0.7), "OnHold": (0.1, 0.7)}

# Mean and standard deviation of each measurement during normal operation and during an anomaly.
ANOMALY_RATE = 0.04
SENSOR_REGIMES = {
    "temperature": ((65, 8), (82, 10)),
    "vibration": ((2.8, 1.0), (5.5, 1.8)),
    "pressure": ((45, 6), (32, 8)),
    "rpm": ((2200, 350), (1700, 450)),
    "power_kw": ((12, 3), (8.5, 2.5)),
}

_COUNTRIES = (
    "Austria",
    "Chile",
    "Kenya",
    "Mexico",
    "Norway",
    "Poland",
    "Spain",
    "Vietnam",
)
_MACHINE_TYPES = ("Grinder", "Lathe", "Mill", "Oven", "Press", "Saw")
_DEFECTS = ("Burr", "Crack", "Dent", "Out of tolerance", "Scratch")
_NOTES = (None, None, None, "Tool changed.", "Waited for material, then resumed.")


def generate_exports(
    spark: SparkSession,
    raw_folder: str,
    scale: float = 1.0,
    seed: int = 42,
    file_format: str = "parquet",
) -> None:
    """Write all twelve exports as 'parquet' or 'csv'. Existing exports are not overwritten."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"exports are parquet or csv, not {file_format}")
    plant = SyntheticPlant(spark, scale, seed)

    def write_export(table: Table) -> None:
        df = plant.export(table)
        path = f"{raw_folder}/{table.name}.{file_format}"
        if file_format == "csv":
            write_csv(df, path)
        else:
            df.write.parquet(path)

    run_concurrently(spark, write_export, TABLES.values())


def _format_code(prefix: str, number: Column | str = "id", digits: int = 1) -> Column:
    return F.format_string(f"{prefix}%0{digits}d", number)


def _round_to_cents(value: Column) -> Column:
    return F.round(value, 2)


def _add_days(day: Column, days: Column) -> Column:
    return F.date_add(day, days.cast("int"))


def _random_delay(
    sampler: RowSampler, probability: float, min_days: int, max_days: int
) -> Column:
    return F.when(
        sampler.chance("slips", probability), sampler.whole("slip", min_days, max_days)
    ).otherwise(0)


class SyntheticPlant:
    """Generates the tables for one plant. Output is deterministic for a given ``scale`` and ``seed``."""

    def __init__(self, spark: SparkSession, scale: float = 1.0, seed: int = 42):
        self.spark = spark
        self.seed = seed
        self.sizes = {
            name: max(1, round(row_count * scale)) for name, row_count in ROWS.items()
        }
        self.sizes["companies"] = self.sizes["customers"] + self.sizes["suppliers"]

    def export(self, table: Table) -> DataFrame:
        """Generate the rows of ``table`` and cast them to its export schema."""
        df = getattr(self, f"_{table.name}")(
            self._ids(table.name), self._draws(table.name, F.col("id"))
        )
        keyed_df = df.withColumns({table.id: F.col("id"), SEQUENCE_COLUMN: F.col("id")})
        return keyed_df.select(
            *(
                F.col(name).cast(data_type)
                for name, data_type in table.export_types.items()
            )
        )

    def _ids(self, table: str) -> DataFrame:
        row_count = self.sizes[table]
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(row_count / ROWS_PER_TASK), min(parallelism, row_count // 10_000)
        )
        return self.spark.range(1, row_count + 1, numPartitions=num_partitions)

    def _draws(self, table: str, row_id: Column) -> RowSampler:
        return RowSampler(self.seed, table, row_id)

    def _any(self, sampler: RowSampler, name: str, table: str) -> Column:
        """Sample a foreign key referencing ``table``. Supplier ids start after the customer ids."""
        min_id = self.sizes["customers"] + 1 if table == "suppliers" else 1
        return sampler.whole(name, min_id, min_id + self.sizes[table] - 1)

    def _companies(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        is_supplier = F.col("id") > self.sizes["customers"]
        role = F.when(is_supplier, SUPPLIER).otherwise(CUSTOMER)
        rating = F.least(
            F.greatest(sampler.normal("rating", 4.0, 0.6), F.lit(0)), F.lit(5)
        )
        return ids.withColumns(
            {
                "company_role": role,
                "company_code": F.when(
                    is_supplier, _format_code("S-", digits=4)
                ).otherwise(_format_code("C-", digits=4)),
                "company_name": F.concat(role, _format_code(" ")),
                "contact_person": _format_code("Contact "),
                "email": F.concat(_format_code("office"), F.lit("@example.com")),
                "phone": _format_code("555-", sampler.whole("phone", 100, 199), 4),
                "country": sampler.pick("country", _COUNTRIES),
                "address": _format_code(
                    "Works Road, unit ", sampler.whole("unit", 1, 400)
                ),
                "quality_rating": F.when(is_supplier, _round_to_cents(rating)),
                "is_active": (
                    sampler.unit("active") < F.when(is_supplier, 0.90).otherwise(0.92)
                ).cast("int"),
                "created_at": sampler.moment("created", FIRST_DAY, LAST_DAY),
            }
        )

    def _item(self, item_id: Column) -> dict[str, Column]:
        sampler = self._draws("inventory_items", item_id)
        category = sampler.pick("category", list(UNIT_COSTS))
        return {
            "item_category": category,
            "unit_cost": _round_to_cents(sampler.by_kind("cost", category, UNIT_COSTS)),
        }

    def _inventory_items(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        reorder_level = _round_to_cents(sampler.uniform("level", 20, 500))
        low_stock_ratio = F.when(
            sampler.chance("short", 0.15), sampler.uniform("cover", 0, 0.9)
        )
        return ids.withColumns(
            {
                **self._item(F.col("id")),
                "item_code": _format_code("I-", digits=5),
                "item_name": _format_code("Item "),
                "unit_of_measure": sampler.pick("unit", ("piece", "kg", "m")),
                "quantity_on_hand": _round_to_cents(
                    reorder_level
                    * low_stock_ratio.otherwise(sampler.uniform("cover", 1, 4))
                ),
                "reorder_level": reorder_level,
                "primary_supplier_id": self._any(sampler, "supplier", "suppliers"),
                "warehouse_location": _format_code(
                    "Rack ", sampler.whole("rack", 1, 40)
                ),
                "created_at": sampler.moment("created", FIRST_DAY, LAST_DAY),
            }
        )

    def _purchase_status(self, order_id: Column) -> Column:
        return self._draws("purchase_orders", order_id).weighted(
            "status", PURCHASE_STATUSES
        )

    def _purchase_orders(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        order_date = sampler.day("ordered", FIRST_DAY, LAST_DAY)
        orders_df = ids.withColumns(
            {
                "purchase_order_id": F.col("id"),
                "po_number": _format_code("P-", digits=6),
                "supplier_id": self._any(sampler, "supplier", "suppliers"),
                "order_date": order_date,
                "expected_delivery_date": _add_days(
                    order_date,
                    sampler.whole("lead", 7, 30) + _random_delay(sampler, 0.2, 10, 45),
                ),
                "order_status": self._purchase_status(F.col("id")),
                "total_amount": F.lit(0),
                "created_at": order_date,
            }
        )
        return recompute_order_totals(
            orders_df, self.export(TABLES["purchase_order_lines"])
        )

    def _purchase_order_lines(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        # Assign one line to every order first. Later lines that duplicate an order-item pair are dropped.
        sequential_order_id = F.when(
            F.col("id") <= self.sizes["purchase_orders"], F.col("id")
        )
        order_id = sequential_order_id.otherwise(
            self._any(sampler, "order", "purchase_orders")
        )
        dedup_key = F.struct(
            order_id.alias("purchase_order_id"),
            self._any(sampler, "item", "inventory_items").alias("item_id"),
        )
        lines_df = first_versions(
            ids.select(dedup_key.alias("pair"), F.col("id").alias(SEQUENCE_COLUMN)),
            "pair",
        )
        quantity = _round_to_cents(sampler.uniform("quantity", 5, 500))
        received_fraction = sampler.by_kind(
            "arrived", self._purchase_status(F.col("purchase_order_id")), PART_RECEIVED
        )
        list_price = self._item(F.col("item_id"))["unit_cost"]
        return lines_df.select(
            "pair.*", F.col(SEQUENCE_COLUMN).alias("id")
        ).withColumns(
            {
                "quantity_ordered": quantity,
                "quantity_received": _round_to_cents(
                    quantity * F.zeroifnull(received_fraction)
                ),
                "unit_price": _round_to_cents(
                    list_price * sampler.uniform("market", 0.9, 1.15)
                ),
            }
        )

    def _machines(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        machine_type = sampler.pick("type", _MACHINE_TYPES)
        installation_date = sampler.day(
            "installed", date(2015, 1, 1), date(2024, 6, 30)
        )
        return ids.withColumns(
            {
                "machine_code": _format_code("M-", digits=3),
                "machine_name": F.concat(machine_type, _format_code(" ")),
                "machine_type": machine_type,
                "manufacturer": _format_code("Maker ", sampler.whole("maker", 1, 8)),
                "installation_date": installation_date,
                "machine_status": sampler.weighted("status", MACHINE_STATUSES),
                "bay": _format_code("Hall ", sampler.whole("bay", 1, 12)),
                "created_at": installation_date,
            }
        )

    def _operators(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        hire_date = sampler.day("hired", date(2016, 1, 1), date(2025, 6, 30))
        return ids.withColumns(
            {
                "employee_code": _format_code("E-", digits=4),
                "full_name": _format_code("Operator "),
                "work_shift": sampler.pick("shift", ("Day", "Evening", "Night")),
                "certification": _format_code("Grade ", sampler.whole("grade", 1, 7)),
                "hire_date": hire_date,
                "is_active": sampler.chance("active", 0.93).cast("int"),
                "created_at": hire_date,
            }
        )

    def _order(self, order_id: Column) -> dict[str, Column]:
        sampler = self._draws("production_orders", order_id)
        start_date = sampler.day("start", FIRST_DAY, LAST_DAY - timedelta(days=30))
        status = sampler.weighted("status", ORDER_STATUSES)
        planned_quantity = _round_to_cents(sampler.uniform("planned", 10, 1000))
        return {
            "customer_id": self._any(sampler, "customer", "customers"),
            "planned_quantity": planned_quantity,
            "actual_quantity": _round_to_cents(
                planned_quantity
                * F.zeroifnull(sampler.by_kind("made", status, PART_MADE))
            ),
            "scheduled_start_date": start_date,
            "scheduled_end_date": _add_days(
                start_date,
                sampler.whole("days", 3, 45) + _random_delay(sampler, 0.18, 5, 20),
            ),
            "order_status": status,
            "created_at": start_date,
        }

    def _production_orders(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        return ids.withColumns(
            {
                **self._order(F.col("id")),
                "order_number": _format_code("W-", digits=6),
                "item_id": self._any(sampler, "item", "inventory_items"),
                "priority": sampler.weighted("priority", PRIORITIES),
            }
        )

    def _sensor_readings(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        is_anomaly = sampler.chance("anomaly", ANOMALY_RATE)
        measurements = {
            name: F.greatest(
                F.when(is_anomaly, sampler.normal(name, *anomaly_params)).otherwise(
                    sampler.normal(name, *baseline_params)
                ),
                F.lit(0),
            )
            for name, (baseline_params, anomaly_params) in SENSOR_REGIMES.items()
        }
        return ids.withColumns(
            {
                **measurements,
                "machine_id": self._any(sampler, "machine", "machines"),
                "reading_time": sampler.moment("time", FIRST_DAY, LAST_DAY, places=3),
                "is_anomaly": is_anomaly,
            }
        )

    def _production_logs(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        order = self._order(F.col("production_order_id"))
        start_date = order["scheduled_start_date"]
        end_date = order["scheduled_end_date"]
        shift_start = add_seconds(
            F.col("log_date"), sampler.pick("hour", (6, 14, 22)) * 3600
        )
        units_produced = _round_to_cents(sampler.uniform("units", 5, 150))
        high_scrap_rate = F.when(
            sampler.chance("bad batch", 0.15), sampler.uniform("scrap", 0.05, 0.2)
        )
        breakdown_minutes = F.when(
            sampler.chance("breakdown", 0.2), sampler.whole("downtime", 30, 239)
        )
        return (
            ids.withColumn(
                "production_order_id", self._any(sampler, "order", "production_orders")
            )
            .withColumn(
                "log_date",
                _add_days(
                    start_date,
                    sampler.whole("day", 0, F.datediff(end_date, start_date) - 1),
                ),
            )
            .withColumns(
                {
                    "machine_id": self._any(sampler, "machine", "machines"),
                    "operator_id": self._any(sampler, "operator", "operators"),
                    "shift_start_time": shift_start,
                    "shift_end_time": add_seconds(shift_start, F.lit(8 * 3600)),
                    "units_produced": units_produced,
                    "units_scrapped": _round_to_cents(
                        units_produced
                        * high_scrap_rate.otherwise(sampler.uniform("scrap", 0, 0.03))
                    ),
                    "downtime_minutes": breakdown_minutes.otherwise(
                        sampler.whole("downtime", 0, 19)
                    ),
                    "notes": sampler.pick("notes", _NOTES),
                }
            )
        )

    def _quality_inspections(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        has_defects = F.col("inspection_result") != "Pass"
        return ids.withColumn(
            "inspection_result", sampler.weighted("result", INSPECTION_RESULTS)
        ).withColumns(
            {
                "production_order_id": self._any(sampler, "order", "production_orders"),
                "inspector_id": self._any(sampler, "inspector", "operators"),
                "inspection_date": sampler.moment("time", FIRST_DAY, LAST_DAY),
                "inspection_type": sampler.weighted("type", INSPECTION_TYPES),
                "defect_category": F.when(
                    has_defects, sampler.pick("defect", _DEFECTS)
                ),
                "defect_count": F.when(
                    has_defects, sampler.whole("defects", 1, 12)
                ).otherwise(0),
                "remarks": F.when(has_defects, "Held for review.").otherwise(
                    "Released."
                ),
            }
        )

    def _maintenance_logs(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        maintenance_type = F.col("maintenance_type")
        status = F.col("maintenance_status")
        start_time = sampler.moment("start", FIRST_DAY, LAST_DAY)
        end_time = add_seconds(
            start_time,
            F.round(sampler.by_kind("hours", maintenance_type, JOB_HOURS) * 3600),
        )
        return ids.withColumns(
            {
                "maintenance_type": sampler.weighted("type", JOB_TYPES),
                "maintenance_status": sampler.weighted("status", JOB_STATUSES),
            }
        ).withColumns(
            {
                "machine_id": self._any(sampler, "machine", "machines"),
                "operator_id": self._any(sampler, "operator", "operators"),
                "start_time": start_time,
                "end_time": F.when(status.isin("Completed", "InProgress"), end_time),
                "work_description": F.concat(maintenance_type, F.lit(" work.")),
                "maintenance_cost": sampler.by_kind(
                    "cost", maintenance_type, JOB_COSTS
                ),
            }
        )

    def _shipments(self, ids: DataFrame, sampler: RowSampler) -> DataFrame:
        # Sample three orders and ship the first completed one, falling back to the last candidate.
        candidate_ids = [
            self._any(sampler, f"order {attempt}", "production_orders")
            for attempt in range(3)
        ]
        completed_ids = (
            F.when(self._order(order_id)["order_status"] == "Completed", order_id)
            for order_id in candidate_ids
        )
        order = self._order(F.col("production_order_id"))
        status = F.col("shipment_status")
        shipment_date = _add_days(
            order["scheduled_end_date"], sampler.whole("packing", 1, 10)
        )
        delay_days = F.when(
            status == "Delayed", sampler.whole("setback", 5, 15)
        ).otherwise(0)
        estimated_arrival = _add_days(
            shipment_date, sampler.whole("transit", 2, 21) + delay_days
        )
        max_quantity = F.when(
            order["actual_quantity"] > 0, F.greatest(order["actual_quantity"], F.lit(1))
        ).otherwise(50)
        actual_arrival = _add_days(
            estimated_arrival, sampler.pick("lateness", (0, 0, 0, 1, 2, 5))
        )
        return ids.withColumns(
            {
                "production_order_id": F.coalesce(*completed_ids, candidate_ids[-1]),
                "shipment_status": sampler.weighted("status", SHIPMENT_STATUSES),
            }
        ).withColumns(
            {
                "shipment_number": _format_code("D-", digits=6),
                "customer_id": order["customer_id"],
                "shipped_quantity": _round_to_cents(
                    sampler.uniform("quantity", 1, max_quantity)
                ),
                "shipment_date": shipment_date,
                "estimated_arrival_date": estimated_arrival,
                "actual_arrival_date": F.when(status == "Delivered", actual_arrival),
                "carrier": _format_code("Carrier ", sampler.whole("carrier", 1, 5)),
                "tracking_number": _format_code(
                    "T", sampler.whole("tracking", 0, 10**9 - 1), 9
                ),
            }
        )
