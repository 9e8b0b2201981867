"""DuckDB reference queries that cross-check the processed tables and the KPI summary."""

from millrace.functions import fragments_sql as q


def _fill_text(name: str, fill: str = "Unknown") -> str:
    return f"coalesce({q.null_if_missing(name)}, '{fill}') AS {name}"


def _fill_text_columns(names: str) -> str:
    return ", ".join(map(_fill_text, names.split()))


def _keys(names: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in names.split())


def _fill_amount_columns(names: str) -> str:
    return ", ".join(
        f"coalesce(CAST({name} AS DOUBLE), 0) AS {name}" for name in names.split()
    )


def _fill_with_median(name: str, table: str) -> str:
    value = f"CAST({name} AS DOUBLE)"
    return f"coalesce({value}, (SELECT median({value}) FROM {table}), 0) AS {name}"


def _seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us(CAST({start} AS TIMESTAMP))) / 1000000)"


def _flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def _rate(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN {q.round_half_even(f'({part}) / ({whole})', 4)} ELSE 0 END"


_ACTIVE = f"coalesce(CAST(trunc({q.number('is_active')}) AS INTEGER), 0) AS is_active"
_CREATED = f"{q.time('created_at')} AS created_at"
_RATING = q.number("quality_rating")

# SELECT list for each table, with type conversions and null filling applied.
FILLED = {
    "companies": f"""company_id, {_fill_text_columns("company_role company_code company_name contact_person")},
        {_fill_text("email", "unknown@unknown.com")}, {_fill_text_columns("phone country address")},
        CASE WHEN company_role = 'Supplier' THEN coalesce({_RATING},
            (SELECT median({_RATING}) FROM companies WHERE company_role = 'Supplier'), 0)
        END AS quality_rating, {_ACTIVE}, {_CREATED}""",
    "inventory_items": f"""item_id, {_fill_text_columns("item_code item_name item_category unit_of_measure")},
        {_fill_amount_columns("quantity_on_hand reorder_level")}, {_fill_with_median("unit_cost", "inventory_items")},
        {_keys("primary_supplier_id")}, {_fill_text("warehouse_location", "Unassigned")}, created_at""",
    "machines": f"""machine_id, {_fill_text_columns("machine_code machine_name machine_type manufacturer")},
        CAST({q.time("installation_date")} AS DATE) AS installation_date, {_fill_text("machine_status")},
        {_fill_text("bay", "Unassigned")}, {_CREATED}""",
    "operators": f"""operator_id, {_fill_text_columns("employee_code full_name work_shift")},
        {_fill_text("certification", "None")}, CAST({q.time("hire_date")} AS DATE) AS hire_date,
        {_ACTIVE}, {_CREATED}""",
    "purchase_orders": f"""purchase_order_id, {_fill_text("po_number")}, {_keys("supplier_id")}, order_date,
        expected_delivery_date, {_fill_text("order_status")}, {_fill_amount_columns("total_amount")}, created_at""",
    "purchase_order_lines": f"""order_line_id, {_keys("purchase_order_id item_id")},
        {_fill_amount_columns("quantity_ordered quantity_received unit_price")}""",
    "production_orders": f"""production_order_id, {_fill_text("order_number")}, {_keys("item_id customer_id")},
        {_fill_amount_columns("planned_quantity actual_quantity")}, scheduled_start_date, scheduled_end_date,
        {_fill_text("order_status")}, {_fill_text("priority", "Medium")}, created_at""",
    "sensor_readings": f"""reading_id, {_keys("machine_id")}, reading_time,
        {_fill_with_median("temperature", "sensor_readings")}, {_fill_with_median("vibration", "sensor_readings")},
        {_fill_with_median("pressure", "sensor_readings")}, {_fill_with_median("rpm", "sensor_readings")},
        {_fill_with_median("power_kw", "sensor_readings")}, {_keys("is_anomaly")}""",
    "production_logs": f"""production_log_id, {_keys("production_order_id machine_id operator_id")},
        log_date, shift_start_time, shift_end_time, {_fill_amount_columns("units_produced units_scrapped")},
        {_keys("downtime_minutes")}, {_fill_text("notes", "None")}""",
    "quality_inspections": f"""inspection_id, {_keys("production_order_id inspector_id")},
        {q.time("inspection_date")} AS inspection_date, {_fill_text_columns("inspection_type inspection_result")},
        {_fill_text("defect_category", "None")}, coalesce({q.number("defect_count")}, 0) AS defect_count,
        {_fill_text("remarks", "None")}""",
    "maintenance_logs": f"""maintenance_log_id, {_keys("machine_id operator_id")},
        {_fill_text("maintenance_type")}, start_time, end_time, {_fill_text("work_description", "None")},
        {_fill_amount_columns("maintenance_cost")}, {_fill_text("maintenance_status")}""",
    "shipments": f"""shipment_id, {_fill_text("shipment_number")}, {_keys("production_order_id customer_id")},
        {_fill_amount_columns("shipped_quantity")}, shipment_date, estimated_arrival_date, actual_arrival_date,
        {_fill_text_columns("carrier tracking_number shipment_status")}""",
}


def cleaned_table_sql(table: str) -> str:
    return f"(SELECT {FILLED[table]} FROM {q.deduplicate(table, FILLED[table].split(',')[0])})"


ETL_COMPANIES = f"SELECT * FROM {cleaned_table_sql('companies')}"
ETL_OPERATORS = f"SELECT * FROM {cleaned_table_sql('operators')}"
ETL_SENSOR_READINGS = f"SELECT * FROM {cleaned_table_sql('sensor_readings')}"

ETL_INVENTORY_ITEMS = f"""
SELECT *, CASE WHEN reorder_level <= 0 THEN 'Adequate' WHEN quantity_on_hand <= 0 THEN 'OutOfStock'
        WHEN quantity_on_hand / reorder_level < 1 THEN 'Shortage'
        WHEN quantity_on_hand / reorder_level <= 1.5 THEN 'Low'
        WHEN quantity_on_hand / reorder_level <= 4 THEN 'Adequate' ELSE 'Overstock' END AS inventory_status,
    {q.round_half_even("quantity_on_hand * unit_cost", 2)} AS inventory_value
FROM {cleaned_table_sql("inventory_items")}
"""

ETL_PURCHASE_ORDERS = f"""
SELECT *, {_flag("supplier_delay_days > 0")} AS supplier_delay
FROM (
    SELECT *, CAST(expected_delivery_date - order_date AS INTEGER) AS days_to_expected_delivery,
        CASE WHEN order_status = 'Received' THEN 0
            WHEN order_status = 'Cancelled' OR expected_delivery_date IS NULL THEN NULL
            WHEN order_status IN ('Pending', 'Approved', 'Shipped', 'PartiallyReceived')
                THEN greatest(CAST({q.AS_OF} - expected_delivery_date AS INTEGER), 0)
            ELSE 0 END AS supplier_delay_days
    FROM {cleaned_table_sql("purchase_orders")})
"""

ETL_PURCHASE_ORDER_LINES = f"""
SELECT *, {_flag("received_rate >= 0.999")} AS fully_received
FROM (
    SELECT *, {q.round_half_even("quantity_ordered * unit_price", 2)} AS line_total,
        {_rate("quantity_received", "quantity_ordered")} AS received_rate
    FROM {cleaned_table_sql("purchase_order_lines")})
"""

ETL_MACHINES = f"""
SELECT *, {_flag("coalesce(days_since_last_maintenance > 180, true)")} AS maintenance_overdue
FROM (
    SELECT *, CAST(floor({_seconds_between("last_maintenance_time", f"CAST({q.AS_OF} AS TIMESTAMP)")} / 86400)
        AS INTEGER) AS days_since_last_maintenance
    FROM {cleaned_table_sql("machines")} LEFT JOIN (
        SELECT machine_id, max(start_time) AS last_maintenance_time FROM {cleaned_table_sql("maintenance_logs")}
        WHERE maintenance_status = 'Completed' GROUP BY 1) USING (machine_id))
"""

ETL_PRODUCTION_ORDERS = f"""
SELECT *, {_flag("production_delay_minutes > 0")} AS is_delayed,
    {q.round_half_even("actual_quantity - planned_quantity", 2)} AS quantity_variance,
    {_rate("actual_quantity", "planned_quantity")} AS completion_rate
FROM (
    SELECT *, CASE WHEN actual_finish_time > scheduled_end_date
        THEN {q.round_half_even(_seconds_between("scheduled_end_date", "actual_finish_time") + " / 60", 2)}
        ELSE 0 END AS production_delay_minutes
    FROM {cleaned_table_sql("production_orders")} LEFT JOIN (
        SELECT production_order_id, max(shift_end_time) AS actual_finish_time
        FROM {cleaned_table_sql("production_logs")} GROUP BY 1) USING (production_order_id))
"""

ETL_PRODUCTION_LOGS = f"""
SELECT *, {_flag("downtime_minutes > 30")} AS downtime_flag,
    {_rate("greatest(duration_hours * 60 - downtime_minutes, 0)", "duration_hours * 60")} AS utilization_rate,
    {_rate("units_scrapped", "units_produced + units_scrapped")} AS scrap_rate
FROM (
    SELECT *, {q.round_half_even(_seconds_between("shift_start_time", "shift_end_time") + " / 3600", 3)} AS duration_hours
    FROM {cleaned_table_sql("production_logs")})
"""

ETL_QUALITY_INSPECTIONS = f"""
SELECT *, {_flag("inspection_result NOT IN ('Fail', 'ReworkRequired')")} AS inspection_passed
FROM {cleaned_table_sql("quality_inspections")}
"""

ETL_MAINTENANCE_LOGS = f"""
SELECT *, coalesce({q.round_half_even(_seconds_between("start_time", "end_time") + " / 3600", 3)}, 0) AS duration_hours,
    {_flag("maintenance_type IN ('Corrective', 'Emergency')")} AS is_unplanned
FROM {cleaned_table_sql("maintenance_logs")}
"""

ETL_SHIPMENTS = f"""
SELECT *, CASE WHEN actual_arrival_date IS NULL THEN NULL WHEN shipment_delay_days > 0 THEN 0 ELSE 1 END
    AS on_time_delivery
FROM (
    SELECT *, CASE WHEN actual_arrival_date <= estimated_arrival_date THEN 0
        ELSE CAST(actual_arrival_date - estimated_arrival_date AS INTEGER) END AS shipment_delay_days
    FROM {cleaned_table_sql("shipments")})
"""


def _sum(name: str) -> str:
    return f"coalesce(sum(CAST({name} AS DECIMAL(30,6))), 0)"


_KPIS = (
    ("OnTimeProductionRate", "%", "100 * avg(1 - is_delayed)", "orders_"),
    (
        "AverageProductionDelayMinutes",
        "minutes",
        "avg(nullif(production_delay_minutes, 0))",
        "orders_",
    ),
    ("AverageCompletionRate", "%", "100 * avg(completion_rate)", "orders_"),
    ("AverageMachineUtilizationRate", "%", "100 * avg(utilization_rate)", "logs_"),
    ("AverageScrapRate", "%", "100 * avg(scrap_rate)", "logs_"),
    ("DowntimeEventRate", "%", "100 * avg(downtime_flag)", "logs_"),
    ("TotalUnitsProduced", "units", _sum("units_produced"), "logs_"),
    ("TotalUnitsScrapped", "units", _sum("units_scrapped"), "logs_"),
    ("InspectionPassRate", "%", "100 * avg(inspection_passed)", "inspections_"),
    ("TotalDefectsFound", "defects", f"trunc({_sum('defect_count')})", "inspections_"),
    ("MaintenanceOverdueRate", "%", "100 * avg(maintenance_overdue)", "machines_"),
    ("AverageMaintenanceCost", "USD", "avg(maintenance_cost)", "jobs_"),
    ("UnplannedMaintenanceRate", "%", "100 * avg(is_unplanned)", "jobs_"),
    ("SupplierDelayRate", "%", "100 * avg(supplier_delay)", "purchases_"),
    ("TotalPurchaseSpend", "USD", _sum("total_amount"), "purchases_"),
    (
        "InventoryShortageRate",
        "%",
        f"100 * avg({_flag("inventory_status IN ('Shortage', 'OutOfStock')")})",
        "items_",
    ),
    ("TotalInventoryValue", "USD", _sum("inventory_value"), "items_"),
    ("OnTimeShipmentRate", "%", "100 * avg(on_time_delivery)", "shipments_"),
)

PLANT_KPI_SUMMARY = f"""
WITH orders_ AS ({ETL_PRODUCTION_ORDERS}), logs_ AS ({ETL_PRODUCTION_LOGS}),
    inspections_ AS ({ETL_QUALITY_INSPECTIONS}), machines_ AS ({ETL_MACHINES}),
    jobs_ AS ({ETL_MAINTENANCE_LOGS}), purchases_ AS ({ETL_PURCHASE_ORDERS}),
    items_ AS ({ETL_INVENTORY_ITEMS}), shipments_ AS ({ETL_SHIPMENTS})
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS kpi_name, CAST(round({agg_expr}, 2) AS DOUBLE) AS kpi_value, '{unit}' AS kpi_unit FROM {table}"
    for name, unit, agg_expr, table in _KPIS
)
