"""SQL fragments for the DuckDB reference queries that cross-check the Spark jobs.

Each ``*_sql`` module reimplements its sibling module in simple SQL over the raw exports, using
standard windows and joins without optimizing for scale. The tests assert that the results match.
Only the table definitions are shared with the Spark code, so a bug in one cannot carry over to the other.
"""

from millrace.tables import TEXT, Field, Table

AS_OF = "DATE '2026-01-01'"

MISSING_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def deduplicate(table: str, id_column: str) -> str:
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY export_seq) = 1)"""


def null_if_missing(text: str) -> str:
    return f"(CASE WHEN {text} IN {MISSING_MARKERS} THEN NULL ELSE {text} END)"


def number(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]{{1,9}}([.][0-9]+)?')
        THEN TRY_CAST(trim({text}, ' ') AS DOUBLE) END)"""


def time(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    parsed = f"TRY_CAST(trim({text}, ' ') AS TIMESTAMP)"
    return f"""(CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
        AND year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"""


def parse_field(field: Field) -> str:
    if field.hand_typed:
        return time(field.name) if field.is_time else number(field.name)
    return null_if_missing(field.name) if field.type == TEXT else field.name


def deduplicate_and_parse(table: Table) -> str:
    """Build a subquery that keeps the first row per ID and sets missing or unparseable values to null."""
    select_list = ", ".join(
        f"{parse_field(field)} AS {field.name}" for field in table.fields
    )
    return f"(SELECT {select_list} FROM {deduplicate(table.name, table.id)})"


def month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def total(amount: str, data_type: str = "DECIMAL(24,3)") -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS {data_type})"


def integer_mean(value: str, data_type: str = "INTEGER") -> str:
    return f"CAST(sum({value}) // nullif(count({value}), 0) AS {data_type})"


def ratio(numerator: str, denominator: str, precision: int = 20, scale: int = 2) -> str:
    """Build a division expression that rounds half away from zero using integer arithmetic."""
    dividend, divisor = (
        f"CAST(CAST({value} AS DECIMAL(30,6)) * 1000000 AS HUGEINT)"
        for value in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    signed = (
        f"CAST(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DECIMAL(30,0))"
    )
    return f"CAST({signed} * {10.0**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def percent(part: str, whole: str, precision: int = 20) -> str:
    return ratio(f"100 * ({part})", whole, precision)


def share(part: str, whole: str) -> str:
    return percent(part, whole, 5)


def time_boundaries_between(unit: str, start: str, end: str) -> str:
    return f"date_diff('{unit}', date_trunc('{unit}', {start}), date_trunc('{unit}', {end}))"


def round_half_even(value: str, places: int) -> str:
    scaled = f"(({value}) * {10**places})"
    rounded = f"""CASE WHEN abs({scaled} - trunc({scaled})) = 0.5
        THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"""
    return f"({rounded} / {10**places})"


COMPANIES = deduplicate("companies", "company_id")
ITEMS = deduplicate("inventory_items", "item_id")
PURCHASE_ORDERS = deduplicate("purchase_orders", "purchase_order_id")
PURCHASE_ORDER_LINES = deduplicate("purchase_order_lines", "order_line_id")
MACHINES = deduplicate("machines", "machine_id")
OPERATORS = deduplicate("operators", "operator_id")
PRODUCTION_ORDERS = deduplicate("production_orders", "production_order_id")
READINGS = deduplicate("sensor_readings", "reading_id")
LOGS = deduplicate("production_logs", "production_log_id")
INSPECTIONS = deduplicate("quality_inspections", "inspection_id")
MAINTENANCE_LOGS = deduplicate("maintenance_logs", "maintenance_log_id")
SHIPMENTS = deduplicate("shipments", "shipment_id")

CUSTOMERS = f"""(SELECT company_id AS customer_id, company_name AS customer_name, country, created_at
    FROM {COMPANIES} WHERE company_role = 'Customer')"""
SUPPLIERS = f"""(SELECT company_id AS supplier_id, company_code AS supplier_code,
        company_name AS supplier_name, country, {number("quality_rating")} AS quality_rating,
        trunc({number("is_active")}) = 1 AS active
    FROM {COMPANIES} WHERE company_role = 'Supplier')"""
