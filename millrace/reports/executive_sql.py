"""DuckDB cross-checks of the executive reports."""

from millrace.functions import fragments_sql as q

ON_TIME_DELIVERY_RATE = f"""
SELECT *, {q.share("on_time_shipments", "delivered_shipments")} AS on_time_pct
FROM (
    SELECT count(*) AS delivered_shipments,
        {q.count_where("actual_arrival_date <= estimated_arrival_date")} AS on_time_shipments
    FROM {q.SHIPMENTS}
    WHERE shipment_status = 'Delivered'
        AND actual_arrival_date IS NOT NULL AND estimated_arrival_date IS NOT NULL)
"""

FIRST_PASS_YIELD = f"""
SELECT *, {q.share("passed_inspections", "final_inspections")} AS first_pass_yield_pct
FROM (
    SELECT count(*) AS final_inspections,
        {q.count_where("inspection_result = 'Pass'")} AS passed_inspections
    FROM {q.INSPECTIONS} WHERE inspection_type = 'FinalInspection')
"""

PRODUCTION_STATUS_MIX = f"""
SELECT *, {q.share("order_count", "sum(order_count) OVER ()")} AS order_pct
FROM (SELECT coalesce(order_status, 'Unknown') AS order_status, count(*) AS order_count
    FROM {q.PRODUCTION_ORDERS} GROUP BY 1)
"""

MONTHLY_PRODUCTION_GROWTH = f"""
WITH months AS (
    SELECT {q.month("scheduled_start_date")} AS production_month,
        {q.total("planned_quantity")} AS planned_quantity,
        {q.total("actual_quantity")} AS actual_quantity
    FROM {q.PRODUCTION_ORDERS} WHERE scheduled_start_date IS NOT NULL GROUP BY 1
), compared AS (
    SELECT *, lag(actual_quantity) OVER (ORDER BY production_month) AS prior_actual_quantity
    FROM months
)
SELECT *, {q.percent("actual_quantity - prior_actual_quantity", "prior_actual_quantity")} AS growth_pct
FROM compared
"""

TOP_CUSTOMERS_DELIVERED = f"""
SELECT *, rank() OVER (ORDER BY delivered_quantity DESC) AS customer_rank
FROM (
    SELECT customer_id, customer_name, {q.total("shipped_quantity")} AS delivered_quantity,
        count(*) AS shipment_count
    FROM {q.SHIPMENTS} JOIN {q.CUSTOMERS} USING (customer_id)
    WHERE shipment_status = 'Delivered' GROUP BY 1, 2)
ORDER BY delivered_quantity DESC, customer_id LIMIT 10
"""

PLANT_SCRAP_YIELD = f"""
SELECT *, {q.percent("units_scrapped", "units_produced + units_scrapped")} AS scrap_pct,
    {q.percent("units_produced", "units_produced + units_scrapped")} AS yield_pct
FROM (SELECT {q.total("units_produced")} AS units_produced,
    {q.total("units_scrapped")} AS units_scrapped FROM {q.LOGS})
"""

DOWNTIME_PER_ORDER = f"""
SELECT count(*) AS orders_logged, {q.integer_mean("minutes", "BIGINT")} AS avg_downtime_minutes,
    {q.count_where("minutes > 0")} AS orders_with_downtime,
    {q.share(q.count_where("minutes > 0"), "count(*)")} AS downtime_order_pct
FROM (SELECT {q.total("downtime_minutes", "BIGINT")} AS minutes
    FROM {q.LOGS} WHERE production_order_id IS NOT NULL GROUP BY production_order_id)
"""

QUARTERLY_BACKLOG = f"""
SELECT *, lag(open_orders) OVER quarters AS prior_open_orders,
    open_orders - lag(open_orders) OVER quarters AS backlog_change
FROM (
    SELECT CAST(year(scheduled_start_date) AS INTEGER) AS order_year,
        CAST(quarter(scheduled_start_date) AS INTEGER) AS order_quarter,
        {q.count_where("order_status IN ('Scheduled', 'InProgress', 'OnHold')")} AS open_orders,
        count(*) AS total_orders
    FROM {q.PRODUCTION_ORDERS} WHERE scheduled_start_date IS NOT NULL GROUP BY 1, 2)
WINDOW quarters AS (ORDER BY order_year, order_quarter)
"""
