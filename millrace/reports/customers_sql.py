"""DuckDB cross-checks of the customer reports."""

from millrace.functions import fragments_sql as q

_DEMAND_WINDOW = "WINDOW series AS (PARTITION BY customer_id ORDER BY demand_month)"

CUSTOMER_PLANNED_DEMAND_TREND = f"""
SELECT *, lag(planned_demand) OVER series AS prior_demand, lead(planned_demand) OVER series AS next_demand,
    CAST(ntile(4) OVER (ORDER BY planned_demand DESC, customer_id, demand_month) AS INTEGER)
        AS demand_quartile
FROM (
    SELECT customer_id, {q.month("scheduled_start_date")} AS demand_month, customer_name,
        {q.total("planned_quantity")} AS planned_demand
    FROM {q.PRODUCTION_ORDERS} JOIN {q.CUSTOMERS} USING (customer_id)
    WHERE scheduled_start_date IS NOT NULL GROUP BY 1, 2, 3)
{_DEMAND_WINDOW}
"""

CUSTOMER_ACTUAL_DEMAND_TREND = f"""
SELECT *, lag(actual_demand) OVER series AS prior_demand, lead(actual_demand) OVER series AS next_demand
FROM (
    SELECT customer_id, {q.month("scheduled_start_date")} AS demand_month,
        {q.total("actual_quantity")} AS actual_demand
    FROM {q.PRODUCTION_ORDERS} WHERE scheduled_start_date IS NOT NULL GROUP BY 1, 2)
{_DEMAND_WINDOW}
"""

CUSTOMER_SHIPMENT_RANKING = f"""
WITH served AS (
    SELECT customer_id, count(*) AS deliveries, {q.total("shipped_quantity")} AS total_quantity,
        dense_rank() OVER (ORDER BY {q.total("shipped_quantity")} DESC) AS quantity_rank
    FROM {q.SHIPMENTS} JOIN {q.CUSTOMERS} USING (customer_id) GROUP BY 1
)
SELECT customer_id, customer_name, coalesce(deliveries, 0) AS shipment_count,
    dense_rank() OVER (ORDER BY coalesce(deliveries, 0) DESC) AS frequency_rank,
    total_quantity, quantity_rank
FROM {q.CUSTOMERS} LEFT JOIN served USING (customer_id)
"""

CUSTOMER_PRODUCTION_PROFILE = f"""
SELECT *, dense_rank() OVER (ORDER BY total_production DESC) AS production_rank,
    CAST(ntile(4) OVER (ORDER BY total_production DESC, customer_id) AS INTEGER) AS demand_quartile
FROM (
    SELECT customer_id, customer_name, count(*) AS order_count,
        {q.count_where("order_status = 'Completed'")} AS completed_orders,
        {q.share(q.count_where("order_status = 'Completed'"), "count(*)")} AS completion_pct,
        {q.total("actual_quantity")} AS total_production
    FROM {q.PRODUCTION_ORDERS} JOIN {q.CUSTOMERS} USING (customer_id) GROUP BY 1, 2)
"""

SHIPMENTS_BY_COUNTRY = f"""
SELECT *, dense_rank() OVER (ORDER BY total_quantity DESC) AS country_rank
FROM (
    SELECT coalesce(country, 'Unknown') AS country, count(*) AS shipment_count,
        {q.total("shipped_quantity")} AS total_quantity
    FROM {q.SHIPMENTS} JOIN {q.CUSTOMERS} USING (customer_id) GROUP BY 1)
"""

CUSTOMER_GROWTH = f"""
SELECT *, CAST(sum(new_customers) OVER (ORDER BY created_month) AS BIGINT) AS cumulative_customers
FROM (SELECT {q.month(q.time("created_at"))} AS created_month, count(*) AS new_customers
    FROM {q.CUSTOMERS} GROUP BY 1)
WHERE created_month IS NOT NULL
"""

CUSTOMER_SHIPMENT_TIMELINE = f"""
SELECT shipment_id, customer_id, shipment_date, coalesce(shipped_quantity, 0) AS shipped_quantity,
    row_number() OVER timeline AS shipment_sequence,
    lag(shipment_date) OVER timeline AS previous_shipment_date
FROM {q.SHIPMENTS} WHERE customer_id IS NOT NULL AND shipment_date IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id ORDER BY shipment_date, shipment_id)
"""

CUSTOMER_DELIVERY_TIMES = f"""
SELECT customer_id, customer_name, count(*) AS arrived_shipments,
    {q.integer_mean("days")} AS avg_delivery_days, min(days) AS fastest_days, max(days) AS slowest_days
FROM (SELECT customer_id, CAST(actual_arrival_date - shipment_date AS INTEGER) AS days
    FROM {q.SHIPMENTS} WHERE actual_arrival_date IS NOT NULL)
JOIN {q.CUSTOMERS} USING (customer_id) GROUP BY 1, 2
"""
