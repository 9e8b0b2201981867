"""DuckDB reference queries for validating the shipping reports."""

from millrace.functions import fragments_sql as q

_DELIVERED_COUNT = q.count_where("shipment_status = 'Delivered'")
_ON_TIME_COUNT = q.count_where(
    "shipment_status = 'Delivered' AND actual_arrival_date <= estimated_arrival_date"
)
_AVG_TRANSIT_DAYS = q.integer_mean("actual_arrival_date - shipment_date")
_TOTAL_QUANTITY = q.total("shipped_quantity")

CARRIER_DELIVERY_PERFORMANCE = f"""
SELECT coalesce(carrier, 'Unknown') AS carrier, count(*) AS shipment_count,
    {_DELIVERED_COUNT} AS delivered_shipments, {_ON_TIME_COUNT} AS on_time_deliveries,
    {q.share(_ON_TIME_COUNT, _DELIVERED_COUNT)} AS on_time_pct, {_AVG_TRANSIT_DAYS} AS avg_transit_days
FROM {q.SHIPMENTS} GROUP BY 1
"""

CARRIER_RANKINGS = f"""
SELECT *, CASE WHEN avg_delivery_days IS NOT NULL
    THEN dense_rank() OVER (ORDER BY avg_delivery_days NULLS LAST) END AS speed_rank
FROM (
    SELECT coalesce(carrier, 'Unknown') AS carrier, count(*) AS shipment_count,
        {_TOTAL_QUANTITY} AS total_quantity, avg(coalesce(shipped_quantity, 0)) AS avg_quantity,
        dense_rank() OVER (ORDER BY {_TOTAL_QUANTITY} DESC) AS volume_rank,
        count(actual_arrival_date) AS arrived_shipments, {_AVG_TRANSIT_DAYS} AS avg_delivery_days
    FROM {q.SHIPMENTS} GROUP BY 1)
"""

MONTHLY_SHIPMENT_TREND = f"""
SELECT *, lag(total_quantity) OVER months AS previous_quantity,
    CAST(total_quantity - lag(total_quantity) OVER months AS DECIMAL(24,3)) AS quantity_change
FROM (SELECT {q.month("shipment_date")} AS shipment_month, {_TOTAL_QUANTITY} AS total_quantity
    FROM {q.SHIPMENTS} WHERE shipment_date IS NOT NULL GROUP BY 1)
WINDOW months AS (ORDER BY shipment_month)
"""

SHIPMENT_DASHBOARD = f"""
SELECT count(DISTINCT customer_id) AS customer_count, count(*) AS shipment_count,
    CAST(sum(coalesce(shipped_quantity, 0)) AS DECIMAL(26,2)) AS total_quantity,
    {q.ratio(_TOTAL_QUANTITY, "count(*)")} AS avg_quantity,
    min(shipment_date) AS first_shipment, max(shipment_date) AS latest_shipment
FROM {q.SHIPMENTS}
"""
