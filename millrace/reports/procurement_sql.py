"""DuckDB reference queries for validating the procurement reports."""

from millrace.functions import fragments_sql as q

_OVERDUE_COUNT = q.count_where(
    f"""order_status IN ('Pending', 'Approved', 'Shipped', 'PartiallyReceived')
    AND expected_delivery_date < {q.AS_OF}"""
)
_TOTAL_SPEND = q.total("total_amount", "DECIMAL(26,2)")

SUPPLIER_OVERDUE_RANKING = f"""
SELECT *, rank() OVER (ORDER BY overdue_pct) AS on_time_rank
FROM (
    SELECT supplier_id, supplier_code, supplier_name, quality_rating, count(*) AS order_count,
        {q.count_where("order_status = 'Received'")} AS received_orders, {_OVERDUE_COUNT} AS overdue_orders,
        {q.share(_OVERDUE_COUNT, "count(*)")} AS overdue_pct
    FROM {q.PURCHASE_ORDERS} JOIN {q.SUPPLIERS} USING (supplier_id)
    WHERE order_status IS DISTINCT FROM 'Cancelled' GROUP BY 1, 2, 3, 4)
"""

SUPPLIER_RISK_SCORECARD = f"""
SELECT *, CASE WHEN quality_rating < 3 OR delayed_orders > 5 THEN 'High Risk'
    WHEN quality_rating < 4 OR delayed_orders >= 1 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_tier
FROM (
    SELECT supplier_id, supplier_name, quality_rating, {_TOTAL_SPEND} AS total_spend,
        count(purchase_order_id) AS order_count, {_OVERDUE_COUNT} AS delayed_orders
    FROM {q.SUPPLIERS} LEFT JOIN {q.PURCHASE_ORDERS} USING (supplier_id) WHERE active GROUP BY 1, 2, 3)
"""

ORDER_LINE_FULFILLMENT = f"""
SELECT *, {q.percent("quantity_received", "quantity_ordered")} AS fulfillment_pct,
    CASE WHEN quantity_received = 0 THEN 'Not Received'
        WHEN quantity_received >= quantity_ordered THEN 'Fully Received'
        ELSE 'Partially Received' END AS fulfillment_status
FROM (
    SELECT order_line_id, purchase_order_id, item_id, coalesce(quantity_ordered, 0) AS quantity_ordered,
        coalesce(quantity_received, 0) AS quantity_received
    FROM {q.PURCHASE_ORDER_LINES} JOIN {q.PURCHASE_ORDERS} USING (purchase_order_id)
    WHERE order_status IS DISTINCT FROM 'Cancelled')
"""

SUPPLIER_LEAD_TIME_VARIABILITY = f"""
SELECT supplier_id, supplier_name, count(*) AS order_count, {q.integer_mean("days")} AS avg_lead_days,
    CAST(CAST(stddev_samp(days) AS DECIMAL(20,9)) AS DECIMAL(12,2)) AS stddev_lead_days,
    min(days) AS min_lead_days, max(days) AS max_lead_days
FROM (SELECT supplier_id, CAST(expected_delivery_date - order_date AS INTEGER) AS days FROM {q.PURCHASE_ORDERS})
JOIN {q.SUPPLIERS} USING (supplier_id)
WHERE days IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

SUPPLIER_SPEND_AND_FREQUENCY = f"""
WITH spenders AS (
    SELECT supplier_id, count(*) AS orders, {_TOTAL_SPEND} AS total_spend,
        dense_rank() OVER (ORDER BY {_TOTAL_SPEND} DESC) AS spend_rank
    FROM {q.PURCHASE_ORDERS} JOIN {q.SUPPLIERS} USING (supplier_id) GROUP BY 1
)
SELECT supplier_id, supplier_name, coalesce(orders, 0) AS order_count,
    dense_rank() OVER (ORDER BY coalesce(orders, 0) DESC) AS frequency_rank, total_spend, spend_rank
FROM {q.SUPPLIERS} LEFT JOIN spenders USING (supplier_id)
"""

MONTHLY_PROCUREMENT = f"""
SELECT *, lag(total_spend) OVER months AS previous_spend,
    CAST(total_spend - lag(total_spend) OVER months AS DECIMAL(26,2)) AS spend_change
FROM (
    SELECT {q.month("order_date")} AS purchase_month, count(*) AS order_count, {_TOTAL_SPEND} AS total_spend,
        avg(coalesce(total_amount, 0)) AS avg_order_value
    FROM {q.PURCHASE_ORDERS} WHERE order_date IS NOT NULL GROUP BY 1)
WINDOW months AS (ORDER BY purchase_month)
"""

SUPPLIER_QUALITY_RANKING = f"""
SELECT * EXCLUDE (active), dense_rank() OVER (ORDER BY quality_rating DESC NULLS LAST) AS quality_rank
FROM {q.SUPPLIERS} WHERE active
"""

PURCHASE_ORDER_FULFILLMENT = f"""
SELECT *, {q.percent("total_received", "total_ordered")} AS fulfillment_pct,
    CASE WHEN total_received = total_ordered THEN 'Complete'
        WHEN 10 * total_received >= 9 * total_ordered THEN 'Nearly Complete'
        WHEN 2 * total_received >= total_ordered THEN 'Partial'
        ELSE 'Low Fulfillment' END AS fulfillment_status
FROM (
    SELECT purchase_order_id, {q.total("quantity_ordered")} AS total_ordered,
        {q.total("quantity_received")} AS total_received
    FROM {q.PURCHASE_ORDER_LINES} WHERE purchase_order_id IS NOT NULL GROUP BY 1)
"""

PURCHASE_STATUS_MIX = f"""
SELECT *, {q.share("order_count", "sum(order_count) OVER ()")} AS order_pct
FROM (SELECT coalesce(order_status, 'Unknown') AS order_status, count(*) AS order_count
    FROM {q.PURCHASE_ORDERS} GROUP BY 1)
"""

PURCHASE_SPEND_QUARTILES = f"""
SELECT *, CAST(ntile(4) OVER (ORDER BY total_amount DESC, purchase_order_id) AS INTEGER) AS spend_quartile
FROM (SELECT purchase_order_id, po_number, supplier_id, coalesce(total_amount, 0) AS total_amount
    FROM {q.PURCHASE_ORDERS})
"""

PROCUREMENT_DASHBOARD = f"""
SELECT count(*) AS order_count, count(DISTINCT supplier_id) AS supplier_count,
    CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(26,2)) AS total_spend,
    {q.ratio(_TOTAL_SPEND, "count(*)")} AS avg_order_value,
    min(order_date) AS earliest_order, max(order_date) AS latest_order
FROM {q.PURCHASE_ORDERS}
"""
