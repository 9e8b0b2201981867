"""DuckDB cross-checks of the inventory reports."""

from millrace.functions import fragments_sql as q

_STOCK = f"""(
    SELECT * REPLACE (coalesce(quantity_on_hand, 0) AS quantity_on_hand,
            coalesce(reorder_level, 0) AS reorder_level, coalesce(unit_cost, 0) AS unit_cost,
            coalesce(warehouse_location, 'Unassigned') AS warehouse_location),
        coalesce(CAST(quantity_on_hand AS DECIMAL(24,3)) * unit_cost, 0) AS worth
    FROM {q.ITEMS})"""
_ITEM_COLUMNS = "item_id, item_code, item_name, item_category"
_STOCK_AGGREGATES = (
    f"count(*) AS item_count, {q.total('quantity_on_hand')} AS total_units"
)
_INVENTORY_VALUE = "CAST(sum(worth) AS DECIMAL(30,2)) AS inventory_value"

INVENTORY_TURNOVER = f"""
SELECT *, {q.ratio("quantity_received", "quantity_on_hand")} AS turnover_ratio
FROM (
    SELECT {_ITEM_COLUMNS}, quantity_on_hand, {q.total("quantity_received")} AS quantity_received
    FROM {_STOCK} LEFT JOIN {q.PURCHASE_ORDER_LINES} USING (item_id) GROUP BY 1, 2, 3, 4, 5)
"""

INVENTORY_AGING = f"""
SELECT *, CAST(ntile(4) OVER (ORDER BY age_days DESC NULLS LAST, item_id) AS INTEGER) AS aging_quartile,
    CASE WHEN age_days > 730 THEN 'Aged > 2 Years' WHEN age_days > 365 THEN 'Aged 1-2 Years'
        WHEN age_days > 180 THEN 'Aged 6-12 Months' ELSE 'Recent (< 6 Months)' END AS aging_category
FROM (SELECT {_ITEM_COLUMNS}, created_at, CAST({q.AS_OF} - CAST(created_at AS DATE) AS INTEGER) AS age_days
    FROM {q.ITEMS})
"""

NEVER_ORDERED_ITEMS = f"""
SELECT {_ITEM_COLUMNS}, quantity_on_hand, warehouse_location FROM {_STOCK} ANTI JOIN {q.PURCHASE_ORDER_LINES} USING (item_id)
"""

CATEGORY_CONSUMPTION_TREND = f"""
SELECT *, lag(consumed_quantity) OVER months AS prior_quantity,
    CAST(consumed_quantity - lag(consumed_quantity) OVER months AS DECIMAL(24,3)) AS quantity_change
FROM (
    SELECT coalesce(item_category, 'Unknown') AS item_category,
        {q.month("scheduled_start_date")} AS consumption_month,
        {q.total("actual_quantity")} AS consumed_quantity
    FROM {q.PRODUCTION_ORDERS} JOIN {q.ITEMS} USING (item_id) WHERE scheduled_start_date IS NOT NULL GROUP BY 1, 2)
WINDOW months AS (PARTITION BY item_category ORDER BY consumption_month)
"""

REORDER_PRIORITY = f"""
SELECT {_ITEM_COLUMNS}, quantity_on_hand, reorder_level,
    CAST(reorder_level - quantity_on_hand AS DECIMAL(15,3)) AS shortage,
    CASE WHEN quantity_on_hand <= 0 THEN 'Critical'
        WHEN quantity_on_hand < reorder_level THEN 'Reorder Immediately'
        WHEN 5 * quantity_on_hand <= 6 * reorder_level THEN 'Monitor' ELSE 'Healthy' END AS stock_status,
    dense_rank() OVER (ORDER BY reorder_level - quantity_on_hand DESC) AS priority_rank
FROM {_STOCK}
"""

INVENTORY_VALUE_BY_CATEGORY = f"""
SELECT coalesce(item_category, 'Unknown') AS item_category, {_STOCK_AGGREGATES}, {_INVENTORY_VALUE},
    rank() OVER (ORDER BY sum(worth) DESC) AS value_rank
FROM {_STOCK} GROUP BY 1
"""

STOCK_BY_LOCATION = f"""
SELECT warehouse_location, {_STOCK_AGGREGATES}, {q.ratio("sum(unit_cost)", "count(*)")} AS avg_unit_cost, {_INVENTORY_VALUE}
FROM {_STOCK} GROUP BY 1
"""

TOP_ITEMS_BY_VALUE = f"""
SELECT {_ITEM_COLUMNS}, quantity_on_hand, unit_cost, CAST(worth AS DECIMAL(30,2)) AS inventory_value,
    rank() OVER (ORDER BY worth DESC) AS value_rank
FROM {_STOCK} ORDER BY worth DESC, item_id LIMIT 20
"""

SUPPLIER_INVENTORY_CONCENTRATION = f"""
SELECT supplier_id, supplier_name, {_STOCK_AGGREGATES}, {_INVENTORY_VALUE},
    dense_rank() OVER (ORDER BY sum(worth) DESC) AS value_rank,
    dense_rank() OVER (ORDER BY count(*) DESC) AS concentration_rank
FROM {_STOCK} JOIN {q.SUPPLIERS} ON primary_supplier_id = supplier_id GROUP BY 1, 2
"""
