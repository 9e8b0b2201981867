"""DuckDB cross-check of the recomputed purchase order totals."""

from millrace.functions import fragments_sql as q

_LINE_TOTAL = q.round_half_even(
    "CAST(quantity_ordered AS DOUBLE) * CAST(unit_price AS DOUBLE)", 2
)

PURCHASE_ORDER_TOTAL_BACKFILL = f"""
SELECT purchase_order_id, count(order_line_id) AS line_count, o.total_amount AS booked_amount,
    {q.round_half_even("coalesce(sum(line_total), 0)", 2)} AS total_amount
FROM {q.PURCHASE_ORDERS} o
LEFT JOIN (SELECT *, {_LINE_TOTAL} AS line_total FROM {q.PURCHASE_ORDER_LINES}) USING (purchase_order_id)
GROUP BY 1, 3
"""
