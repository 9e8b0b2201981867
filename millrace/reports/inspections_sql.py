"""DuckDB cross-checks of the inspection reports."""

from millrace.functions import fragments_sql as q

_MONTH = q.month(q.time("inspection_date"))

PASS_RATE_TREND = f"""
WITH months AS (
    SELECT {_MONTH} AS inspection_month, count(*) AS total_inspections,
        {q.count_where("inspection_result = 'Pass'")} AS passed_inspections
    FROM {q.INSPECTIONS} GROUP BY 1
), rated AS (
    SELECT *, {q.share("passed_inspections", "total_inspections")} AS pass_pct
    FROM months WHERE inspection_month IS NOT NULL
)
SELECT *, lag(pass_pct) OVER (ORDER BY inspection_month) AS prior_pass_pct FROM rated
"""

SCRAP_REWORK_TREND = f"""
SELECT *, {q.percent("units_scrapped", "units_produced + units_scrapped")} AS scrap_pct,
    (SELECT count(*) FROM {q.INSPECTIONS}
        WHERE inspection_result = 'ReworkRequired' AND {_MONTH} = production_month) AS rework_count
FROM (
    SELECT {q.month("log_date")} AS production_month, {q.total("units_produced")} AS units_produced,
        {q.total("units_scrapped")} AS units_scrapped
    FROM {q.LOGS} WHERE log_date IS NOT NULL GROUP BY 1)
"""

PRODUCTION_ORDER_TRACEABILITY = f"""
SELECT *, shipment_count > 0 AND final_passes = 0 AS shipped_without_final_pass
FROM (
    SELECT o.production_order_id, made.*, inspected.*, shipped.*
    FROM {q.PRODUCTION_ORDERS} o,
    LATERAL (
        SELECT count(*) AS log_count, {q.total("units_produced")} AS units_produced,
            {q.total("units_scrapped")} AS units_scrapped
        FROM {q.LOGS} l WHERE l.production_order_id = o.production_order_id) made,
    LATERAL (
        SELECT count(*) AS inspection_count,
            {q.count_where("inspection_result IN ('Fail', 'ReworkRequired')")} AS failed_inspections,
            {q.count_where("inspection_type = 'FinalInspection' AND inspection_result = 'Pass'")}
                AS final_passes
        FROM {q.INSPECTIONS} i WHERE i.production_order_id = o.production_order_id) inspected,
    LATERAL (
        SELECT count(*) AS shipment_count, {q.total("shipped_quantity")} AS shipped_quantity
        FROM {q.SHIPMENTS} s WHERE s.production_order_id = o.production_order_id
            AND shipment_status IS DISTINCT FROM 'Cancelled') shipped)
"""
