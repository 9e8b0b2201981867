"""DuckDB reference queries for validating the production reports."""

from millrace.functions import fragments_sql as q

_UNIT_TOTALS = f"{q.total('units_produced')} AS units_produced, {q.total('units_scrapped')} AS units_scrapped"
_SCRAP_PCT = q.percent("units_scrapped", "units_produced + units_scrapped")

PRIORITY_PROFILE = f"""
SELECT priority, count(*) AS order_count, {q.share("count(*)", "sum(count(*)) OVER ()")} AS order_pct,
    {q.total("made")} AS actual_quantity, avg(made) AS avg_actual_quantity,
    {q.integer_mean("cycle")} AS avg_cycle_days, min(cycle) AS min_cycle_days, max(cycle) AS max_cycle_days
FROM (
    SELECT coalesce(priority, 'Medium') AS priority, coalesce(actual_quantity, 0) AS made,
        CAST(scheduled_end_date - scheduled_start_date AS INTEGER) AS cycle
    FROM {q.PRODUCTION_ORDERS})
GROUP BY priority
"""

DAILY_OUTPUT_MOVING_AVERAGE = f"""
SELECT *, avg(units_produced) OVER (ORDER BY log_date ROWS 6 PRECEDING) AS moving_avg_units
FROM (SELECT log_date, {_UNIT_TOTALS} FROM {q.LOGS} WHERE log_date IS NOT NULL GROUP BY 1)
"""

OPERATOR_RANK_IN_SHIFT = f"""
SELECT *, rank() OVER (PARTITION BY work_shift ORDER BY units_produced DESC) AS rank_in_shift
FROM (
    SELECT operator_id, full_name, coalesce(work_shift, 'Unknown') AS work_shift, {_UNIT_TOTALS}
    FROM {q.LOGS} JOIN {q.OPERATORS} USING (operator_id) GROUP BY 1, 2, 3)
"""

SHIFT_SUMMARY = f"""
SELECT *, {_SCRAP_PCT} AS scrap_pct
FROM (
    SELECT coalesce(work_shift, 'Unknown') AS work_shift, count(*) AS log_count, {_UNIT_TOTALS},
        {q.total("downtime_minutes", "BIGINT")} AS downtime_minutes
    FROM {q.LOGS} JOIN {q.OPERATORS} USING (operator_id) GROUP BY 1)
"""

SCRAP_BY_PRODUCT = f"""
WITH products AS (
    SELECT item_id, item_name, item_category, {_UNIT_TOTALS}
    FROM {q.LOGS} JOIN {q.PRODUCTION_ORDERS} USING (production_order_id) JOIN {q.ITEMS} USING (item_id)
    GROUP BY 1, 2, 3
), rated AS (
    SELECT *, abs(units_produced + units_scrapped) AS handled,
        100 * units_scrapped * sign(units_produced + units_scrapped) AS lost
    FROM products
)
SELECT * EXCLUDE (handled, lost), {_SCRAP_PCT} AS scrap_pct,
    CASE WHEN units_scrapped = 0 THEN 'No Scrap' WHEN lost < 5 * handled THEN 'Within Tolerance'
        WHEN lost < 15 * handled THEN 'Elevated' ELSE 'Critical' END AS scrap_risk
FROM rated
"""

SCHEDULE_RISK_WATCHLIST = f"""
SELECT production_order_id, order_number, order_status, coalesce(priority, 'Medium') AS priority,
    scheduled_start_date, scheduled_end_date,
    CAST({q.AS_OF} - scheduled_end_date AS INTEGER) AS days_past_due,
    CASE WHEN scheduled_end_date < {q.AS_OF} THEN 'At Risk' ELSE 'On Track' END AS risk_flag
FROM {q.PRODUCTION_ORDERS} WHERE order_status IN ('Scheduled', 'InProgress', 'OnHold')
"""

ORDER_CUMULATIVE_UNITS = f"""
SELECT *, CAST(sum(units_produced) OVER (PARTITION BY production_order_id
    ORDER BY log_date, production_log_id) AS DECIMAL(24,3)) AS cumulative_units
FROM (
    SELECT production_log_id, production_order_id, log_date, coalesce(units_produced, 0) AS units_produced
    FROM {q.LOGS} WHERE production_order_id IS NOT NULL AND log_date IS NOT NULL)
"""

PRODUCTION_FORECAST_BASELINE = f"""
SELECT *, {q.ratio("sum(actual_quantity) OVER recent", "count(*) OVER recent")} AS rolling_avg,
    CAST(actual_quantity - {q.ratio("sum(actual_quantity) OVER earlier", "count(*) OVER earlier")}
        AS DECIMAL(24,3)) AS forecast_variance
FROM (
    SELECT {q.month("scheduled_start_date")} AS production_month,
        {q.total("actual_quantity")} AS actual_quantity
    FROM {q.PRODUCTION_ORDERS} WHERE scheduled_start_date IS NOT NULL GROUP BY 1)
WINDOW recent AS (ORDER BY production_month ROWS 2 PRECEDING),
    earlier AS (ORDER BY production_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""
