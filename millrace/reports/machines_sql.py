"""DuckDB cross-checks of the machine reports."""

from millrace.functions import fragments_sql as q

_MACHINE_LOG_TOTALS = f"""(
    SELECT machine_id, count(*) AS log_count, {q.total("units_produced")} AS units_produced,
        {q.total("downtime_minutes", "BIGINT")} AS downtime_minutes,
        {q.total(q.time_boundaries_between("minute", "shift_start_time", "shift_end_time"), "BIGINT")}
            AS shift_minutes,
        count(DISTINCT production_order_id) AS orders_served
    FROM {q.LOGS} WHERE machine_id IS NOT NULL GROUP BY 1)"""

_UPTIME_PCT = q.percent("shift_minutes - downtime_minutes", "shift_minutes")
_OUTPUT_QUARTILE = (
    "CAST(ntile(4) OVER (ORDER BY units_produced DESC, machine_id) AS INTEGER)"
)

MACHINE_OUTPUT_EFFICIENCY = f"""
SELECT machine_id, log_count, units_produced, downtime_minutes, units_produced / log_count AS avg_units,
    rank() OVER (ORDER BY units_produced DESC) AS output_rank, {_OUTPUT_QUARTILE} AS output_quartile,
    {q.ratio("units_produced", "downtime_minutes + 1")} AS efficiency_score,
    rank() OVER (ORDER BY CAST(units_produced * 1000 AS HUGEINT) * 1000000000000000000
        // nullif(downtime_minutes + 1, 0) DESC NULLS LAST) AS efficiency_rank
FROM {_MACHINE_LOG_TOTALS}
"""

MACHINE_UTILIZATION = f"""
SELECT *, CASE WHEN utilization_pct >= 85 THEN 'High' WHEN utilization_pct >= 70 THEN 'Moderate'
    ELSE 'Low' END AS utilization_tier
FROM (
    SELECT machine_id, machine_code, machine_name, machine_type, shift_minutes, downtime_minutes,
        {_UPTIME_PCT} AS utilization_pct
    FROM {q.MACHINES} JOIN {_MACHINE_LOG_TOTALS} USING (machine_id))
"""

MACHINE_PERFORMANCE_RANKING = f"""
SELECT machine_id, machine_code, machine_name, machine_type, machine_status, units_produced,
    downtime_minutes, dense_rank() OVER (ORDER BY units_produced DESC) AS output_rank,
    dense_rank() OVER (ORDER BY downtime_minutes) AS reliability_rank,
    {_OUTPUT_QUARTILE} AS output_quartile
FROM {q.MACHINES} JOIN {_MACHINE_LOG_TOTALS} USING (machine_id)
"""

MACHINE_DOWNTIME_TREND = f"""
SELECT *,
    lag(downtime_minutes) OVER (PARTITION BY machine_id ORDER BY downtime_month) AS prior_downtime_minutes,
    rank() OVER (PARTITION BY downtime_month ORDER BY downtime_minutes DESC) AS rank_in_month
FROM (
    SELECT machine_id, {q.month("log_date")} AS downtime_month, machine_code, machine_name,
        {q.total("downtime_minutes", "BIGINT")} AS downtime_minutes
    FROM {q.LOGS} JOIN {q.MACHINES} USING (machine_id) WHERE log_date IS NOT NULL GROUP BY 1, 2, 3, 4)
"""

WORK_CENTER_PERFORMANCE = f"""
SELECT machine_id, machine_code, machine_name, machine_type, machine_status,
    coalesce(units_produced, 0) AS units_produced, coalesce(l.downtime_minutes, 0) AS downtime_minutes,
    {_UPTIME_PCT} AS capacity_pct, coalesce(cost, 0) AS maintenance_cost,
    coalesce(jobs, 0) AS maintenance_jobs
FROM {q.MACHINES} LEFT JOIN {_MACHINE_LOG_TOTALS} l USING (machine_id)
LEFT JOIN (SELECT machine_id, {q.total("maintenance_cost", "DECIMAL(26,2)")} AS cost, count(*) AS jobs
    FROM {q.MAINTENANCE_LOGS} GROUP BY 1) USING (machine_id)
"""

PRODUCTION_BOTTLENECKS = f"""
SELECT * EXCLUDE (hits),
    ['Normal', 'Potential Bottleneck', 'Critical Bottleneck'][hits + 1] AS bottleneck_flag
FROM (
    SELECT machine_id, machine_code, machine_name, units_produced, downtime_minutes, orders_served,
        CAST(row_number() OVER (ORDER BY downtime_minutes DESC, machine_id)
            <= ceil(count(*) OVER () / 4) AS INTEGER)
        + CAST(row_number() OVER (ORDER BY orders_served DESC, machine_id)
            <= ceil(count(*) OVER () / 4) AS INTEGER) AS hits
    FROM {q.MACHINES} JOIN {_MACHINE_LOG_TOTALS} USING (machine_id))
"""


def _risk_class_sql(downtime: str, anomalies: str) -> str:
    return f"""CASE WHEN {downtime} > 5000 OR {anomalies} > 500 THEN 'High Risk'
        WHEN {downtime} > 2500 OR {anomalies} > 250 THEN 'Medium Risk' ELSE 'Low Risk' END"""


MACHINE_RISK_CLASSES = f"""
WITH flagged AS (
    SELECT machine_id, count(*) AS anomalies FROM {q.READINGS} WHERE is_anomaly = 1 GROUP BY 1
), paired AS (
    SELECT machine_id, {q.total("downtime_minutes", "BIGINT")} AS paired_downtime_minutes,
        {q.count_where("is_anomaly = 1")} AS paired_anomaly_count
    FROM {q.LOGS} LEFT JOIN {q.READINGS} USING (machine_id) GROUP BY 1
)
SELECT machine_id, downtime_minutes, coalesce(anomalies, 0) AS anomaly_count,
    {_risk_class_sql("downtime_minutes", "anomalies")} AS risk_class, paired_downtime_minutes,
    paired_anomaly_count, {_risk_class_sql("paired_downtime_minutes", "paired_anomaly_count")} AS paired_risk_class
FROM {_MACHINE_LOG_TOTALS} JOIN paired USING (machine_id) LEFT JOIN flagged USING (machine_id)
"""
