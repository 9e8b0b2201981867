"""DuckDB reference queries for validating the maintenance reports."""

from millrace.functions import fragments_sql as q

_COMPLETED_MAINTENANCE = f"""(SELECT * FROM {q.MAINTENANCE_LOGS}
    WHERE maintenance_status = 'Completed' AND start_time IS NOT NULL AND machine_id IS NOT NULL)"""
_ANOMALY_PCT = q.share(q.count_where("is_anomaly = 1"), "count(*)")

PREDICTIVE_MAINTENANCE_RISK = f"""
SELECT *, CASE WHEN last_maintenance_time IS NULL THEN 'Critical - Never Serviced'
    WHEN anomaly_pct > 10 AND days_since_maintenance > 180 THEN 'Critical'
    WHEN anomaly_pct > 5 OR days_since_maintenance > 120 THEN 'Elevated' ELSE 'Normal' END AS risk_tier
FROM (
    SELECT machine_id, machine_code, machine_name,
        CAST(coalesce(pct, 0) AS DECIMAL(5,2)) AS anomaly_pct, last_maintenance_time,
        CAST({q.AS_OF} - CAST(last_maintenance_time AS DATE) AS INTEGER) AS days_since_maintenance
    FROM {q.MACHINES}
    LEFT JOIN (SELECT machine_id, {_ANOMALY_PCT} AS pct FROM {q.READINGS} GROUP BY 1) USING (machine_id)
    LEFT JOIN (SELECT machine_id, max(start_time) AS last_maintenance_time FROM {_COMPLETED_MAINTENANCE} GROUP BY 1)
        USING (machine_id))
"""

MAINTENANCE_INTERVALS = f"""
SELECT *, CAST(CAST(start_time AS DATE) - CAST(prior_start_time AS DATE) AS INTEGER) AS days_since_prior
FROM (
    SELECT maintenance_log_id, machine_id, maintenance_type, start_time,
        lag(start_time) OVER (PARTITION BY machine_id ORDER BY start_time, maintenance_log_id)
            AS prior_start_time
    FROM {_COMPLETED_MAINTENANCE})
WHERE prior_start_time IS NOT NULL
"""

LATEST_MAINTENANCE = f"""
SELECT machine_id, machine_code, machine_name, machine_status, last_type, last_start_time, last_cost
FROM {q.MACHINES} LEFT JOIN (
    SELECT machine_id, maintenance_type AS last_type, start_time AS last_start_time,
        coalesce(maintenance_cost, 0) AS last_cost
    FROM {_COMPLETED_MAINTENANCE}
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY start_time DESC, maintenance_log_id) = 1
) USING (machine_id)
"""

MEAN_TIME_BETWEEN_MAINTENANCE = f"""
SELECT machine_id, count(*) AS interval_count,
    {q.integer_mean(q.time_boundaries_between("hour", "earlier", "start_time"), "BIGINT")} AS mean_hours
FROM (
    SELECT machine_id, start_time,
        lag(start_time) OVER (PARTITION BY machine_id ORDER BY start_time) AS earlier
    FROM {q.MAINTENANCE_LOGS} WHERE machine_id IS NOT NULL AND start_time IS NOT NULL)
WHERE earlier IS NOT NULL GROUP BY 1
"""

MAINTENANCE_COST_AND_DURATION = f"""
SELECT machine_id, count(*) AS job_count, {q.total("cost", "DECIMAL(26,2)")} AS total_cost,
    avg(cost) AS avg_cost, rank() OVER (ORDER BY sum(cost) DESC) AS cost_rank,
    count(minutes) AS timed_jobs, {q.integer_mean("minutes", "BIGINT")} AS avg_minutes,
    max(minutes) AS longest_minutes
FROM (
    SELECT machine_id, coalesce(maintenance_cost, 0) AS cost,
        {q.time_boundaries_between("minute", "start_time", "end_time")} AS minutes
    FROM {q.MAINTENANCE_LOGS} WHERE machine_id IS NOT NULL)
GROUP BY 1
"""

ANOMALIES_BY_SERVICE_AGE = f"""
SELECT machine_id,
    CASE WHEN age IS NULL THEN 'never serviced' WHEN age <= 120 THEN '0-120'
        WHEN age <= 180 THEN '121-180' ELSE 'over 180' END AS age_band,
    count(*) AS reading_count, {q.count_where("is_anomaly = 1")} AS anomaly_count,
    {_ANOMALY_PCT} AS anomaly_pct
FROM (
    SELECT r.machine_id, is_anomaly, CAST(reading_time AS DATE) - CAST(start_time AS DATE) AS age
    FROM (SELECT * FROM {q.READINGS} WHERE machine_id IS NOT NULL AND reading_time IS NOT NULL) r
    ASOF LEFT JOIN {_COMPLETED_MAINTENANCE} s ON r.machine_id = s.machine_id AND r.reading_time >= s.start_time)
GROUP BY 1, 2
"""
