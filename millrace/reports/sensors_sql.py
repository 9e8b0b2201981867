"""DuckDB reference queries for validating the sensor reports."""

from millrace.functions import fragments_sql as q

_ANOMALY_COUNT = q.count_where("is_anomaly = 1")
_ANOMALY_PCT = q.share(_ANOMALY_COUNT, "count(*)")


def _mean_and_stddev_sql(measure: str) -> str:
    stddev_sql = f"CAST(CAST(stddev_samp({measure}) AS DECIMAL(20,9)) AS DECIMAL(10,3))"
    mean_sql = q.ratio(f"sum({measure})", f"count({measure})", 10, 3)
    return f"{mean_sql} AS avg_{measure}, {stddev_sql} AS {measure}_stddev"


PROCESS_STABILITY = f"""
SELECT *, CASE WHEN anomaly_pct > 8 THEN 'Unstable' WHEN anomaly_pct > 3 THEN 'Watch'
    ELSE 'Stable' END AS stability_status
FROM (
    SELECT machine_id, machine_code, machine_name, count(*) AS reading_count,
        {_mean_and_stddev_sql("temperature")}, {_mean_and_stddev_sql("vibration")},
        {_ANOMALY_PCT} AS anomaly_pct
    FROM {q.READINGS} JOIN {q.MACHINES} USING (machine_id) GROUP BY 1, 2, 3)
"""

DAILY_ANOMALY_TREND = f"""
SELECT *, lag(anomaly_count) OVER (ORDER BY reading_date) AS previous_anomalies,
    lead(anomaly_count) OVER (ORDER BY reading_date) AS next_anomalies
FROM (
    SELECT CAST(reading_time AS DATE) AS reading_date, count(*) AS reading_count,
        {_ANOMALY_COUNT} AS anomaly_count, {_ANOMALY_PCT} AS anomaly_pct
    FROM {q.READINGS} WHERE reading_time IS NOT NULL GROUP BY 1)
"""

# The score is the exact fraction points / parts, using the common denominator 10,000 * n * nv * nt.
MACHINE_HEALTH_SCORE = f"""
WITH sums AS (
    SELECT machine_id, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration,
        avg(pressure) AS avg_pressure, avg(rpm) AS avg_rpm, avg(power_kw) AS avg_power_kw,
        {_ANOMALY_PCT} AS anomaly_pct, CAST(count(*) AS HUGEINT) AS n, {_ANOMALY_COUNT} AS a,
        CAST(sum(vibration) * 1000 AS HUGEINT) AS v, count(vibration) AS nv,
        CAST(sum(temperature) * 1000 AS HUGEINT) AS t, count(temperature) AS nt
    FROM {q.READINGS} WHERE machine_id IS NOT NULL GROUP BY 1
), scored AS (
    SELECT * EXCLUDE (n, a, v, nv, t, nt), nullif(10000 * n * nv * nt, 0) AS parts,
        10000 * (100 * n - 60 * a) * nv * nt - 5 * v * n * nt - t * n * nv AS points
    FROM sums
)
SELECT * EXCLUDE (points, parts), {q.ratio("points", "parts", 10)} AS health_score,
    dense_rank() OVER (ORDER BY points * 1000000000000000 // parts DESC NULLS LAST) AS health_rank
FROM scored
"""

ROLLING_MACHINE_TEMPERATURE = f"""
SELECT machine_id, reading_date, {q.ratio("daily", "1", 10)} AS avg_temperature,
    {q.ratio("sum(daily) OVER week", "count(daily) OVER week", 10)} AS rolling_temperature
FROM (
    SELECT machine_id, CAST(reading_time AS DATE) AS reading_date,
        {q.ratio("sum(temperature)", "count(temperature)", 12, 6)} AS daily
    FROM {q.READINGS} WHERE machine_id IS NOT NULL AND reading_time IS NOT NULL GROUP BY 1, 2)
WINDOW week AS (PARTITION BY machine_id ORDER BY reading_date ROWS 6 PRECEDING)
"""

SHIFT_SENSOR_CONDITIONS = f"""
SELECT production_log_id, l.machine_id, coalesce(downtime_minutes, 0) AS downtime_minutes,
    coalesce(units_scrapped, 0) AS units_scrapped, count(reading_id) AS reading_count,
    {_ANOMALY_COUNT} AS anomaly_count, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration
FROM {q.LOGS} l LEFT JOIN {q.READINGS} r
    ON l.machine_id = r.machine_id AND reading_time >= shift_start_time AND reading_time < shift_end_time
GROUP BY 1, 2, 3, 4
"""
