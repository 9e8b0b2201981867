"""DuckDB queries that cross-check each streaming job's final state after the full feed is processed."""

from millrace.functions import fragments_sql as q

_VALID_READINGS = f"(SELECT * FROM {q.READINGS} WHERE machine_id IS NOT NULL AND reading_time IS NOT NULL)"
_ANOMALY_COUNT = q.count_where("is_anomaly = 1")

INGESTED_READINGS = f"""
SELECT * EXCLUDE (is_anomaly, export_seq), coalesce(is_anomaly, 0) AS is_anomaly,
    CASE WHEN reading_time IS NULL THEN 'no_time'
        WHEN machine_id IS NULL OR machine_id NOT IN (SELECT machine_id FROM machines)
            THEN 'unknown_machine' END AS reject_reason
FROM {q.READINGS}
"""

MACHINE_DAILY_ANOMALIES = f"""
SELECT machine_id, CAST(reading_time AS DATE) AS reading_date, count(*) AS reading_count,
    {_ANOMALY_COUNT} AS anomaly_count, {q.share(_ANOMALY_COUNT, "count(*)")} AS anomaly_pct,
    avg(temperature) AS avg_temperature
FROM {_VALID_READINGS} GROUP BY 1, 2
"""

MACHINE_LATEST_STATE = f"""
SELECT * EXCLUDE (pct),
    CASE WHEN pct > 8 THEN 'Unstable' WHEN pct > 3 THEN 'Watch' ELSE 'Stable' END AS stability_status
FROM (
    SELECT machine_id, reading_id AS last_reading_id, reading_time AS last_reading_time,
        temperature AS last_temperature, vibration AS last_vibration
    FROM {_VALID_READINGS}
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY reading_time DESC, reading_id) = 1)
JOIN (
    SELECT machine_id, count(*) AS reading_count, {_ANOMALY_COUNT} AS anomaly_count,
        {q.share(_ANOMALY_COUNT, "count(*)")} AS pct
    FROM {_VALID_READINGS} GROUP BY 1) USING (machine_id)
"""
