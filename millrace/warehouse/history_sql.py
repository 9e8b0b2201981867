"""DuckDB cross-check of the history of the machine with the most readings, using a full scan of readings and logs."""

from millrace.functions import fragments_sql as q

MACHINE_PERIOD_HISTORY = f"""
WITH records AS (
    SELECT 'reading' AS record_kind, reading_id AS record_id, machine_id, CAST(reading_time AS DATE) AS record_date,
        reading_time AS record_time, temperature, vibration, pressure, rpm, power_kw, is_anomaly
    FROM {q.READINGS}
    UNION ALL BY NAME
    SELECT 'log' AS record_kind, production_log_id AS record_id, machine_id, log_date AS record_date,
        shift_start_time AS record_time, production_order_id, operator_id, shift_end_time,
        units_produced, units_scrapped, downtime_minutes
    FROM {q.LOGS}),
in_period AS (SELECT * FROM records WHERE record_date BETWEEN DATE '2025-03-15' AND DATE '2025-06-14')
SELECT * FROM in_period WHERE machine_id = (
    SELECT machine_id FROM in_period WHERE record_kind = 'reading' AND machine_id IS NOT NULL
    GROUP BY machine_id ORDER BY count(*) DESC, machine_id LIMIT 1)
"""
