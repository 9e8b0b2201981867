"""DuckDB reference queries for validating the sensor feed statistics."""

from millrace.functions import fragments_sql as q
from millrace.tables import SENSOR_MEASURES

SENSOR_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(v) AS null_count, count(v) AS value_count,
        avg(v) AS mean_value, stddev_samp(v) AS stddev_value, min(v) AS min_value,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
        max(v) AS max_value
    FROM (SELECT CAST({name} AS DOUBLE) AS v FROM sensor_readings)"""
    for name in (*SENSOR_MEASURES, "is_anomaly")
)

SENSOR_LABEL_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure_name, count(*) AS pair_count,
        CASE WHEN count(DISTINCT {name}) > 1 AND count(DISTINCT is_anomaly) > 1
            THEN corr({name}, is_anomaly) END AS label_correlation
    FROM sensor_readings WHERE {name} IS NOT NULL AND is_anomaly IS NOT NULL"""
    for name in SENSOR_MEASURES
)

SENSOR_LABEL_BALANCE = f"""
SELECT *, {q.share("row_count", "sum(row_count) OVER ()")} AS row_pct
FROM (SELECT is_anomaly, count(*) AS row_count FROM sensor_readings GROUP BY 1)
"""
