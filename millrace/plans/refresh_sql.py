"""DuckDB cross-check of the executive KPIs."""

from millrace.functions import fragments_sql as q

_TOTAL_UNITS_SQL = f"{q.total('units_produced')} + {q.total('units_scrapped')}"

_METRICS = (
    (
        "on_time_delivery",
        q.percent(
            q.count_where("actual_arrival_date <= estimated_arrival_date"), "count(*)"
        ),
        f"""{q.SHIPMENTS} WHERE shipment_status = 'Delivered'
            AND actual_arrival_date IS NOT NULL AND estimated_arrival_date IS NOT NULL""",
    ),
    (
        "first_pass_yield",
        q.percent(q.count_where("inspection_result = 'Pass'"), "count(*)"),
        f"{q.INSPECTIONS} WHERE inspection_type = 'FinalInspection'",
    ),
    ("scrap_rate", q.percent(q.total("units_scrapped"), _TOTAL_UNITS_SQL), q.LOGS),
    (
        "production_yield",
        q.percent(q.total("units_produced"), _TOTAL_UNITS_SQL),
        q.LOGS,
    ),
    (
        "open_orders",
        q.percent(
            q.count_where("order_status IN ('Scheduled', 'InProgress', 'OnHold')"),
            "count(*)",
        ),
        q.PRODUCTION_ORDERS,
    ),
)

EXECUTIVE_FIGURES = " UNION ALL ".join(
    f"SELECT '{name}' AS figure_name, {expr} AS figure_value FROM {source}"
    for name, expr, source in _METRICS
)
