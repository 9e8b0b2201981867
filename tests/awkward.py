"""Generate exports for a small plant that cover the edge cases of each column type.

All values are synthetic, and the malformed ones are intentional. Values are sampled from short
lists, so ties, zero divisors, boundary values and skewed keys are common.
"""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from millrace.tables import DATE, INT, SEQUENCE_COLUMN, TABLES, TEXT, TIME, Field, Table

ROW_COUNTS = {
    "sensor_readings": 900,
    "production_logs": 500,
    "companies": 90,
    "machines": 40,
    "operators": 40,
}
DEFAULT_ROW_COUNT = 160

TEXTS = [
    *["", "NA", "None", "null", " NA", "Unknown", "x", "X", "x ", "größe ⚠ 😀"],
    *[
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "old\r\nlines",
        '"',
        "😀" * 20,
        "y" * 600,
    ],
]
NUMBER_TEXTS = [
    *[
        "1",
        "0",
        " 1 ",
        "1.0",
        "1.7",
        "-0.5",
        "+1",
        "2.5",
        "3",
        "4",
        "4.0",
        "4.005",
        "5",
        "5.001",
        "007",
    ],
    *[
        "12.5",
        "-1",
        "4,2",
        "1e2",
        ".5",
        "5.",
        "True",
        "two",
        "1234567890",
        "1\n",
        "\t1",
        "٣",
        "",
        "N/A",
    ],
]
TIME_TEXTS = [
    *[
        "2024-02-29",
        "2023-02-29",
        "2023-04-31",
        " 2024-03-10 02:30:00 ",
        "2024-03-10T02:30:00",
        "2024",
    ],
    *[
        "1677-12-31",
        "1678-01-01",
        "2261-12-31 23:59:59",
        "2262-01-01",
        "2024-01-01 24:00:00",
        "NULL",
    ],
    *[
        "2024-01-01 10:00:60",
        "2024-1-1",
        "17.06.2024",
        "2025-12-31 23:59:59.5",
        "2025-01-01\n",
        "",
    ],
]
AMOUNTS = [
    "0",
    "0",
    "1",
    "1.5",
    "4",
    "-1",
    "0.005",
    "0.125",
    "19",
    "63.5",
    "501.35",
    "100",
    "90",
    "120",
]
WHOLE_NUMBERS = [0, 0, 1, -1, 2, 30, 31, 480, 2500, 5001]
DAYS_BEFORE_SNAPSHOT = [
    -3,
    0,
    1,
    2,
    120,
    121,
    180,
    181,
    365,
    366,
    662,
    730,
    731,
    25_000,
]
SECONDS_SINCE_MIDNIGHT = [0, 0, 59, 61, 3599.5, 9000, 21_600, 50_400, 86_399.999]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {name: _rows(rng, table) for name, table in TABLES.items()}


def _rows(rng: random.Random, table: Table) -> list[dict]:
    size = ROW_COUNTS.get(table.name, DEFAULT_ROW_COUNT)
    # One hot id repeats with new values each time; about half of the rows pass all validation rules.
    ids = [*range(size), *rng.choices(range(size), k=size // 5), *[7] * (size // 3)]
    rows = [
        {table.id: id_, **_generate_row(rng, table, id_, rng.random() < 0.5)}
        for id_ in ids
    ]
    rows += [dict(row) for row in rng.sample(rows, size // 10)]
    rng.shuffle(rows)
    rows = [row | {SEQUENCE_COLUMN: position} for position, row in enumerate(rows)]
    rows += rng.sample(rows, size // 10)
    rng.shuffle(rows)
    return rows


def _generate_row(rng: random.Random, table: Table, id_: int, is_clean: bool) -> dict:
    row = {
        field.name: _generate_value(rng, field, id_, is_clean)
        for field in table.fields[1:]
    }
    if "company_role" in row:
        row["company_role"] = rng.choice(["Customer", "Supplier"] * 6 + ["supplier"])
    return row


def _generate_value(rng: random.Random, field: Field, id_: int, is_clean: bool):
    if not is_clean and rng.random() < 0.2:
        return None
    if field.parent:
        parent_count = ROW_COUNTS.get(field.parent.table, DEFAULT_ROW_COUNT)
        return rng.choice(
            [
                rng.randrange(4),
                rng.randrange(parent_count),
                rng.randrange(parent_count + 5),
            ]
        )
    if field.hand_typed and field.is_time:
        return (
            _generate_timestamp(rng).strftime("%Y-%m-%d %H:%M:%S")
            if is_clean
            else rng.choice(TIME_TEXTS)
        )
    if field.hand_typed:
        return rng.choice(NUMBER_TEXTS[:5] if is_clean else NUMBER_TEXTS)
    if field.type == TEXT and field.check:
        allowed_values = re.findall(r"'(\w+)'", field.check.template)
        invalid_values = [
            allowed_values[0].lower(),
            allowed_values[-1] + " ",
            "NA",
            "Unknown",
        ]
        return rng.choice(
            allowed_values if is_clean else allowed_values * 2 + invalid_values
        )
    if field.type == TEXT:
        return f"{field.name[:3]}{id_ % 70}" if is_clean else rng.choice(TEXTS)
    if field.type == DATE:
        return _generate_timestamp(rng).date()
    if field.type == TIME:
        return _generate_timestamp(rng)
    if field.type == INT:
        return rng.choice([0, 0, 0, 1, 1, 2, -1] if field.flag else WHOLE_NUMBERS)
    scale = int(field.type[-2])
    return round(Decimal(rng.choice(AMOUNTS)), scale)


def _generate_timestamp(rng: random.Random) -> datetime:
    day = date(2026, 1, 1) - timedelta(days=rng.choice(DAYS_BEFORE_SNAPSHOT))
    return datetime(day.year, day.month, day.day) + timedelta(
        seconds=rng.choice(SECONDS_SINCE_MIDNIGHT)
    )
