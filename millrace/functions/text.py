"""Parsers for string columns that were entered manually or exported by other tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Manually entered values may have leading or trailing spaces. Out-of-range years are treated as typos.
NUMBER_PATTERN = r"\A *[+-]?\d{1,9}(\.\d+)? *\z"
TIME_PATTERN = r"\A *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *\z"
FIRST_YEAR, LAST_YEAR = 1678, 2261

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing(name: str) -> Column:
    """Replace missing-value markers in string column ``name`` with null."""
    return F.expr(f"CASE WHEN `{name}` NOT IN ({_MARKER_LIST}) THEN `{name}` END")


def parse_number(name: str) -> Column:
    """Parse string column ``name`` as a double, returning null unless it is a plain decimal number."""
    return F.expr(
        f"CASE WHEN `{name}` RLIKE r'{NUMBER_PATTERN}' THEN try_cast(`{name}` AS double) END"
    )


def parse_timestamp(name: str) -> Column:
    """Parse an ISO date or timestamp from string column ``name``, returning null if invalid."""
    year = f"substring(ltrim(`{name}`), 1, 4)"
    is_valid = f"`{name}` RLIKE r'{TIME_PATTERN}' AND {year} >= '{FIRST_YEAR}' AND {year} <= '{LAST_YEAR}'"
    return F.expr(f"CASE WHEN {is_valid} THEN try_cast(`{name}` AS timestamp_ntz) END")


def parse_exported_value(name: str, data_type: str) -> Column:
    """Parse the system-generated CSV column ``name`` as ``data_type``, returning null if invalid."""
    if data_type in ("int", "bigint"):
        # Tools without nullable integers write 12 as 12.0 in a column that contains nulls.
        without_fraction = rf"regexp_replace(`{name}`, r'\.0+ *\z', '')"
        return F.expr(
            f"coalesce(try_cast(`{name}` AS {data_type}), try_cast({without_fraction} AS {data_type}))"
        )
    if data_type in ("date", "timestamp_ntz"):
        # Require a full date, since a plain cast would parse '2024' as 2024-01-01.
        has_full_date = rf"`{name}` RLIKE r'\A *\d{{4}}-\d\d-\d\d'"
        return F.expr(
            f"CASE WHEN {has_full_date} THEN CAST(try_cast(`{name}` AS timestamp_ntz) AS {data_type}) END"
        )
    # Casting to decimal already nulls every missing-value marker, but 'NaN' is a valid double.
    return (
        F.col(name) if data_type.startswith("decimal") else null_if_missing(name)
    ).try_cast(data_type)
