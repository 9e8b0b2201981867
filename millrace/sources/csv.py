"""Read and write RFC 4180 CSV files with headers: quotes are escaped by doubling and backslashes are literal."""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.text import parse_exported_value
from millrace.operators.frames import stacked, create_summary_df
from millrace.sources.files import Entry, Folder

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINES_PER_FILE = 2**33
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class ExportError(Exception):
    """Raised when an input is missing, empty or does not match the expected schema."""


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file or folder, selecting and casting the columns in ``column_types``.

    No rows are dropped: missing-value markers and unparseable values become null.
    """
    return cast_columns(read_csv_text(spark, path, list(column_types)), column_types)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.select(
        *(
            parse_exported_value(name, dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read ``columns`` (all by default) from a CSV file or folder as raw strings.

    If ``position`` names a column that the files lack, it is added as a sequence number ordered by file
    name, then line. All files must have the same header, but line endings may differ between files.

    A file is split across tasks unless its rows need sequence numbers or it contains multiline
    fields. In those cases, large exports should be delivered as multiple files.
    """
    files = [entry for entry in Folder(spark, path).entries() if not entry.is_folder]
    if not files:
        raise ExportError(f"no CSV files at {path}")
    for file in files:
        if file.size == 0:
            raise ExportError(f"{file.path} is empty")

    header = _read_header(spark, files[0])
    missing_columns = [name for name in columns if name not in (*header, position)]
    if missing_columns:
        raise ExportError(
            f"{files[0].path} lacks the columns {', '.join(missing_columns)}"
        )
    schema = StructType([StructField(name, StringType()) for name in header])
    needs_position = bool(position) and position not in header

    def read_file_group(
        has_crlf: bool, has_line_breaks: bool, file_names: set[str]
    ) -> DataFrame:
        paths = [_escape_glob(file) for file in files if file.name in file_names]
        use_multiline = has_line_breaks or needs_position
        # Set CRLF explicitly: with auto-detection, the parser also normalizes CRLF inside quoted fields.
        line_options = {
            "multiLine": use_multiline,
            "lineSep": "\r\n" if use_multiline and has_crlf else None,
        }
        df = (
            spark.read.schema(schema)
            .options(**_CSV_OPTIONS, enforceSchema=False)
            .csv(paths, **line_options)
        )
        return _add_row_position(df, files, position) if needs_position else df

    raw_df = stacked(
        read_file_group(crlf, breaks, set(names))
        for crlf, breaks, names in _detect_file_layouts(spark, path).collect()
    )
    return raw_df.select(*columns) if columns else raw_df


def _detect_file_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Group file names by whether the header ends in CRLF and whether any field contains a line break.

    This scan only checks line endings and quotes, so it is much cheaper than parsing and can split any file.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    has_line_break = (quote_count % 2 == 1) | (
        F.octet_length(F.substring_index(line, "\r", 1)) < F.octet_length(line) - 1
    )
    line_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        line, _file_name().alias("file"), line_id.alias("number")
    )
    layout_aggs = F.min_by(line.endswith("\r"), "number").alias("crlf"), F.bool_or(
        has_line_break
    ).alias("breaks")
    return (
        lines_df.groupBy("file")
        .agg(*layout_aggs)
        .groupBy("crlf", "breaks")
        .agg(F.collect_list("file"))
    )


def _file_name() -> Column:
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _escape_glob(file: Entry) -> str:
    """Return the file's path with glob characters escaped so that Spark treats them literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)


def _add_row_position(df: DataFrame, files: list[Entry], position: str) -> DataFrame:
    # Each file is read in order by a single task, and the low 33 bits hold the row number within that task.
    row_index = F.monotonically_increasing_id() % _LINES_PER_FILE
    file_offsets = [
        (file.name, index * _LINES_PER_FILE) for index, file in enumerate(files)
    ]
    return (
        df.withColumns({"_file": _file_name(), "_line": row_index})
        .join(
            create_summary_df(
                df.sparkSession, file_offsets, "_file string, _start bigint"
            ),
            "_file",
        )
        .select(
            *df.columns,
            (F.col("_start") + F.col("_line")).cast("string").alias(position),
        )
    )


def _read_header(spark: SparkSession, file: Entry) -> list[str]:
    first_row = spark.read.text(_escape_glob(file)).head()
    line = first_row.value.lstrip("\ufeff") if first_row else ""
    if not line.strip():
        raise ExportError(f"{file.path} is empty")
    return next(csv.reader([line]))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files, preserving precision and whitespace."""
    df.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT, lineSep="\n").csv(
        path
    )


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_csv`. Only empty fields become null; malformed values raise an error."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT
    )
    return reader.csv(list(paths), multiLine=True, mode="FAILFAST")
