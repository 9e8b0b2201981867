"""Running this package's array code in Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import millrace
from millrace.llm.arrays import Ragged, chunk_slices
from millrace.sources.files import Folder
from millrace.sources.scratch import new_scratch_folder

# The values of each column, by its name.
Columns = Mapping[str, Any]

# Array code needs some tens of bytes per byte of text, so it takes a batch in slices of this size.
SLICE_BYTES = 4 << 20

_ARCHIVE_NAME = "millrace-tasks.zip"
_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Let the executors import this library even where it is not installed."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = Folder(spark, new_scratch_folder(spark, "library"))
            folder.write_bytes(_ARCHIVE_NAME, _build_library_archive())
            spark.sparkContext.addPyFile(f"{folder.address}/{_ARCHIVE_NAME}")
            _shipped_contexts.add(spark.sparkContext)


def _build_library_archive() -> bytes:
    package = Path(millrace.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as files:
        for module in sorted(package.rglob("*.py")):
            files.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return archive.getvalue()


def make_array_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function from a ``function`` of Arrow arrays."""
    ship_library(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        result = function(*arrays)
        _release_memory()
        return result

    apply.__name__ = function.__name__
    # The mark only keeps Spark from copying the call into every filter on its result.
    return F.arrow_udf(apply, returns).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """An :func:`array_function` of one text column, which gets the texts in slices of about ``size`` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[part])
                for part in chunk_slices(Ragged.of(texts).offsets, size)
            ]
        )

    apply.__name__ = function.__name__
    return make_array_udf(spark, apply, returns)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose column ``text`` holds about ``size`` bytes."""
    for batch in batches:
        for part in chunk_slices(Ragged.of(batch["text"]).offsets, size):
            yield batch[part]


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name, in any types that convert to ``schema``."""
    ship_library(rows.sparkSession)
    to_batch = make_batch_converter(schema)

    def apply(batches):
        yield from map(to_batch, function(batches))
        _release_memory()

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, schema)


def map_groups(
    groups: GroupedData, function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """``applyInArrow`` in the manner of :func:`map_batches`. The caller must bound the size of a group."""
    ship_library(groups.session)
    to_batch = make_batch_converter(schema)

    def apply(table):
        result = pa.Table.from_batches([to_batch(function(table))])
        if table.nbytes >= SLICE_BYTES:
            _release_memory()
        return result

    apply.__name__ = function.__name__
    return groups.applyInArrow(apply, schema)


def make_batch_converter(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def typed(values: Any, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return lambda columns: pa.record_batch(
        [typed(columns[field.name], field.type) for field in fields], schema=fields
    )


def _release_memory() -> None:
    """Give freed memory back to the system. Spark keeps idle workers alive, and each would hold on to its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
