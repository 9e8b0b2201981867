"""Versioned table storage with atomic overwrites.

Overwriting a Parquet folder deletes the old rows before writing the new ones, so readers may
see partial data. Instead, each write goes to a new version folder and becomes visible only
once its manifest is published::

    shipments/v000001/part-*.parquet
    shipments/v000002/part-*.parquet      interrupted: never published, so never read
    shipments/published/v000001.json

Each table supports one writer at a time. Superseded versions remain readable until an external
process removes them; :meth:`VersionLog.superseded` lists them.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sources.csv import read_written_csv, write_csv
from millrace.sources.files import PARQUET_CODEC, Folder
from millrace.sources.scratch import new_scratch_folder
from millrace.tables import MONTH_COLUMN

FORMATS = PARQUET, CSV = "parquet", "csv"

_PUBLISHED_FOLDER = "published"
_VERSION_PATTERN = re.compile(r"v(\d+)(\.json)?")


class VersionLog:
    """The version history of a table or model. The latest published version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._last_published: int | None = None

    def written(self) -> list[int]:
        """List the versions that have a data folder, including incomplete ones, oldest first."""
        return self._numbers("")

    def published(self) -> list[int]:
        return self._numbers(_PUBLISHED_FOLDER)

    def current(self) -> int | None:
        return self._own_newest() or max(self.published(), default=None)

    def is_published(self, version: int) -> bool:
        return self.folder.exists(_manifest_path(version))

    def unused(self) -> int:
        """Return the next available version number. Folders from interrupted writes are never reused."""
        return (
            self._own_newest() or max(self.written() + self.published(), default=0)
        ) + 1

    def path(self, version: int) -> str:
        return f"{self.folder.path}/{self.name(version)}"

    @staticmethod
    def name(version: int) -> str:
        return f"v{version:06d}"

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        self.folder.write_json(_manifest_path(version), manifest)
        self._last_published = version

    def note(self, version: int) -> dict[str, Any]:
        return self.folder.read_json(_manifest_path(version))

    def superseded(self, pinned: Collection[int] = ()) -> list[str]:
        """List the folders of older versions that are neither ``pinned`` nor referenced by the current version."""
        current = self.current()
        if current is None:
            return []
        partitions = self.note(current).get("partitions", {})
        retained_versions = {
            current,
            *pinned,
            *(version for parts in partitions.values() for version, _ in parts),
        }
        return [
            self.path(version)
            for version in self.written()
            if version < current and version not in retained_versions
        ]

    def _own_newest(self) -> int | None:
        """Return this writer's last published version if still the latest, so streams can avoid listing all versions."""
        last = self._last_published
        return (
            None
            if not last
            or self.folder.exists(self.name(last + 1))
            or self.is_published(last + 1)
            else last
        )

    def _numbers(self, subfolder: str) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.folder.names(subfolder))
        return sorted(int(match[1]) for match in matches if match)


def _manifest_path(version: int) -> str:
    return f"{_PUBLISHED_FOLDER}/{VersionLog.name(version)}.json"


@dataclass(frozen=True)
class StagedVersion:
    """A fully written version that can be validated before it is published to readers."""

    versions: VersionLog
    version: int
    rows: DataFrame
    rows_sent: int
    file_format: str

    def publish(self, **metadata: Any) -> DataFrame:
        manifest = {"schema": self.rows.schema.jsonValue(), "format": self.file_format}
        self.versions.publish(self.version, manifest | metadata)
        return self.rows


class TableStore:
    """Named tables under one folder. Writes use ``file_format``; reads use the format recorded in the manifest."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = PARQUET):
        if file_format not in FORMATS:
            raise ValueError(
                f"tables are stored as {' or '.join(FORMATS)}, not as {file_format}"
            )
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str | None,
        purpose: str,
        file_format: str = PARQUET,
    ) -> TableStore:
        """Open the store at ``path``, or a new store in the shared scratch folder if no path is given."""
        return cls(spark, path or new_scratch_folder(spark, purpose), file_format)

    def versions(self, name: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self.versions(name).current() is not None

    def draft(self, name: str, df: DataFrame) -> StagedVersion:
        """Stage ``df`` as a new, unpublished version. Parquet output is partitioned by ``record_month`` if present."""
        version_log = self.versions(name)
        version = version_log.unused()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        path = version_log.path(version)
        if self.file_format == CSV:
            write_csv(observed_df, path)
        else:
            observed_df.write.parquet(
                path,
                partitionBy=MONTH_COLUMN if MONTH_COLUMN in df.columns else None,
                compression=PARQUET_CODEC,
            )
        staged_df = self._files([path], df.schema, self.file_format)
        return StagedVersion(
            version_log, version, staged_df, observation.get["rows"], self.file_format
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored data."""
        return self.draft(name, df).publish()

    def clear(self, name: str) -> None:
        """Truncate the table ``name``, if it exists, by publishing an empty version."""
        version_log = self.versions(name)
        if (current := version_log.current()) is not None:
            version_log.publish(
                version_log.unused(), version_log.note(current) | {"empty": True}
            )

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Return a snapshot of the table ``name`` at ``version`` (current by default), unaffected by later writes."""
        version_log = self.versions(name)
        version = version or version_log.current()
        if version is None:
            raise FileNotFoundError(f"no table {name} has been written to {self.path}")
        manifest = version_log.note(version)
        paths = [] if manifest.get("empty") else [version_log.path(version)]
        return self._files(
            paths,
            StructType.fromJson(manifest["schema"]),
            manifest.get("format", PARQUET),
        )

    def _files(
        self, paths: list[str], schema: StructType, file_format: str
    ) -> DataFrame:
        if file_format == CSV:
            return read_written_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)
