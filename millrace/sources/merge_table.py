"""A keyed, merge-on-read Parquet table that supports incremental updates without a full rewrite.

Each commit creates a version (see :mod:`millrace.sources.store`) containing only its inserted rows
(``change=1``) and deleted rows (``change=-1``). An update is a delete plus an insert, so the table also
serves as a change feed. Each version is range-partitioned on the first key column::

    v000007/key_range=12/change=1/part-*.parquet

Lookups read only the partitions containing their keys, and a partition modified by too many commits
is compacted independently. The cost of a batch therefore depends on its keys, not the table's history.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from millrace.sources.files import PARQUET_CODEC
from millrace.sources.store import TableStore, VersionLog

CHANGE_COLUMN = "change"
ADDED, WITHDRAWN = 1, -1

IDS_PER_PARTITION = 4_000_000
DAYS_PER_PARTITION = 32
KEYS_PER_TASK = 250_000

_PARTITION, _VERSION = "key_range", "_version"

# Maps each partition to its active data folders, as (version, change type) pairs.
Parts = Mapping[int, Sequence[tuple[int, int]]]


@dataclass(frozen=True)
class ChangeSet:
    """Row-level changes, marked in the ``change`` column as inserts (1) or deletes (-1)."""

    signed: DataFrame

    @classmethod
    def of(cls, inserts_df: DataFrame, deletes_df: DataFrame) -> ChangeSet:
        signed_df = inserts_df.withColumn(CHANGE_COLUMN, F.lit(ADDED))
        return cls(
            signed_df.unionByName(
                deletes_df.withColumn(CHANGE_COLUMN, F.lit(WITHDRAWN))
            )
        )

    @classmethod
    def replacing(cls, df: DataFrame, old: Column, new: Column) -> ChangeSet:
        """Build a delete from the ``old`` struct and an insert from the ``new`` struct of each row. Either may be null."""
        exploded_df = df.select(
            F.posexplode(F.array(old, new)).alias("is_new", "row")
        ).where(F.col("row").isNotNull())
        return cls(
            exploded_df.select(
                "row.*",
                F.when(F.col("is_new") == 1, ADDED)
                .otherwise(WITHDRAWN)
                .alias(CHANGE_COLUMN),
            )
        )

    @property
    def added(self) -> DataFrame:
        return self.signed.where(F.col(CHANGE_COLUMN) == ADDED).drop(CHANGE_COLUMN)

    @property
    def withdrawn(self) -> DataFrame:
        return self.signed.where(F.col(CHANGE_COLUMN) == WITHDRAWN).drop(CHANGE_COLUMN)


class MergeTable:
    """A merge-on-read table stored at ``path``.

    Each partition covers ``span`` consecutive integers or days of the first ``key`` column. Its
    current rows are spread across at most ``max_parts`` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        span: int = IDS_PER_PARTITION,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.key = list(key)
        self.span = span
        self.max_parts = max(2, max_parts)
        self.schema = StructType.fromDDL(schema)
        self.versions = VersionLog(spark, path)
        self._layout = {"key": self.key, "columns": schema, "span": span}

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        return self._present(self.partitions())

    def near(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the current rows that match ``keys_df`` on all key columns it contains.

        ``keys_df`` must include the first key column and should be cheap to scan twice. Callers that do their own
        matching can pass ``exact=False``: for large key sets, this skips the join and returns all rows in the key range.
        """
        join_keys = [name for name in self.key if name in keys_df.columns]
        parts = self.partitions()
        if not parts:
            return self._present({})
        bound_aggs = (F.array(F.min(name), F.max(name)) for name in join_keys)
        partition_ids, key_count, *bounds = keys_df.agg(
            F.collect_set(self._partition()), F.count("*"), *bound_aggs
        ).first()
        df = self._present(
            {
                partition: parts[partition]
                for partition in partition_ids
                if partition in parts
            }
        )
        for name, (low, high) in zip(join_keys, bounds):
            df = df.where(F.col(name).between(low, high))
        lookup_df = keys_df.select(*join_keys).distinct()
        if key_count <= KEYS_PER_TASK:
            return df.join(lookup_df, join_keys, "semi")
        # Repartition by key count: Spark sizes tasks by compressed bytes and would put ten million key-only rows in one task.
        return (
            df.join(
                lookup_df.repartition(key_count // KEYS_PER_TASK + 1, *join_keys),
                join_keys,
                "semi",
            )
            if exact
            else df
        )

    def commit(self, changes: ChangeSet, bookmark: int = 0) -> None:
        """Atomically apply ``changes`` and record ``bookmark`` in the same commit.

        Only existing rows may be deleted, and an existing key may be inserted only if it is also deleted.
        """
        version_counts = {
            partition: len({version for version, _ in parts})
            for partition, parts in self.partitions().items()
        }
        if to_compact := [
            partition
            for partition, count in version_counts.items()
            if count >= self.max_parts
        ]:
            self.compact(to_compact)
        cast_exprs = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        self._write(
            changes.signed.selectExpr(*cast_exprs, CHANGE_COLUMN),
            self.partitions(),
            bookmark,
            compacted=False,
        )

    def compact(self, partition_ids: Iterable[int] | None = None) -> None:
        """Compact the given partitions (all by default) into one part each, so they can be read without a join."""
        retained_parts = self.partitions()
        selected_parts = {
            partition: retained_parts.pop(partition)
            for partition in list(
                retained_parts if partition_ids is None else partition_ids
            )
        }
        self._write(
            self._present(selected_parts).withColumn(CHANGE_COLUMN, F.lit(ADDED)),
            retained_parts,
            self.bookmark(),
            compacted=True,
        )

    def partitions(self) -> dict[int, list[tuple[int, int]]]:
        return _parse_manifest_parts(self._note())

    def bookmark(self) -> int:
        """Return the last commit's bookmark, such as its offset in another table's change feed."""
        return self._note()["bookmark"]

    def commits_after(self, version: int) -> list[int]:
        later_versions = filter(
            self.versions.is_published,
            range(version + 1, (self.versions.current() or 0) + 1),
        )
        return [v for v in later_versions if not self.versions.note(v)["compacted"]]

    def changes(self, version: int) -> ChangeSet:
        """Return the rows inserted and deleted by commit ``version``."""
        parts = _parse_manifest_parts(self.versions.note(version))
        commit_parts = {
            partition: [part for part in parts[partition] if part[0] == version]
            for partition in parts
        }
        return ChangeSet.of(
            self._rows(commit_parts, ADDED).drop(_VERSION),
            self._rows(commit_parts, WITHDRAWN).drop(_VERSION),
        )

    def _note(self) -> dict:
        current = self.versions.current()
        manifest = (
            self.versions.note(current)
            if current
            else self._layout | {"partitions": {}, "bookmark": 0}
        )
        if manifest["span"] != self.span:
            raise ValueError(
                f"{self.versions.folder.path} has partitions of {manifest['span']} keys, not {self.span}"
            )
        return manifest

    def _partition(self) -> Column:
        key_column = self.key[0]
        numeric_key = (
            F.unix_date(key_column)
            if self.schema[key_column].dataType == DateType()
            else F.col(key_column)
        )
        return F.call_function("div", numeric_key, F.lit(self.span))

    def _present(self, parts: Parts) -> DataFrame:
        df = self._rows(parts, ADDED)
        if any(
            change_type == WITHDRAWN
            for partition_parts in parts.values()
            for _, change_type in partition_parts
        ):
            deletes_df = self._rows(parts, WITHDRAWN).select(*self.key, _VERSION)
            key_conditions = [df[name] == deletes_df[name] for name in self.key]
            df = df.join(
                deletes_df,
                [*key_conditions, df[_VERSION] < deletes_df[_VERSION]],
                "anti",
            )
        return df.drop(_VERSION)

    def _rows(self, parts: Parts, change_type: int) -> DataFrame:
        paths = (
            f"{self.versions.path(version)}/{_PARTITION}={partition}/{CHANGE_COLUMN}={change_type}"
            for partition, partition_parts in parts.items()
            for version, part_change_type in partition_parts
            if part_change_type == change_type
        )
        schema = StructType([*self.schema, StructField(_VERSION, IntegerType())])
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        changes_df: DataFrame,
        retained_parts: Parts,
        bookmark: int,
        compacted: bool,
    ) -> None:
        """Write a new version and publish a manifest with its parts appended to ``retained_parts``."""
        version = self.versions.unused()
        path = self.versions.name(version)
        folder = self.versions.folder
        versioned_df = changes_df.withColumns(
            {_VERSION: F.lit(version), _PARTITION: self._partition()}
        )
        sorted_df = versioned_df.hint("rebalance", _PARTITION).sortWithinPartitions(
            _PARTITION, CHANGE_COLUMN, *self.key
        )
        sorted_df.write.partitionBy(_PARTITION, CHANGE_COLUMN).parquet(
            self.versions.path(version), compression=PARQUET_CODEC
        )

        def list_partition_values(parent: str) -> list[int]:
            return sorted(
                int(name.partition("=")[2])
                for name in folder.names(parent)
                if "=" in name
            )

        parts = dict(retained_parts)
        for partition in list_partition_values(path):
            new_parts = (
                (version, change_type)
                for change_type in list_partition_values(
                    f"{path}/{_PARTITION}={partition}"
                )
            )
            parts[partition] = [*parts.get(partition, ()), *new_parts]
        manifest = {"partitions": parts, "bookmark": bookmark, "compacted": compacted}
        self.versions.publish(version, self._layout | manifest)


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``, whether written by :class:`TableStore` or :class:`MergeTable`."""
    store = TableStore(spark, folder)
    version_log = store.versions(name)
    manifest = version_log.note(current) if (current := version_log.current()) else {}
    if "key" in manifest:
        return MergeTable(
            spark,
            version_log.folder.path,
            manifest["key"],
            manifest["columns"],
            manifest["span"],
        ).read()
    return store.read(name)


def _parse_manifest_parts(manifest: dict) -> dict[int, list[tuple[int, int]]]:
    return {
        int(partition): [tuple(part) for part in parts]
        for partition, parts in manifest["partitions"].items()
    }
