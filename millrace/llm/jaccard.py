"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-shingle matrix, A times its transpose holds all intersection sizes. Pairs that
meet the similarity threshold form edges. Only parts of the product that can hold an edge are computed:

1. Documents with identical shingle sets are deduplicated into one row.
2. Prefix filtering: an edge requires an overlap of at least the threshold times a row's size. The first
   shared column of two matching rows therefore lies in both prefixes: the columns from which at least
   that much weight remains. Rows with an empty prefix, such as those sharing only boilerplate, are dropped.
3. Rows are partitioned into blocks of bounded size, with similar rows co-located. Two blocks that share
   a prefix column form a tile, and only rows with such a column are shuffled to it.
4. Each tile accumulates overlaps over bands of columns and discards pairs whose overlap is below the
   minimum required for their sizes.

Grouping does not need every edge. Each block is first compared with itself and one other block per
column. Further tiles are computed only for rows still in different components, so the cost of a
near-duplicate group is linear rather than quadratic in its size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged
from millrace.llm.components import connected_components
from millrace.llm.frames import (
    skew_safe_join,
    join_to_documents,
    deduplicate_by_key,
    stored,
)
from millrace.llm.incidence import (
    HOT_SHINGLE_MIN_DOCUMENTS,
    fingerprint_shingle_sets,
    build_incidence_matrix,
)
from millrace.llm.tasks import Columns, map_groups

_BAND_COLUMNS = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    Sets of ``width``-word shingles match when their Jaccard similarity is at least ``threshold``.
    The other fields tune performance and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_rows: int = 128
    block_entries: int = 1_000_000
    hot_documents: int = HOT_SHINGLE_MIN_DOCUMENTS

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Null texts and texts without words have no shingles and match nothing. For duplicate ids, the
    greatest text is used. Rows with a null id are excluded from matching and get a null component.
    """
    members, matrix = _build_members_and_matrix(documents, settings)
    cells = stored(_build_cells(matrix), "cells")
    pivot_cells = cells.groupBy("column").agg(
        F.min("block").alias("block"), F.min_by("rows", "block").alias("rows")
    )
    components = connected_components(
        _compute_spanning_edges(
            matrix,
            _diagonal_tiles(cells).union(_off_diagonal_tiles(cells, pivot_cells)),
            settings,
        )
    )

    candidates = stored(_find_cross_component_rows(matrix, components), "contested")
    if not candidates.isEmpty():
        components = connected_components(
            components.union(_find_residual_edges(candidates, settings))
        )
    labeled = skew_safe_join(
        members,
        components.withColumnRenamed("node", "representative"),
        ["representative"],
        "left",
    )
    return labeled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the member documents of each set.

    Pairs have ``left_id`` < ``right_id``, ``overlap`` and ``similarity``. Members have ``doc_id``,
    ``n_shingles`` and ``representative``, the smallest id with the same set, which the pairs refer to.
    Nulls, empty texts and duplicate ids are handled as in :func:`find_similar_groups`. Prefer that
    function for large groups, since the number of pairs is quadratic in the group size.
    """
    members, matrix = _build_members_and_matrix(documents, settings)
    cells = stored(_build_cells(matrix), "cells")
    schema = "left_id bigint, right_id bigint, overlap bigint, similarity double"
    return (
        _multiply(
            matrix,
            _diagonal_tiles(cells).union(_off_diagonal_tiles(cells, cells)),
            settings,
            _edges_to_columns,
            schema,
        ),
        members,
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_similar_groups` group, plus rows with a null id."""
    unique_docs = deduplicate_by_key(documents, "doc_id", "text")
    duplicates = find_similar_groups(unique_docs, settings).where(
        F.col("component_id") != F.col("doc_id")
    )
    return join_to_documents(
        unique_docs, stored(duplicates.select("doc_id"), "surplus"), ["doc_id"], "anti"
    )


def _build_members_and_matrix(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the matrix rows of representatives that pass the prefix filter."""
    documents = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    fingerprints = stored(fingerprint_shingle_sets(documents, settings.width), "sets")
    has_id = F.col("doc_id").isNotNull()
    eligible = fingerprints.where(has_id & (F.col("n_shingles") > 0))
    distinct_sets = eligible.groupBy("fingerprint", "n_shingles").agg(
        F.min("doc_id").alias("first")
    )
    representative = F.when(has_id, F.coalesce("first", "doc_id")).alias(
        "representative"
    )
    members = skew_safe_join(
        fingerprints, distinct_sets, ["fingerprint", "n_shingles"], "left"
    )

    num_entries = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    rows = build_incidence_matrix(
        documents.where(has_id), settings.width, num_entries, settings.hot_documents
    )
    with_size = rows.join(
        distinct_sets.select(
            F.col("first").alias("doc_id"), F.col("n_shingles").alias("size")
        ),
        "doc_id",
    )
    numerator, denominator = settings.fraction.as_integer_ratio()
    prefix_bounds = F.filter(
        "remaining",
        lambda weight: denominator * weight.cast("bigint") >= numerator * F.col("size"),
    )
    with_prefix = with_size.withColumn(
        "prefix", F.slice("columns", 1, F.size(prefix_bounds))
    ).drop("remaining")
    matrix = stored(with_prefix.where(F.size("prefix") > 0), "rows")
    return members.select("doc_id", "n_shingles", representative), _assign_blocks(
        matrix, settings
    )


def _assign_blocks(
    matrix: DataFrame, settings: JoinSettings, *extra_keys: Column
) -> DataFrame:
    """Add a ``block`` column. Rows that differ in ``extra_keys`` never share a block.

    Similar rows usually share the blocking key ``home``, a min-hash of their prefix. Skewed keys are
    salted into several blocks.
    """
    matrix = matrix.withColumn("home", F.xxhash64(F.array_min("prefix"), *extra_keys))
    load = F.greatest(
        F.count("*") / settings.block_rows,
        F.sum(F.size("columns")) / settings.block_entries,
    )
    skewed_keys = stored(
        matrix.groupBy("home")
        .agg(F.ceil(load).alias("parts"))
        .where(F.col("parts") > 1),
        "large-homes",
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "parts"))
    return (
        skew_safe_join(matrix, skewed_keys, ["home"], "left")
        .withColumn("block", block)
        .drop("home", "parts")
    )


def _build_cells(matrix: DataFrame, columns: str = "prefix") -> DataFrame:
    """Build an inverted index on the array named by ``columns``, listing the ``rows`` per ``column`` and ``block``."""
    entries = matrix.select("doc_id", "block", F.explode(columns).alias("column"))
    return entries.groupBy("column", "block").agg(
        F.collect_list("doc_id").alias("rows")
    )


def _diagonal_tiles(cells: DataFrame) -> DataFrame:
    """Return the diagonal tiles. Each record has blocks ``left`` and ``right`` and a subset of the tile's ``rows``."""
    return cells.where(F.size("rows") > 1).select(
        F.col("block").alias("left"), F.col("block").alias("right"), "rows"
    )


def _off_diagonal_tiles(cells: DataFrame, others: DataFrame) -> DataFrame:
    """Join ``cells`` to ``others`` on ``column`` to get cross-block tiles, in the format of :func:`_diagonal_tiles`."""
    others = others.withColumnsRenamed({"block": "other_block", "rows": "other_rows"})
    cell_pairs = skew_safe_join(cells, others, ["column"]).where(
        F.col("block") != F.col("other_block")
    )
    left = F.least("block", "other_block")
    right = F.greatest("block", "other_block")
    return cell_pairs.select(
        left.alias("left"),
        right.alias("right"),
        F.concat("rows", "other_rows").alias("rows"),
    )


def _find_cross_component_rows(matrix: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows with a prefix column that spans multiple components and multiple blocks.

    ``prefix`` is restricted to those columns. ``stray`` lists the ones for which the row is outside
    the column's largest component.
    """
    labeled = matrix.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component = F.coalesce("component", "doc_id").alias("component")
    entries = labeled.select(
        "doc_id", "block", component, F.explode("prefix").alias("column")
    )
    component_stats = entries.groupBy("column", "component").agg(
        F.count("*").alias("count"),
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
    )
    is_split = (F.count("*") > 1) & (F.min("first_block") != F.max("last_block"))
    largest = F.max(F.struct("count", "component"))["component"]
    split_columns = (
        component_stats.groupBy("column")
        .agg(largest.alias("largest"), is_split.alias("divided"))
        .where("divided")
    )
    minority_column = F.when(F.col("component") != F.col("largest"), F.col("column"))
    aggregations = F.collect_list("column").alias("prefix"), F.collect_list(
        minority_column
    ).alias("stray")
    candidates = (
        skew_safe_join(entries, split_columns, ["column"])
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    return matrix.drop("prefix", "block").join(candidates, "doc_id")


def _find_residual_edges(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find the edges between components that the first pass missed.

    Every such edge involves a minority row (non-empty ``stray``), so only those rows probe for matches.
    They get separate blocks, since even a few mixed into a large group would force recomputing all its tiles.
    """
    is_minority = F.size("stray") > 0
    matrix = _assign_blocks(candidates, settings, is_minority)
    tiles = _diagonal_tiles(_build_cells(matrix.where(is_minority))).union(
        _off_diagonal_tiles(_build_cells(matrix), _build_cells(matrix, "stray"))
    )
    return _compute_spanning_edges(matrix, tiles, settings)


class _TileEdges(NamedTuple):
    """The edges of one tile. ``left`` and ``right`` are indices into ``ids``, which is sorted ascending."""

    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray
    union: np.ndarray


def _multiply(
    matrix: DataFrame,
    tiles: DataFrame,
    settings: JoinSettings,
    report: Callable[[_TileEdges], Columns],
    schema: str,
) -> DataFrame:
    def multiply_tile(tile: pa.Table) -> Columns:
        return report(_compute_tile_edges(tile.sort_by("doc_id"), settings.fraction))

    merged_tiles = tiles.groupBy("left", "right").agg(
        F.array_distinct(F.flatten(F.collect_list("rows"))).alias("rows")
    )
    assignments = merged_tiles.select(
        "left", "right", F.explode("rows").alias("doc_id")
    )
    tile_rows = skew_safe_join(
        assignments,
        matrix.select("doc_id", "block", "size", "columns", "weights"),
        ["doc_id"],
    )
    return map_groups(tile_rows.groupBy("left", "right"), multiply_tile, schema)


def _compute_spanning_edges(
    matrix: DataFrame, tiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    return _multiply(
        matrix, tiles, settings, _spanning_forest, "node bigint, component bigint"
    )


def _compute_tile_edges(tile: pa.Table, threshold: Fraction) -> _TileEdges:
    ids, sizes, blocks = (
        np.asarray(tile[name]) for name in ("doc_id", "size", "block")
    )
    is_left, is_right = (blocks == tile[side][0].as_py() for side in ("left", "right"))
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    overlap = _compute_overlaps(
        Ragged.of(tile["columns"]), Ragged.of(tile["weights"]).values, left, right
    )
    union = sizes[left, None] + sizes[right] - overlap
    is_match = threshold.denominator * overlap >= threshold.numerator * union
    matches = np.nonzero(np.triu(is_match, 1) if is_left.all() else is_match)
    return _TileEdges(
        ids, left[matches[0]], right[matches[1]], overlap[matches], union[matches]
    )


def _compute_overlaps(
    rows: Ragged, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the overlaps between ``left`` and ``right`` rows, densifying one band of shared columns at a time."""
    col_indices = pd.factorize(rows.values)[0]
    is_shared = np.bincount(col_indices) > 1
    num_shared = np.count_nonzero(is_shared)
    col_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[col_indices]
    row_indices = rows.owners()
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, _BAND_COLUMNS):
        in_band = (col_indices >= start) & (col_indices < start + _BAND_COLUMNS)
        band = np.zeros((len(rows), min(_BAND_COLUMNS, num_shared - start)))
        band[row_indices[in_band], col_indices[in_band] - start] = weights[in_band]
        overlap += band[left] @ np.sign(band[right]).T
    return overlap.astype(np.int64)


def _edges_to_columns(links: _TileEdges) -> Columns:
    low, high = np.sort([links.ids[links.left], links.ids[links.right]], axis=0)
    return {
        "left_id": low,
        "right_id": high,
        "overlap": links.overlap,
        "similarity": links.overlap / links.union,
    }


def _spanning_forest(links: _TileEdges) -> Columns:
    """Return at most one edge per row, pointing to the smallest id in its component within the tile."""
    root = np.arange(len(links.ids))
    while np.any((left := root[links.left]) != (right := root[links.right])):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        root = root[root]
    is_child = root != np.arange(len(root))
    return {"node": links.ids[is_child], "component": links.ids[root[is_child]]}
