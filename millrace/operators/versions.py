"""Deduplicate exports that contain duplicates and corrections, keeping one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.sources.scratch import checkpoint
from millrace.tables import SEQUENCE_COLUMN

# Maximum bitmap size in 64-bit words. Three million duplicate keys set about 10% of the bits.
DUPLICATE_FILTER_WORDS = 2**19

_PLACE, _WORD, _BITS = "_place", "_word", "_bits"


def top_n_per_group(rows: DataFrame, window: WindowSpec, places: int) -> DataFrame:
    """Return the first ``places`` rows of each group in the ordered ``window``, regardless of group size.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle. Every input task keeps
    only its local top rows, so a group of a billion rows shuffles just ``places`` rows per input task.
    """
    return (
        rows.withColumn(_PLACE, F.row_number().over(window))
        .where(F.col(_PLACE) <= places)
        .drop(_PLACE)
    )


def first_versions(rows: DataFrame, *key: str) -> DataFrame:
    """Return the row with the lowest export sequence number for each ``key``. Tied rows are exact duplicates."""
    return top_n_per_group(
        rows, Window.partitionBy(*key).orderBy(SEQUENCE_COLUMN), places=1
    )


class DuplicateKeyFilter:
    """Separates rows whose integer ``key`` is unique in ``rows``, so that they can skip the shuffle.

    Only the keys are counted. Each duplicate key is hashed to a bit in a bounded-size bitmap, which is broadcast.
    A hash collision causes a false positive, which shuffles the row unnecessarily but loses no data.

    The rows are read once here and once per output of :meth:`split`, so they should come from Parquet files.
    """

    def __init__(
        self, rows: DataFrame, key: str, num_words: int = DUPLICATE_FILTER_WORDS
    ):
        bit_index = F.pmod(F.xxhash64(F.col(key).cast("bigint")), 64 * num_words)
        self._word = F.shiftright(bit_index, 6)
        self._bit = (bit_index % 64).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), self._bit)
        duplicate_keys = rows.groupBy(key).count().where(F.col("count") > 1)
        self._bitmap = checkpoint(
            duplicate_keys.groupBy(self._word.alias(_WORD)).agg(
                F.bit_or(bit_mask).alias(_BITS)
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the filter's source rows, or a subset of them, into unique-key rows and possible duplicates."""
        joined = rows.withColumn(_WORD, self._word).join(
            F.broadcast(self._bitmap), _WORD, "left"
        )
        maybe_duplicate = F.bit_get(F.zeroifnull(_BITS), self._bit) == 1
        return joined.where(~maybe_duplicate).select(*rows.columns), joined.where(
            maybe_duplicate
        ).select(*rows.columns)


def content_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash of all columns except the export sequence number.

    This distinguishes versions of an id without shuffling full rows. Spark's hash skips nulls, so
    each column's null flag is hashed too.
    """
    values = [F.col(name) for name in rows.columns if name != SEQUENCE_COLUMN]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def count_distinct_rows(rows: DataFrame, key: str) -> int:
    """Count distinct rows, ignoring the export sequence number."""
    return rows.select(key, content_hash(rows)).distinct().count()
