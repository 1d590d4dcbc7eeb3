"""Gap-free row numbers and dense keys without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the order and sorted within each partition; each row's
partition id and position in its partition are then stored with it in a
Parquet table in the shared folder, which fixes them however the rows are
later read.  A row's number is the count of rows in the partitions before it
plus its position.  The per-partition counts are one row per partition, a
size bounded by the partition count, so they are broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.operators.materialise import materialise

ColumnLike = str | Column
PART, PLACE, OFFSET = "_seq_part", "_seq_pos", "_seq_offset"


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_place(sorted_parts: DataFrame) -> DataFrame:
    """Add each row's partition and its place in it, from 0; store the rows before either is used."""
    # monotonically_increasing_id counts up from partition_id << 33 in the partition's order.
    part = F.spark_partition_id()
    return sorted_parts.withColumns({PART: part, PLACE: F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)})


def part_offsets(placed: DataFrame) -> DataFrame:
    """How many rows of :func:`with_place` stand in the partitions before each one."""
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return placed.groupBy(PART).agg(F.count(F.lit(1)).alias("_seq_count")).select(
        PART, F.coalesce(F.sum("_seq_count").over(before), F.lit(0)).alias(OFFSET))


def sequence_id(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "id",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ascending ``order``, with no gaps.

    ``order`` must be a total order (add a unique tie-breaker), otherwise the
    numbering of tied rows is arbitrary.  Positions and counts come from the
    same stored rows, so a recomputation cannot shift them apart.
    """
    n = partitions or shuffle_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialise(with_place(ranged), "sequence")
    return (
        tagged.join(F.broadcast(part_offsets(tagged)), PART)
        .withColumn(name, F.col(OFFSET) + F.col(PLACE) + F.lit(start))
        .drop(PART, PLACE, OFFSET)
    )


def dense_key(
    df: DataFrame, keys: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number the distinct ``keys`` from ``start`` in ascending key order and attach the number.

    The distinct keys are numbered with :func:`sequence_id` and joined back, as
    ``dense_rank`` would number them, without a single-task window.
    """
    numbered = sequence_id(df.select(*keys).distinct(), list(keys), name=name, start=start)
    return df.join(numbered, list(keys), "left")
