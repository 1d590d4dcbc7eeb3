"""Two-row rolling statistics that survive a hot group.

A window partitioned only by the group key sends all rows of one group to one
task.  Here the window is partitioned by the group key *and* a bucket of the
order (for readings, the calendar day), so a busy bay is spread over many
tasks.  The first row of each bucket takes its predecessor from the last row
of the group's previous non-empty bucket, found on a table with one row per
group and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pair_stats(cur: Column, prev: Column, prefix: str) -> dict[str, Column]:
    """Mean, max and min of the non-null values among ``cur`` and ``prev``."""
    cur_d, prev_d = cur.cast("double"), prev.cast("double")
    present = cur_d.isNotNull().cast("int") + prev_d.isNotNull().cast("int")
    total = F.coalesce(cur_d, F.lit(0.0)) + F.coalesce(prev_d, F.lit(0.0))
    return {
        f"{prefix}_mean": F.when(present > 0, total / present),
        f"{prefix}_max": F.greatest(cur_d, prev_d),
        f"{prefix}_min": F.least(cur_d, prev_d),
    }


def rolling_pair_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add ``<v>_mean``, ``<v>_max`` and ``<v>_min`` over each row and the one before it.

    Rows are grouped by ``keys`` and ordered by ``order`` (a total order within
    a group); ``bucket`` must not decrease along ``order``.  Rows with a null
    key or bucket are dropped.  A statistic skips
    null values and is null when both values are null; the first row of a
    group uses itself only.  One output row per input row.
    """
    keys, order, values = list(keys), list(order), list(values)
    part = keys + ["_roll_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    # One window pass gives each row its predecessor within the bucket and
    # marks the bucket's first and last rows; both uses below share its shuffle.
    # Rows with a null key or bucket cannot be carried across buckets; dropping
    # them up front also gives both branches below the same input, so they
    # share one shuffle instead of scanning twice.
    not_null = F.lit(True)
    for c in keys:
        not_null = not_null & F.col(c).isNotNull()
    rows = df.withColumn("_roll_bucket", bucket).where(not_null & F.col("_roll_bucket").isNotNull()).withColumns(
        {"_roll_first": F.row_number().over(w) == 1, "_roll_is_last": F.lead(F.lit(1)).over(w).isNull()}
        | {f"_roll_prev_{v}": F.lag(v).over(w) for v in values}
    )
    # Each value is carried by itself: a value that nobody reads then drops out of both branches.
    before = Window.partitionBy(*keys).orderBy("_roll_bucket")
    carry = rows.where("_roll_is_last").select(*part, *[F.lag(v).over(before).alias(f"_roll_carry_{v}") for v in values])
    with_prev = rows.join(carry, part, "left")

    stats: dict[str, Column] = {}
    for v in values:
        prev = F.when(F.col("_roll_first"), F.col(f"_roll_carry_{v}")).otherwise(F.col(f"_roll_prev_{v}"))
        stats |= pair_stats(F.col(v), prev, v)
    return with_prev.withColumns(stats).drop(
        "_roll_bucket", "_roll_first", "_roll_is_last", *[f"_roll_{kind}_{v}" for v in values for kind in ("carry", "prev")]
    )
