"""Joins with small lookup tables, and the first-interval range lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 MB of rows with a path or a few numbers.
MOST_BROADCAST_ROWS = 1_000_000


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a much shorter ``lookup``, so that only the lookup travels while it is small.

    Spark judges tables by their compressed files and overrates what comes out of a
    join, so by itself it may broadcast the long table or shuffle it.  ``lookup`` should be
    a stored table with short rows; its rows are counted here.
    """
    small = lookup.count() <= MOST_BROADCAST_ROWS
    return rows.join(F.broadcast(lookup) if small else lookup.hint("merge"), list(on), how)


def first_interval(
    df: DataFrame,
    value: str,
    intervals: DataFrame,
    lo: str,
    hi: str,
    rank: str,
    payload: Sequence[str],
    bucket_width: int = 1000,
) -> DataFrame:
    """Attach the ``payload`` of the lowest-``rank`` interval with ``lo <= value <= hi``.

    Intervals are cut into buckets of ``bucket_width`` values and joined on the
    bucket, so a value is compared only with intervals that can hold it; the
    lookup runs once per distinct value and is joined back.  ``rank`` must be
    unique per interval.  Rows without a holding interval (or with a null
    value) get nulls.  Every input row is kept once.
    """
    payload = list(payload)
    w = F.lit(bucket_width)
    spans = intervals.where(F.col(lo) <= F.col(hi)).select(
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), F.col(rank).alias("_rank"),
        F.struct(*payload).alias("_payload"),
        F.explode(F.sequence(F.floor(F.col(lo) / w), F.floor(F.col(hi) / w))).alias("_bucket"),
    )
    values = (
        df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        .withColumn("_bucket", F.floor(F.col("_v") / w))
    )
    best = (
        values.join(spans, "_bucket")
        .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy("_v")
        .agg(F.min_by(F.col("_payload"), F.col("_rank")).alias("_hit"))
    )
    return df.join(best, df[value] == best["_v"], "left").select(
        *[df[c] for c in df.columns], *[F.col(f"_hit.{p}").alias(p) for p in payload]
    )
