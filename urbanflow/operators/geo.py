"""Searches for the points within a radius, as a grid equi-join.

Each candidate point is placed in one grid cell.  Cells are at least the
search radius high; their width in longitude grows with latitude so that it
is also at least the radius on the ground.  A query point probes the nine
cells around it and keeps candidates within the radius by great-circle distance;
the nearest-point search takes the closest, ties to the smallest id.  Only pairs in neighbouring
cells are ever formed, so the work grows with local density, not with the
product of the two tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def _band_height_deg(radius_m: float) -> float:
    return math.degrees(radius_m / EARTH_RADIUS_M) * 1.001


def _cells_around(band: Column, height: float) -> Column:
    """How many cells a latitude band has around the globe, each wide enough for the radius
    anywhere in the band and its two neighbours; a single one next to a pole."""
    edge = F.greatest(F.abs((band - 1) * F.lit(height)), F.abs((band + 2) * F.lit(height)))
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.greatest(F.floor(F.lit(360.0) * cos_edge / F.lit(height)), F.lit(1))


def _cell(lon: Column, cells: Column) -> Column:
    return F.pmod(F.floor((lon + 180.0) * cells / 360.0), cells)


def pairs_within(
    points: DataFrame, lat: str, lon: str, candidates: DataFrame, cand_lat: str, cand_lon: str, radius_m: float
) -> DataFrame:
    """Every pair of a distinct (``lat``, ``lon``) of ``points`` and a candidate at most ``radius_m`` apart.

    Returns ``_q_lat``, ``_q_lon``, the candidate's columns prefixed ``_c_`` and
    ``_dist`` in metres.  Rows with a null coordinate match nothing.  Longitudes
    wrap at 180 degrees.
    """
    height = _band_height_deg(radius_m)
    cands = candidates.select(*[F.col(c).alias(f"_c_{c}") for c in candidates.columns]).where(
        F.col(f"_c_{cand_lat}").isNotNull() & F.col(f"_c_{cand_lon}").isNotNull()
    )
    cands = cands.withColumn("_band", F.floor(F.col(f"_c_{cand_lat}") / F.lit(height))).withColumn(
        "_cell", _cell(F.col(f"_c_{cand_lon}"), _cells_around(F.col("_band"), height))
    )
    q_band = F.floor(F.col("_q_lat") / F.lit(height))
    cells = _cells_around(F.col("_band"), height)
    middle = _cell(F.col("_q_lon"), cells)
    probes = (
        points.select(F.col(lat).alias("_q_lat"), F.col(lon).alias("_q_lon")).dropna().distinct()
        .withColumn("_band", F.explode(F.array(q_band - 1, q_band, q_band + 1)))
        .withColumn("_cell", F.explode(F.array_distinct(F.array(*[F.pmod(middle + step, cells) for step in (-1, 0, 1)]))))
    )
    dist = haversine_m(F.col("_q_lat"), F.col("_q_lon"), F.col(f"_c_{cand_lat}"), F.col(f"_c_{cand_lon}"))
    return probes.join(cands, ["_band", "_cell"]).withColumn("_dist", dist).where(F.col("_dist") <= F.lit(radius_m))


def nearest_within(
    points: DataFrame,
    lat: str,
    lon: str,
    candidates: DataFrame,
    cand_lat: str,
    cand_lon: str,
    cand_id: str,
    radius_m: float,
    distance_col: str = "distance_m",
) -> DataFrame:
    """For each distinct (``lat``, ``lon``) of ``points``, its nearest candidate within ``radius_m``.

    Returns the distinct point coordinates, every candidate column (null when
    nothing is within the radius) and ``distance_col``.  Points with a null
    coordinate get no match.
    """
    pts = points.select(F.col(lat).alias("_q_lat"), F.col(lon).alias("_q_lon")).distinct()
    cand_cols = candidates.columns
    best = (
        pairs_within(points, lat, lon, candidates, cand_lat, cand_lon, radius_m)
        .groupBy("_q_lat", "_q_lon")
        .agg(
            F.min_by(
                F.struct(*[F.col(f"_c_{c}").alias(c) for c in cand_cols], F.col("_dist").alias(distance_col)),
                F.struct(F.col("_dist"), F.col(f"_c_{cand_id}")),
            ).alias("_best")
        )
    )
    joined = pts.join(best, ["_q_lat", "_q_lon"], "left")
    return joined.select(
        F.col("_q_lat").alias(lat),
        F.col("_q_lon").alias(lon),
        *[F.col(f"_best.{c}").alias(c) for c in cand_cols if c not in (lat, lon)],
        *[F.col(f"_best.{c}").alias(f"{c}_matched") for c in cand_cols if c in (lat, lon)],
        F.col(f"_best.{distance_col}").alias(distance_col),
    )
