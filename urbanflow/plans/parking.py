"""Parking: landed snapshots -> readings -> rolling occupancy with areas.

The processed table has one row per bay reading: the two-reading rolling
mean, maximum and minimum of occupied spots and of the occupied percent, the
coordinate's capacity, and the municipality and parish of the coordinate's
nearest address point.  Areas are resolved once per distinct coordinate and
joined to the readings, by broadcast while they are few.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions.columns import file_stamp_text, occupancy_percent, postcode_number
from urbanflow.operators.geo import nearest_within, pairs_within
from urbanflow.operators.ids import shuffle_partitions
from urbanflow.operators.joins import first_interval, join_lookup
from urbanflow.operators.materialise import materialise
from urbanflow.operators.quantiles import exact_quantiles
from urbanflow.operators.windows import rolling_pair_stats
from urbanflow.schemas import PROCESSED, columns
from urbanflow.session import run_dir
from urbanflow.sources.landing import land_snapshots
from urbanflow.sources.snapshots import quarantined, readings_and_status
from urbanflow.sources.tables import Tables
from urbanflow.sources.versions import run_stamp, write_version

BAY_KEYS = ["id", "street_address", "latitude", "longitude"]
NEAREST_RADIUS_M = 100.0
WALKING_M = 500.0


# --- readings -------------------------------------------------------------

def with_percent(readings: DataFrame) -> DataFrame:
    """Add ``occupied_perc`` to readings."""
    return readings.withColumn(
        "occupied_perc", occupancy_percent(F.col("occupied_spot_number"), F.col("total_spot_number"))
    )


def two_wheel_entities(entities: DataFrame) -> DataFrame:
    """On-street bays open to two-wheeled vehicles (exact, case-sensitive)."""
    return entities.where(
        (F.col("type") == "OnStreetParking")
        & F.coalesce(F.array_contains(F.col("allowedVehicleType.value"), "twoWheeledVehicle"), F.lit(False))
    ).select("file_name", "file_pos", "id", "type")


def unwrapped_entities(entities: DataFrame) -> DataFrame:
    """Strip the ``value`` wrappers into typed flat columns.

    Lists stay lists (``[]`` when absent), address and location become JSON
    text (``{}`` when absent) and a missing description becomes ``''``.
    """
    empty = F.array().cast("array<string>")
    return entities.select(
        "file_name",
        "file_pos",
        "id",
        "type",
        F.coalesce(F.to_json(F.col("address.value")), F.lit("{}")).alias("address"),
        F.coalesce(F.col("allowedVehicleType.value"), empty).alias("allowed_vehicle_type"),
        F.col("availableSpotNumber.value").alias("available_spot_number"),
        F.col("dataProvider.value").alias("data_provider"),
        F.coalesce(F.col("description.value"), F.lit("")).alias("description"),
        F.coalesce(F.to_json(F.col("location.value")), F.lit("{}")).alias("location"),
        F.col("occupiedSpotNumber.value").alias("occupied_spot_number"),
        F.col("totalSpotNumber.value").alias("total_spot_number"),
        empty.alias("vehicle_ids"),
    )


def deduplicated_readings(readings: DataFrame) -> DataFrame:
    """Keep the first occurrence (smallest ``file_pos``) of each bay per snapshot time.

    Rows without an id are kept as they are.  Implemented as an aggregate
    (``min_by``), which combines map-side, so a bay repeated many times does
    not gather in one task.
    """
    cols = readings.columns
    with_id = readings.where(F.col("id").isNotNull())
    kept = with_id.groupBy("id", "date").agg(
        F.min_by(F.struct(*[c for c in cols if c not in ("id", "date")]), F.col("file_pos")).alias("_row")
    ).select("id", "date", "_row.*").select(*cols)
    return kept.unionByName(readings.where(F.col("id").isNull()))


def rolling_occupancy(readings: DataFrame, keys: Sequence[str] = BAY_KEYS) -> DataFrame:
    """Two-reading rolling statistics per bay, ordered by snapshot time then file position.

    ``keys`` tell the bays apart; readings without one of them are dropped.
    The window is bucketed by calendar day so a bay with a long history is
    spread over many tasks (see :func:`rolling_pair_stats`).
    """
    rolled = rolling_pair_stats(
        with_percent(readings),
        keys=keys,
        order=["date", "file_pos"],
        bucket=F.to_date("date"),
        values=["occupied_spot_number", "occupied_perc"],
    )
    return rolled.select(
        *keys,
        "date",
        "file_pos",
        *[f"{v}_{s}" for v in ("occupied_spot_number", "occupied_perc") for s in ("mean", "max", "min")],
    )


def full_periods(readings: DataFrame) -> DataFrame:
    """The periods in which a bay stayed full: ``id, started_at, last_full_at, freed_at, readings``.

    Readings without an occupied count or a positive total say nothing and are
    skipped.  ``freed_at`` is null while no later reading shows a free spot.
    Expects one reading per bay and time, so a bay's history is as long as the
    number of snapshots.
    """
    history = Window.partitionBy("id").orderBy("date")
    full = F.col("occupied_spot_number") >= F.col("total_spot_number")
    told = readings.where(F.col("id").isNotNull() & F.col("occupied_spot_number").isNotNull() & (F.col("total_spot_number") > 0))
    return (
        told.select(
            "id", "date", full.alias("full"), F.lead("date").over(history).alias("next"),
            F.count_if(~full).over(history).alias("free_before"))
        .where("full").groupBy("id", "free_before")
        .agg(F.min("date").alias("started_at"), F.max("date").alias("last_full_at"),
             F.max_by("next", "date").alias("freed_at"), F.count(F.lit(1)).alias("readings"))
        .drop("free_before")
    )


def nearest_free_bay(readings: DataFrame, radius_m: float = WALKING_M) -> DataFrame:
    """For each reading of a full bay, the nearest bay that had a free spot at the same time.

    Ties go to the smallest id; without a free bay within ``radius_m`` the last three
    columns are null.  Readings without id, coordinate, occupied spots or a
    capacity above 0 are ignored.  Distances are worked out once per pair of coordinates, and one
    free bay stands for all at its coordinate and time, so bays that share a place
    do not multiply.
    """
    place = ["latitude", "longitude"]
    needed = ["id", *place, "occupied_spot_number", "total_spot_number"]
    # Names and addresses would make up most of what is shuffled.
    readings = readings.select("date", "file_pos", *needed)
    free_spots = F.col("total_spot_number") - F.col("occupied_spot_number")
    known = materialise(
        deduplicated_readings(readings).dropna(subset=needed).where("total_spot_number > 0")
        .select("id", "date", *place, free_spots.alias("free_spots")), "bay-readings")
    full = known.where("free_spots <= 0").select("id", "date", *place)
    free = known.where("free_spots > 0").groupBy(
        "date", F.col("latitude").alias("_c_latitude"), F.col("longitude").alias("_c_longitude")
    ).agg(F.min(F.struct("id", "free_spots")).alias("bay"))
    places = known.select(*place).distinct()
    near = pairs_within(places, *place, places, *place, radius_m).select(
        F.col("_q_lat").alias("latitude"), F.col("_q_lon").alias("longitude"), "_c_latitude", "_c_longitude", "_dist")
    best = (
        full.select("date", *place).distinct().join(near, place).join(free, ["date", "_c_latitude", "_c_longitude"])
        .groupBy("date", *place).agg(F.min(F.struct("_dist", "bay")).alias("best"))
    )
    return full.join(best, ["date", *place], "left").select(
        "id", "date", F.col("best.bay.id").alias("free_bay_id"), F.col("best._dist").alias("distance_m"),
        F.col("best.bay.free_spots").alias("free_spots"))


def geojson_points(entities: DataFrame) -> DataFrame:
    """``latitude`` and ``longitude`` of entities whose ``location`` is GeoJSON text; null where missing."""
    coordinates = F.from_json("location", "coordinates ARRAY<DOUBLE>")["coordinates"]
    return entities.select(
        "file_name", "file_pos", F.get(coordinates, 1).alias("latitude"), F.get(coordinates, 0).alias("longitude"))


def location_capacity(readings: DataFrame) -> DataFrame:
    """Per exact coordinate, the first non-null total in (date, file_pos) order.

    The order is one number, as Spark would sort all readings to compare structs.
    """
    seconds = F.expr("CAST(CAST(date - TIMESTAMP_NTZ'1970-01-01' AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    place = seconds * F.lit(10**16).cast("decimal(17, 0)") + F.col("file_pos")
    known = F.when(F.col("total_spot_number").isNotNull(), place)
    return readings.groupBy("latitude", "longitude").agg(
        F.min_by("total_spot_number", known).alias("total_spot_number")
    )


# --- locations --------------------------------------------------------------

def nearest_address(points: DataFrame, gazetteer: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Nearest gazetteer address point within 100 m of each distinct point, ties to the smallest id."""
    found = nearest_within(
        points, lat, lon,
        gazetteer.select("point_id", "latitude", "longitude", "street_address", "postcode"),
        "latitude", "longitude", "point_id", NEAREST_RADIUS_M,
    )
    return found.select(lat, lon, "point_id", "street_address", "postcode", "distance_m")


def postcode_numbers(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select("point_id", "postcode", postcode_number(F.col("postcode")).alias("postal_code"))


def postcode_area_lookup(postcode_areas: DataFrame) -> DataFrame:
    """One (concelho, post-reform freguesia) per integer postcode.

    A code listed several times takes its smallest (concelho, freguesia_final)
    in binary order, nulls after all text.
    """
    best = F.min(
        F.struct(
            F.col("concelho").isNull().alias("c_null"), F.col("concelho").alias("c"),
            F.col("freguesia_final").isNull().alias("f_null"), F.col("freguesia_final").alias("f"),
        )
    )
    return postcode_areas.groupBy("codigo_postal").agg(best.alias("_b")).select(
        "codigo_postal", F.col("_b.c").alias("concelho"), F.col("_b.f").alias("freguesia")
    )


def postcode_range_areas(gazetteer: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each gazetteer postcode's first holding hand-made interval: municipality and parish list.

    An interval (distinct lo, hi) ranks by its smallest priority and takes the
    area of its greatest priority, so the last definition wins.
    """
    intervals = ranges.groupBy("lo", "hi").agg(
        F.min("priority").alias("rank"),
        F.max_by(F.struct("concelho", "freguesia"), F.col("priority")).alias("_area"),
    ).select("lo", "hi", "rank", "_area.concelho", "_area.freguesia")
    coded = postcode_numbers(gazetteer).select("point_id", "postal_code")
    return first_interval(coded, "postal_code", intervals, "lo", "hi", "rank", ["concelho", "freguesia"])


def address_areas(points: DataFrame, gazetteer: DataFrame, postcode_areas: DataFrame) -> DataFrame:
    """Per distinct coordinate of ``points``: the postcode of the nearest address, and its areas."""
    nearest = nearest_address(points, gazetteer).select(
        "latitude", "longitude", postcode_number(F.col("postcode")).alias("postal_code")
    )
    lookup = postcode_area_lookup(postcode_areas)
    return nearest.join(lookup, F.col("postal_code") == F.col("codigo_postal"), "left").drop("codigo_postal")


def point_areas(readings: DataFrame, gazetteer: DataFrame, postcode_areas: DataFrame) -> DataFrame:
    """Per distinct bay coordinate: capacity, postcode of the nearest address, and its areas."""
    capacity = materialise(location_capacity(readings), "capacity")
    areas = address_areas(capacity, gazetteer, postcode_areas)
    return capacity.join(areas, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "total_spot_number", "postal_code", "concelho", "freguesia"
    )


def apply_area_overrides(areas: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace municipality and parish by the hand correction of the exact coordinate, if any."""
    fixes = overrides.select(
        "latitude", "longitude", F.col("concelho").alias("_fc"), F.col("freguesia").alias("_ff"),
        F.lit(True).alias("_hit"),
    ).dropDuplicates(["latitude", "longitude"])
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return areas.join(fixes, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "total_spot_number", "postal_code",
        F.when(hit, F.col("_fc")).otherwise(F.col("concelho")).alias("concelho"),
        F.when(hit, F.col("_ff")).otherwise(F.col("freguesia")).alias("freguesia"),
    )


def unresolved_locations(areas: DataFrame, readings: DataFrame) -> DataFrame:
    """Coordinates whose parish is null or ``''``, with their number of readings."""
    counts = readings.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("readings"))
    missing = areas.where(F.col("freguesia").isNull() | (F.col("freguesia") == ""))
    return missing.join(counts, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")
    )


def snapshot_summary(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Per bay, time, address, coordinate, areas and postcode: occupied statistics and first capacity."""
    rows = with_percent(readings).where(
        F.col("id").isNotNull() & F.col("street_address").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    areas = materialise(areas.select("latitude", "longitude", "postal_code", "concelho", "freguesia"), "areas")
    # Hardly any two readings share all keys, so they are dealt out before they are grouped.
    rows = rows.repartition(shuffle_partitions(readings), "id", "date")
    keys = ["id", "date", "street_address", "latitude", "longitude"]
    first_total = F.min_by("total_spot_number", F.when(F.col("total_spot_number").isNotNull(), F.col("file_pos")))
    summary = rows.groupBy(*keys).agg(
        F.avg("occupied_spot_number").alias("occupied_spot_number_mean"),
        F.avg("occupied_perc").alias("occupied_perc_mean"),
        F.max("occupied_spot_number").alias("occupied_spot_number_max"),
        F.min("occupied_spot_number").alias("occupied_spot_number_min"),
        first_total.alias("total_spot_number"),
    )
    measures = summary.columns[len(keys):]
    return join_lookup(summary, areas, ["latitude", "longitude"], "left").select(
        *keys, "concelho", "freguesia", "postal_code", *measures)


def processed_occupancy(
    readings: DataFrame, gazetteer: DataFrame, postcode_areas: DataFrame, keep_file_pos: bool = False
) -> DataFrame:
    """The processed occupancy table (optionally with the reading's ``file_pos``).

    Each bay's names, coordinate and areas are kept in one row of a table, and
    readings carry its number through the rolling window instead of them.
    """
    areas = point_areas(readings, gazetteer, postcode_areas).select(
        "latitude", "longitude", "concelho", "freguesia", "total_spot_number")
    bays = readings.select(*BAY_KEYS).where(" AND ".join(f"{key} IS NOT NULL" for key in BAY_KEYS)).distinct().join(areas, ["latitude", "longitude"], "left")
    bays = materialise(bays.withColumn("bay", F.monotonically_increasing_id()), "bays")
    numbered = join_lookup(readings, bays.select(*BAY_KEYS, "bay"), BAY_KEYS).drop(*BAY_KEYS)
    rolled = join_lookup(rolling_occupancy(numbered, ["bay"]), bays, ["bay"])
    cols = columns(PROCESSED) + (["file_pos"] if keep_file_pos else [])
    return rolled.select(*cols)


# --- descriptive statistics ----------------------------------------------------

def _trimmed_description() -> F.Column:
    return F.expr("trim(BOTH ' ' FROM description)").alias("description")


def spot_mean_median(readings: DataFrame) -> DataFrame:
    """Mean and exact median of available and occupied spots per trimmed description and coordinate.

    ``median`` keeps a count per distinct value, so its memory grows with the
    number of distinct spot counts, not with the rows of a busy group.
    """
    return readings.groupBy(_trimmed_description(), "latitude", "longitude").agg(
        F.avg("available_spot_number").alias("mean_available_spots"),
        F.avg("occupied_spot_number").alias("mean_occupied_spots"),
        F.median("available_spot_number").cast("double").alias("median_available_spots"),
        F.median("occupied_spot_number").cast("double").alias("median_occupied_spots"),
    )


def approx_spot_medians(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate medians (rank error at most ``1 / accuracy`` of the group) in bounded memory."""
    return readings.groupBy(_trimmed_description(), "latitude", "longitude").agg(
        F.percentile_approx("available_spot_number", 0.5, accuracy).alias("approx_median_available_spots"),
        F.percentile_approx("occupied_spot_number", 0.5, accuracy).alias("approx_median_occupied_spots"),
    )


PROFILE_COLUMNS = ("available_spot_number", "occupied_spot_number", "total_spot_number", "latitude", "longitude")


def column_profile(df: DataFrame, cols=PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each column.

    The moments come from one aggregate that merges a row of each task; the
    quartiles from running counts spread over many tasks.
    """
    moments = df.agg(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max"))
        for c in cols for x in [F.col(c).cast("double")]]).alias("s")).select(F.inline("s"))
    quartile = lambda q: F.max(F.when(F.col("fraction") == q, F.col("value")))
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"))
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


# --- reports on the processed table ---------------------------------------------

def daily_location_occupancy(processed: DataFrame) -> DataFrame:
    """One row per location and calendar day."""
    return processed.groupBy("latitude", "longitude", F.to_date("date").alias("day")).agg(
        F.min("concelho").alias("concelho"),
        F.min("freguesia").alias("freguesia"),
        F.avg("occupied_spot_number_mean").alias("mean_occupation"),
        F.avg("occupied_perc_mean").alias("percent_occupation"),
        F.min("occupied_spot_number_min").alias("min_occupation"),
        F.max("occupied_spot_number_max").alias("max_occupation"),
        F.min("total_spot_number").alias("total_spot_number"),
        F.count(F.lit(1)).alias("observations"),
    )


def parish_hourly_occupancy(processed: DataFrame) -> DataFrame:
    """Per municipality, parish and clock hour: mean percent, busiest reading, observations and bays."""
    return processed.groupBy(
        "concelho", "freguesia", F.date_trunc("hour", "date").cast("timestamp_ntz").alias("hour_start")
    ).agg(
        F.avg("occupied_perc_mean").alias("avg_occupation"),
        F.max("occupied_perc_max").alias("max_occupation"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("id").alias("bays"),
    )


# --- the processed table as a stored, versioned output ------------------------------------

class EmptyRun(RuntimeError):
    """A parking run that produced no reading or no processed row."""


def run_parking_occupancy(
    spark: SparkSession, entities: DataFrame, gazetteer: DataFrame, postcode_areas: DataFrame,
    out_root: str, now: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Build the processed table and store it as a new version under ``out_root``.

    The files that were rejected are stored beside it, with their reasons.  Returns ``(processed, rejected files)``, the processed rows read back from
    the stored version.  Fails when no reading or no processed row results.
    """
    readings, status = readings_and_status(entities)
    if readings.isEmpty():
        raise EmptyRun("no snapshot reading was accepted")
    processed = processed_occupancy(readings, gazetteer, postcode_areas)
    stamp = run_stamp(now)
    rejected = f"{out_root.rstrip('/')}/rejected-files/run={stamp}"
    quarantined(status).write.parquet(rejected)
    path = write_version(processed, out_root, stamp)
    stored = spark.read.schema(processed.schema).parquet(path)
    if stored.isEmpty():
        raise EmptyRun(f"no processed row was written to {path}")
    return stored, spark.read.parquet(rejected)


# --- jobs over an input folder ---------------------------------------------------------

def load_readings(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(readings, file status)`` of the landed-entities table under ``sf_dir``."""
    return readings_and_status(Tables(spark, sf_dir).bay_snapshots)


def load_processed(spark: SparkSession, sf_dir: str, keep_file_pos: bool = False) -> DataFrame:
    t = Tables(spark, sf_dir)
    readings, _ = load_readings(spark, sf_dir)
    return processed_occupancy(readings, t.parking_gazetteer, t.postcode_areas, keep_file_pos)


def load_point_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    readings, _ = load_readings(spark, sf_dir)
    return point_areas(readings, t.parking_gazetteer, t.postcode_areas)


def snapshot_readings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flat readings; the files that were rejected are stored with their reasons."""
    readings, status = load_readings(spark, sf_dir)
    materialise(quarantined(status), "rejected-files")
    return readings


def snapshot_quarantine_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quarantined(load_readings(spark, sf_dir)[1])


def snapshot_file_status_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    status = load_readings(spark, sf_dir)[1]
    return status.select("file_name", "stamp", "status", "entity_count", "landed_at")


def two_wheel_entities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return two_wheel_entities(Tables(spark, sf_dir).bay_snapshots)


def unwrapped_entities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unwrapped_entities(Tables(spark, sf_dir).bay_snapshots)


def occupancy_percent_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_percent(load_readings(spark, sf_dir)[0]).select("file_name", "file_pos", "occupied_perc")


def deduplicated_readings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicated_readings(load_readings(spark, sf_dir)[0])


def rolling_occupancy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rolling_occupancy(load_readings(spark, sf_dir)[0])


def bay_full_periods_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return full_periods(deduplicated_readings(load_readings(spark, sf_dir)[0]))


def nearest_free_bay_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nearest_free_bay(load_readings(spark, sf_dir)[0])


def geojson_points_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geojson_points(unwrapped_entities_job(spark, sf_dir))


def location_capacity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return location_capacity(load_readings(spark, sf_dir)[0])


def nearest_address_postcode_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nearest_address(load_readings(spark, sf_dir)[0], Tables(spark, sf_dir).parking_gazetteer)


def point_areas_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_point_areas(spark, sf_dir)


def postcode_number_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return postcode_numbers(Tables(spark, sf_dir).parking_gazetteer)


def postcode_area_lookup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return postcode_area_lookup(Tables(spark, sf_dir).postcode_areas)


def postcode_range_areas_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return postcode_range_areas(t.parking_gazetteer, t.postcode_ranges)


def area_overrides_applied_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return apply_area_overrides(load_point_areas(spark, sf_dir), Tables(spark, sf_dir).area_overrides)


def unresolved_locations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    readings, _ = load_readings(spark, sf_dir)
    return unresolved_locations(point_areas(readings, t.parking_gazetteer, t.postcode_areas), readings)


def snapshot_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    readings, _ = load_readings(spark, sf_dir)
    return snapshot_summary(readings, point_areas(readings, t.parking_gazetteer, t.postcode_areas))


def spot_mean_median_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spot_mean_median(load_readings(spark, sf_dir)[0])


def approx_spot_medians_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_spot_medians(load_readings(spark, sf_dir)[0])


def column_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return column_profile(load_readings(spark, sf_dir)[0])


def daily_location_occupancy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_location_occupancy(load_processed(spark, sf_dir))


def parish_hourly_occupancy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parish_hourly_occupancy(load_processed(spark, sf_dir))


def parking_occupancy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    stored, _ = run_parking_occupancy(
        spark, t.bay_snapshots, t.parking_gazetteer, t.postcode_areas,
        run_dir(spark, "processed"), dt.datetime.now(dt.timezone.utc),
    )
    return stored


def stamp_winners(entities: DataFrame) -> DataFrame:
    """Entities of the greatest-named file of each stamp, with the 14-digit ``stamp`` text."""
    status = readings_and_status(entities)[1]
    winners = status.where(F.col("status").isin("read", "malformed_entity")).select("file_name")
    return join_lookup(entities, winners, ["file_name"], "left_semi").withColumn(
        "stamp", file_stamp_text(F.col("file_name"))
    )


def raw_snapshot_landing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the snapshots of the landed-entities table as JSON files under a new folder."""
    root = run_dir(spark, "landing")
    landed = land_snapshots(stamp_winners(Tables(spark, sf_dir).bay_snapshots), root)
    return materialise(landed, "landed")
