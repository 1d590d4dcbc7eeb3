"""Areas from stored geocoder answers, with fallback and address retry.

Live geocoder calls are replaced by tables: the cache of stored answers (one
per coordinate and provider) and the gazetteer of address points.  All work is
joins on exact coordinates or on normalised addresses, one row per distinct
key, so no row waits on a remote service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.columns import first_non_empty, normalise_address, postcode_number
from urbanflow.plans.parking import load_readings, postcode_area_lookup
from urbanflow.sources.tables import Tables

FIELDS = ["postcode", "concelho", "freguesia"]


def primary_fields(cache: DataFrame) -> DataFrame:
    """Parish, municipality and postcode of each primary answer, ``''`` when empty."""
    a = "address."
    return cache.where(F.col("provider") == "primary").select(
        "latitude",
        "longitude",
        first_non_empty(F.col(a + "postcode")).alias("postcode"),
        first_non_empty(F.col(a + "city"), F.col(a + "county")).alias("concelho"),
        first_non_empty(F.col(a + "city_district"), F.col(a + "suburb"), F.col(a + "town")).alias("freguesia"),
    ).distinct()


def _has(types: Column, *names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(F.array_contains(types, n), F.lit(False))
    return cond


# Rule variants for typed address components: each component takes the first
# rule it meets; the field of the last matching component wins.
COMPONENT_RULES = {
    1: [("freguesia", [("sublocality_level_1",), ("locality",)]),
        ("concelho", [("administrative_area_level_2",)]),
        ("postcode", [("postal_code",)])],
    2: [("freguesia", [("administrative_area_level_3", "political")]),
        ("concelho", [("administrative_area_level_2", "political")]),
        ("postcode", [("postal_code",)])],
}


def _component_fields(components: Column, variant: int) -> dict[str, Column]:
    def classify(comp: Column) -> Column:
        expr = None
        for field, alternatives in COMPONENT_RULES[variant]:
            cond = F.lit(False)
            for names in alternatives:
                cond = cond | _has(comp["types"], *names)
            expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
        return F.struct(expr.alias("field"), comp["long_name"].alias("value"))

    def is_field(field: str):
        return lambda t: t["field"] == field

    tagged = F.transform(components, classify)
    out = {}
    for field in FIELDS:
        hits = F.filter(tagged, is_field(field))
        out[field] = F.when(F.coalesce(F.size(hits), F.lit(0)) > 0, F.element_at(hits, -1)["value"]).otherwise(F.lit(""))
    return out


def component_areas(cache: DataFrame) -> DataFrame:
    """Two rows per secondary answer, one per rule variant."""
    secondary = cache.where(F.col("provider") == "secondary").select(
        "latitude", "longitude", "address_components"
    ).distinct()
    variants = [
        F.struct(F.lit(v).alias("variant"), *[c.alias(f) for f, c in _component_fields(F.col("address_components"), v).items()])
        for v in COMPONENT_RULES
    ]
    return secondary.select("latitude", "longitude", F.inline(F.array(*variants))).select(
        "latitude", "longitude", "variant", *FIELDS
    )


def geocode_with_fallback(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Per distinct coordinate: a complete primary answer, else the whole secondary (variant 1), else blanks."""
    coords = points.select("latitude", "longitude").distinct()
    primary = primary_fields(cache).select(
        "latitude", "longitude", F.struct(*FIELDS).alias("_p")
    ).dropDuplicates(["latitude", "longitude"])
    secondary = component_areas(cache).where(F.col("variant") == 1).select(
        "latitude", "longitude", F.struct(*FIELDS).alias("_s")
    ).dropDuplicates(["latitude", "longitude"])
    joined = coords.join(primary, ["latitude", "longitude"], "left").join(secondary, ["latitude", "longitude"], "left")
    complete = F.col("_p").isNotNull()
    for f in FIELDS:
        complete = complete & (F.col(f"_p.{f}") != "")
    provider = (
        F.when(complete, F.lit("primary")).when(F.col("_s").isNotNull(), F.lit("secondary")).otherwise(F.lit("none"))
    )
    picked = joined.withColumn("provider", provider)
    return picked.select(
        "latitude", "longitude", "provider",
        *[
            F.when(F.col("provider") == "primary", F.col(f"_p.{f}"))
            .when(F.col("provider") == "secondary", F.col(f"_s.{f}"))
            .otherwise(F.lit("")).alias(f)
            for f in FIELDS
        ],
    )


def provider_counts(readings: DataFrame, fallback: DataFrame) -> DataFrame:
    """Readings resolved by each provider; readings are counted per coordinate before the join."""
    per_point = readings.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_point.join(fallback, ["latitude", "longitude"])
        .groupBy("provider")
        .agg(F.sum("n").cast("bigint").alias("readings"))
    )


def address_geocode_retry(
    readings: DataFrame, cache: DataFrame, gazetteer: DataFrame, postcode_areas: DataFrame
) -> DataFrame:
    """Retry coordinates without a parish by their normalised street address.

    The gazetteer is reduced to its smallest point per normalised address, so
    the retry is one equi-join on the address text.
    """
    keys = readings.select("latitude", "longitude", "street_address").distinct()
    first = primary_fields(cache).dropDuplicates(["latitude", "longitude"])
    lookup = postcode_area_lookup(postcode_areas)
    by_address = (
        gazetteer.where(F.col("street_address").isNotNull())
        .groupBy(normalise_address(F.col("street_address")).alias("_addr"))
        .agg(F.min_by(F.col("postcode"), F.col("point_id")).alias("_pc"))
        .join(lookup, postcode_number(F.col("_pc")) == F.col("codigo_postal"), "left")
        .select(
            "_addr",
            F.coalesce(F.col("_pc"), F.lit("")).alias("_r_postcode"),
            F.coalesce(F.col("concelho"), F.lit("")).alias("_r_concelho"),
            F.coalesce(F.col("freguesia"), F.lit("")).alias("_r_freguesia"),
        )
    )
    rows = (
        keys.join(first, ["latitude", "longitude"], "left")
        .withColumn("_addr", normalise_address(F.col("street_address")))
        .join(by_address, "_addr", "left")
    )
    retry = F.coalesce(F.col("freguesia"), F.lit("")) == ""
    return rows.select(
        "latitude", "longitude", "street_address",
        F.when(retry, F.lit("address")).otherwise(F.lit("coordinate")).alias("source"),
        *[
            F.when(retry, F.coalesce(F.col(f"_r_{f}"), F.lit(""))).otherwise(F.col(f)).alias(f)
            for f in FIELDS
        ],
    )


# --- jobs --------------------------------------------------------------------------

def geocoder_address_fields_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return primary_fields(Tables(spark, sf_dir).geocode_cache)


def geocoder_component_areas_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return component_areas(Tables(spark, sf_dir).geocode_cache)


def geocode_with_fallback_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    readings, _ = load_readings(spark, sf_dir)
    return geocode_with_fallback(readings, Tables(spark, sf_dir).geocode_cache)


def provider_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    readings, _ = load_readings(spark, sf_dir)
    return provider_counts(readings, geocode_with_fallback(readings, Tables(spark, sf_dir).geocode_cache))


def address_geocode_retry_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    readings, _ = load_readings(spark, sf_dir)
    return address_geocode_retry(readings, t.geocode_cache, t.parking_gazetteer, t.postcode_areas)
