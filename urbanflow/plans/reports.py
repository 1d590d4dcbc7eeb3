"""Reports that combine the flows: population per location, and a per-parish overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.plans import air, parking
from urbanflow.plans.census import census_population
from urbanflow.plans.parking import load_processed
from urbanflow.plans.transit import transit_frequency_job
from urbanflow.plans.warehouse import location_dimension
from urbanflow.schemas import POLLUTANTS
from urbanflow.sources.tables import Tables

AREA = ["concelho", "freguesia"]


def population_dimension(dim_location: DataFrame, population: DataFrame) -> DataFrame:
    """Census population by sex and age band attached to each location by exact area names."""
    return dim_location.join(population, AREA).select(
        "freguesia", "locationid", "genero", "faixa_etaria", "count"
    )


def parking_population_join(processed: DataFrame, population: DataFrame) -> DataFrame:
    """Every processed row repeated once per census record of its municipality and parish.

    The census side (parishes x sexes x age bands of one district) is counted
    and broadcast when small, so the processed rows are not shuffled.
    """
    return processed.join(population, AREA).select(
        "id", "date", "latitude", "longitude", "concelho", "freguesia", "occupied_perc_mean",
        "total_spot_number", "genero", "faixa_etaria", "count",
    )


def parish_mobility_overview(processed: DataFrame, transit: DataFrame, population: DataFrame) -> DataFrame:
    """One row per parish present in parking, transit or census: occupancy, departures and residents.

    Each input is aggregated to one row per parish first; only those small
    aggregates are joined.
    """
    def known(df: DataFrame) -> DataFrame:
        return df.where(F.col("concelho").isNotNull() & F.col("freguesia").isNotNull())

    parking = known(processed).groupBy(*AREA).agg(
        F.avg("occupied_perc_mean").alias("avg_occupation"),
        F.count(F.lit(1)).alias("parking_observations"),
    )
    departures = known(transit).groupBy(*AREA).agg(F.sum("count").cast("bigint").alias("departures"))
    people = known(population).groupBy(*AREA).agg(F.sum("count").cast("bigint").alias("population"))
    return (
        parking.join(departures, AREA, "full_outer")
        .join(people, AREA, "full_outer")
        .select(*AREA, "avg_occupation", "parking_observations", "departures", "population")
    )


# --- jobs --------------------------------------------------------------------------

def _population(spark, sf_dir):
    return census_population(Tables(spark, sf_dir).census_values)


def air_parking_correlation(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Correlation of each station's hourly pollutant means with the city's parking occupancy in the same hour.

    ``readings`` carry ``occupied_perc``.  ``hours`` counts the hours known on
    both sides; the correlation is null under two of them or when a side is constant.
    """
    occupancy = readings.groupBy(F.to_date("date").alias("date"), F.hour("date").alias("hour")).agg(
        F.avg("occupied_perc").alias("occupancy"))
    values = hourly.join(occupancy, ["date", "hour"], "left").select("Location_ID", "occupancy", F.inline(F.array(*[
            F.struct(F.lit(p).alias("pollutant"), F.col(f"{p}_mean_hour").alias("mean")) for p in POLLUTANTS])))
    mean = F.when(F.col("occupancy").isNotNull(), F.col("mean"))
    varies = lambda c: F.max(c) - F.min(c) > 1e-9
    return values.groupBy("Location_ID", "pollutant").agg(
        F.count("occupancy").alias("hours"),
        F.when(varies(mean) & varies(F.col("occupancy")), F.try_divide(
            F.covar_pop(mean, "occupancy"), F.stddev_pop(mean) * F.stddev_pop("occupancy"))).alias("correlation"))


def air_parking_correlation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    readings = parking.with_percent(parking.load_readings(spark, sf_dir)[0])
    return air_parking_correlation(air.air_quality_hourly_job(spark, sf_dir), readings)


def population_dimension_job(spark, sf_dir: str) -> DataFrame:
    return population_dimension(location_dimension(load_processed(spark, sf_dir)), _population(spark, sf_dir))


def parking_population_join_job(spark, sf_dir: str) -> DataFrame:
    return parking_population_join(load_processed(spark, sf_dir), _population(spark, sf_dir))


def parish_mobility_overview_job(spark, sf_dir: str) -> DataFrame:
    return parish_mobility_overview(
        load_processed(spark, sf_dir), transit_frequency_job(spark, sf_dir), _population(spark, sf_dir)
    )
