"""Forecasting how full each parking bay will be, from its past readings.

A bay's forecast for an hour of the day is its mean percent plus how that hour
differs from it.  The difference is the bay's own where it has many readings at
that hour, and is drawn towards the city's where it has few.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.operators.materialise import materialise
from urbanflow.operators.quantiles import exact_quantiles
from urbanflow.plans.parking import load_readings, with_percent

CUT_OFF = dt.datetime(2024, 3, 1)
# The city's daily pattern weighs as much as so many readings of a bay at an hour.
CITY_WEIGHT = 5.0


def hourly_patterns(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bay hours, city hours)`` of readings with ``occupied_perc``.

    Bay hours have ``id, hour, n``, the hour's mean and the bay's ``bay_mean``; the
    24 city hours have ``city_shift``, the difference from ``city_mean``.
    """
    known = history.where(F.col("occupied_perc").isNotNull())
    sums = materialise(known.groupBy("id", F.hour("date").alias("hour")).agg(
        F.sum("occupied_perc").alias("s"), F.count(F.lit(1)).alias("n")), "bay-hours")
    bay = Window.partitionBy("id")
    bays = sums.where(F.col("id").isNotNull()).select(
        "id", "hour", "n", (F.col("s") / F.col("n")).alias("hour_mean"), (F.sum("s").over(bay) / F.sum("n").over(bay)).alias("bay_mean"))
    day = Window.partitionBy()
    hours = history.sparkSession.range(24).select(F.col("id").cast("int").alias("hour")).join(
        sums.groupBy("hour").agg(F.sum("s").alias("s"), F.sum("n").alias("n")), "hour", "left")
    city = hours.withColumn("city_mean", F.sum("s").over(day) / F.sum("n").over(day)).select(
        "hour", "city_mean", F.coalesce(F.col("s") / F.col("n") - F.col("city_mean"), F.lit(0.0)).alias("city_shift"))
    return bays, city


def forecast_occupancy(readings: DataFrame, cut_off: dt.datetime = CUT_OFF, city_weight: float = CITY_WEIGHT) -> DataFrame:
    """``predicted_perc`` for every reading from ``cut_off`` on, learned from those before it.

    Only the reading's id and time are used.  A bay without history gets the
    city's mean for the hour; without any history all forecasts are null.
    """
    bays, city = hourly_patterns(with_percent(readings.where(F.col("date") < F.lit(cut_off))))
    means = bays.groupBy("id").agg(F.first("bay_mean").alias("bay_mean"))
    n = F.coalesce(F.col("n"), F.lit(0))
    own = F.coalesce(n * (F.col("hour_mean") - F.col("bay_mean")), F.lit(0.0))
    shift = (own + F.lit(city_weight) * F.col("city_shift")) / (n + F.lit(city_weight))
    return (
        readings.where(F.col("date") >= F.lit(cut_off)).select("file_name", "file_pos", "id", "date", F.hour("date").alias("hour"))
        .join(F.broadcast(city), "hour").join(means, "id", "left").join(bays.drop("bay_mean"), ["id", "hour"], "left")
        .select("file_name", "file_pos", "id", "date",
                F.when(F.col("city_mean").isNotNull(), F.greatest(F.coalesce("bay_mean", "city_mean") + shift, F.lit(0.0)))
                .alias("predicted_perc"))
    )


def forecast_errors(readings: DataFrame, forecast: DataFrame, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """The median absolute error of a forecast beside that of the bays' plain means (``column_name, value``)."""
    readings = with_percent(readings)
    past = readings.where((F.col("date") < F.lit(cut_off)) & F.col("occupied_perc").isNotNull())
    sums = past.groupBy("id").agg(F.sum("occupied_perc").alias("s"), F.count(F.lit(1)).alias("n"))
    overall = sums.agg((F.sum("s") / F.sum("n")).alias("m")).first()["m"]
    plain = F.coalesce(F.col("s") / F.col("n"), F.lit(overall))
    known = readings.where(F.col("occupied_perc").isNotNull()).select("file_name", "file_pos", "occupied_perc")
    errors = forecast.join(known, ["file_name", "file_pos"]).join(sums, "id", "left").select(
        F.abs(F.col("predicted_perc") - F.col("occupied_perc")).alias("forecast"),
        F.abs(plain - F.col("occupied_perc")).alias("plain_mean"))
    return exact_quantiles(errors, ["forecast", "plain_mean"], [0.5]).select("column_name", "value")


def occupancy_forecast_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast all readings from March 2024 on, and log how far the forecast was off."""
    readings = materialise(load_readings(spark, sf_dir)[0], "readings")
    forecast = materialise(forecast_occupancy(readings), "forecast")
    errors = {r.column_name: r.value for r in forecast_errors(readings, forecast).collect()}
    logging.getLogger(__name__).info("median absolute error of the occupancy forecast, in percent: %s", errors)
    return forecast
