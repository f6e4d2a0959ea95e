"""Quartic trends of monthly edit counts, for bicycle parking and for every
regional category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.functions.calendar import date_epoch_seconds
from poiscope.operators.aggregates import period_counts
from poiscope.operators.trend import fit_trends
from poiscope.plans.calendar import bike_rows
from poiscope.plans.common import regional_amenities
from poiscope.presets import BIKE_MONTH_MIN_EDITS, TREND_DEGREE


def monthly_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Months with more than ten rows: label, count and the month's first
    instant in epoch seconds."""
    counts = period_counts(rows, "month", keys=keys, above=BIKE_MONTH_MIN_EDITS)
    return counts.select(*keys, "month", "count", date_epoch_seconds("_period").cast("double").alias("_x"))


def bike_trend(spark: SparkSession, root: str, degree: int = TREND_DEGREE) -> DataFrame:
    """Fitted quartic trend at each month with more than ten bike edits."""
    pts = monthly_points(bike_rows(spark, root), [])
    fitted = fit_trends(pts.withColumn("_y", F.col("count").cast("double")), [], "_x", "_y", degree)
    return fitted.orderBy("month").select("month", "count", "fitted")


def monthly_trend_by_category(spark: SparkSession, root: str, degree: int = TREND_DEGREE) -> DataFrame:
    """Per regional category, the fitted quartic trend of its monthly counts."""
    rows = regional_amenities(spark, root).filter(F.col("timestamp").isNotNull())
    pts = monthly_points(rows, ["amenity"])
    fitted = fit_trends(pts.withColumn("_y", F.col("count").cast("double")), ["amenity"], "_x", "_y", degree)
    return fitted.select("amenity", "month", "count", "fitted")
