"""Edit counts per calendar period: bicycle-parking edits by month and day,
all categories by month and day, and the preset fast-food chains by month.

The time is the node's last edit time, not a visit.  Periods are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope import tables
from poiscope.functions.calendar import day_type, weekday
from poiscope.functions.text import name_key
from poiscope.operators.aggregates import period_counts
from poiscope.operators.filters import nonempty_tags, with_time
from poiscope.plans.common import SQL_IN_REGION, regional_amenities
from poiscope.presets import BIKE_MONTH_MIN_EDITS, CHAINS


def bike_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regional bicycle parking with at least one tag and a known edit time."""
    reg = regional_amenities(spark, root)
    return with_time(reg.filter((F.col("amenity") == "bicycle_parking") & nonempty_tags(reg)))


def bike_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Months with more than ten bike edits, in time order."""
    counts = period_counts(bike_rows(spark, root), "month", above=BIKE_MONTH_MIN_EDITS)
    return counts.orderBy("_period").select("month", "count")


def label_days(daily: DataFrame, day: str = "day") -> DataFrame:
    """Add the weekday number (Monday 0) and weekday/weekend label of a date column."""
    return (daily.withColumn("weekday", weekday(day).cast("int"))
                 .withColumn("day_type", day_type("weekday")))


def daily_bike_counts(bikes: DataFrame) -> DataFrame:
    """Bike edits per UTC day with weekday number and weekday/weekend label."""
    return label_days(period_counts(bikes, "day").select("day", "count"))


def bike_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bike edits per UTC day, labelled weekday or weekend."""
    return daily_bike_counts(bike_rows(spark, root)).select("day", "count", "weekday", "day_type")


def monthly_edits_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Edits per category and UTC month (yyyy-MM) over the whole table."""
    return period_counts(tables.amenities(spark, root), "month", keys=["amenity"]).select("amenity", "month", "count")


def daily_edits_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Edits per category and UTC day over the whole table."""
    return period_counts(tables.amenities(spark, root), "day", keys=["amenity"]).select("amenity", "day", "count")


def chain_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regional fast food whose whole lower-cased name is a preset chain."""
    ff = regional_amenities(spark, root).filter(F.col("amenity") == "fast_food")
    return ff.withColumn("chain", name_key("name")).filter(F.col("chain").isin(CHAINS))


def chain_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edits per month of each preset fast-food chain."""
    return period_counts(chain_rows(spark, root), "month", keys=["chain"]).select("chain", "month", "count")


_BIKES = f"""(SELECT * FROM amenities WHERE {SQL_IN_REGION} AND amenity = 'bicycle_parking'
   AND coalesce(len(tags), 0) > 0 AND timestamp IS NOT NULL)"""
_MONTH = "strftime(timezone('UTC', timestamp), '%Y-%m')"
_DAY = "CAST(timezone('UTC', timestamp) AS DATE)"

BIKE_MONTHLY_COUNTS_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS count FROM {_BIKES}
GROUP BY 1 HAVING count(*) > 10 ORDER BY 1
"""

BIKE_DAILY_COUNTS_SQL = f"""
SELECT day, count, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       CASE WHEN isodow(day) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type
FROM (SELECT {_DAY} AS day, count(*) AS count FROM {_BIKES} GROUP BY 1)
"""

MONTHLY_EDITS_BY_CATEGORY_SQL = f"""
SELECT amenity, {_MONTH} AS month, count(*) AS count FROM amenities
WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

DAILY_EDITS_BY_CATEGORY_SQL = f"""
SELECT amenity, {_DAY} AS day, count(*) AS count FROM amenities
WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

CHAIN_MONTHLY_COUNTS_SQL = f"""
SELECT lower(name) AS chain, {_MONTH} AS month, count(*) AS count FROM amenities
WHERE {SQL_IN_REGION} AND amenity = 'fast_food' AND timestamp IS NOT NULL
  AND lower(name) IN ('subway', 'tim hortons')
GROUP BY 1, 2
"""
