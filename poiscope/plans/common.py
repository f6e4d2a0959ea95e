"""Inputs shared by the analyses, and SQL fragments of the statements that
state their expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiscope import tables
from poiscope.operators.filters import in_group, within_bbox


def regional_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Amenity rows strictly inside the study region."""
    return within_bbox(tables.amenities(spark, root))


def regional_group(spark: SparkSession, root: str, group_name: str) -> DataFrame:
    """Regional amenity rows whose category belongs to one preset group."""
    return in_group(regional_amenities(spark, root), tables.amenity_groups(spark, root), group_name)


# SQL fragments (DuckDB dialect) of the expected-result statements.
# NaN is tested through its text form: DuckDB may fold isnan() to false from
# Parquet column statistics, which do not record NaN.
SQL_IN_REGION = ("lat > 49 AND lat < 49.5 AND lon > -123.5 AND lon < -122 "
                 "AND NOT (lower(CAST(lat AS VARCHAR)) = 'nan') AND NOT (lower(CAST(lon AS VARCHAR)) = 'nan')")


def sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km on a sphere of diameter 12742 km, as SQL text."""
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(12742.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"
