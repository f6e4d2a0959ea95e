"""Row selections by region, category, chain and tag content."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiscope.functions.text import name_key
from poiscope.presets import REGION


def in_box(lat="lat", lon="lon", box: dict | None = None) -> Column:
    """Strictly inside an open bounding box.  Points on an edge, NULL and NaN
    coordinates are outside (NaN compares greater than every number in Spark,
    so it is excluded explicitly)."""
    box = box or REGION
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return ((la > F.lit(box["lat_min"])) & (la < F.lit(box["lat_max"]))
            & (lo > F.lit(box["lon_min"])) & (lo < F.lit(box["lon_max"]))
            & ~F.isnan(la) & ~F.isnan(lo))


def within_bbox(df: DataFrame, box: dict | None = None) -> DataFrame:
    """Rows strictly inside the box; the predicate reaches the Parquet scan."""
    return df.filter(in_box("lat", "lon", box))


def in_group(df: DataFrame, groups: DataFrame, group_name: str, column: str = "amenity") -> DataFrame:
    """Rows whose category equals, exactly, a member of one group of the
    category-groups table.  A left-semi join keeps each input row at most once
    even if the group lists a value twice; the groups table is tiny, so the
    planner broadcasts it from its size statistics."""
    members = (groups.filter(F.col("group_name") == F.lit(group_name))
               .select(F.col("amenity").alias("_member")))
    return df.join(members, df[column] == members["_member"], "left_semi")


def in_categories(df: DataFrame, values: Iterable[str], column: str = "amenity") -> DataFrame:
    """Case-sensitive membership in a fixed list of categories."""
    return df.filter(F.col(column).isin(list(values)))


def of_category(df: DataFrame, value: str, column: str = "amenity") -> DataFrame:
    """Rows of exactly one category (case-sensitive)."""
    return df.filter(F.col(column) == F.lit(value))


def with_tag(df: DataFrame, key: str = "amenity", tags: str = "tags") -> DataFrame:
    """Rows whose tag map holds ``key``, whatever its value."""
    return df.filter(F.coalesce(F.map_contains_key(F.col(tags), F.lit(key)), F.lit(False)))


def has_tags(tags="tags") -> Column:
    """At least one remaining tag; NULL tags count as none.  Works for both
    tag lists and tag maps."""
    return F.coalesce(F.size(F.col(tags) if isinstance(tags, str) else tags) > 0, F.lit(False))


def nonempty_tags(df: DataFrame, tags: str = "tags") -> Column:
    """At least one remaining tag; NULL tags count as none.  For a tag list
    only the keys are referenced, so the scan can skip the values (which may
    be long free text)."""
    dtype = df.schema[tags].dataType
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.coalesce(F.size(F.col(tags)[dtype.elementType.fieldNames()[0]]) > 0, F.lit(False))
    return has_tags(tags)


def with_extra_tags(df: DataFrame) -> DataFrame:
    """Rows with at least one remaining tag."""
    return df.filter(nonempty_tags(df, "tags"))


def named(df: DataFrame) -> DataFrame:
    """Drop NULL names and the literal text ``null``; empty names stay."""
    return df.filter(F.col("name").isNotNull() & (F.col("name") != F.lit("null")))


def of_chain(df: DataFrame, chain: str) -> DataFrame:
    """Whole-name, case-insensitive match of a chain name; no trimming."""
    return df.filter(name_key("name") == F.lit(chain.lower()))


def with_value(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose measurement is NULL or NaN."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~F.isnan(c))


def with_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Rows with a known edit time."""
    return df.filter(F.col(column).isNotNull())
