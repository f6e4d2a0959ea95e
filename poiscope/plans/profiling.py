"""Table maintenance and profiling: latest version per node, one row per
position, schema validation with a quarantine, and tag-key statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope import tables
from poiscope.operators.aggregates import nulls_first, nulls_last, survivor
from poiscope.operators.quality import amenity_violation
from poiscope.schema import AMENITY_COLUMNS
from poiscope.sources.writers import write_parquet


def latest_order() -> list[F.Column]:
    """Ordering of a node's versions; the greatest is the current one."""
    return [*nulls_first(F.col("timestamp")), F.col("amenity"), *nulls_first(F.col("name")),
            *nulls_first(F.col("lat")), *nulls_first(F.col("lon")), *nulls_first(F.col("tags"))]


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per node_id: the latest edit (a NULL time loses to any time),
    ties broken by the greatest category, name (NULL lowest), lat and lon, and
    finally by the greatest tag list so the choice is always deterministic."""
    order = latest_order()
    return survivor(df, ["node_id"], order, AMENITY_COLUMNS, keep="max")


def latest_amenity_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every map node: its latest edited version."""
    return latest_versions(tables.amenities(spark, root))


def latest_amenity_versions_job(spark: SparkSession, root: str, output: str, partitions: int | None = None) -> None:
    """Write the compacted table hash-partitioned and sorted by node_id, so
    later lookups and joins on node_id can prune and merge without re-sorting."""
    df = latest_amenity_versions(spark, root)
    df = df.repartition(partitions, "node_id") if partitions else df.repartition("node_id")
    write_parquet(df.sortWithinPartitions("node_id"), output)


def first_per_position(df: DataFrame) -> DataFrame:
    """One row per exact (lat, lon) among valid positions: the earliest edit
    (NULL time last), then least node_id, category and name (NULL last)."""
    order = [*nulls_last(F.col("timestamp")), F.col("node_id"), F.col("amenity"), *nulls_last(F.col("name"))]
    cols = ["node_id", "lat", "lon", "timestamp", "amenity", "name"]
    valid = df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                      & ~F.isnan("lat") & ~F.isnan("lon"))
    return survivor(valid, ["lat", "lon"], order, cols, keep="min")


def dedupe_by_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact position, the earliest edited one."""
    return first_per_position(tables.amenities(spark, root))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with ``reason``): every input row lands in
    exactly one of the two."""
    checked = df.withColumn("reason", amenity_violation())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    bad = checked.filter(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Amenity rows that break a schema rule, each with the first rule it breaks."""
    _, bad = split_valid(tables.amenities(spark, root))
    return bad.select("node_id", "lat", "lon", "timestamp", "amenity", "reason")


def quarantine_job(spark: SparkSession, root: str, valid_output: str, quarantine_output: str) -> None:
    """Write the validated rows and the quarantined rows with their reason."""
    good, bad = split_valid(tables.amenities(spark, root))
    write_parquet(good, valid_output)
    write_parquet(bad, quarantine_output)


def tag_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tag key: rows carrying it and distinct values it takes (exact
    compare).  A row counts once per key even if it repeats the key."""
    rows = tables.amenities(spark, root).select("tags")
    pairs = rows.select(F.posexplode("tags").alias("_pos", "t"),
                        F.transform("tags", lambda x: x["k"]).alias("_keys"))
    first = F.array_position("_keys", F.col("t.k")) == F.col("_pos") + 1
    return pairs.groupBy(F.col("t.k").alias("tag_key")).agg(
        F.count(F.when(first, F.lit(1))).alias("n_rows"), F.count_distinct("t.v").alias("n_values"))


LATEST_AMENITY_VERSIONS_SQL = """
SELECT node_id, lat, lon, timestamp, amenity, name, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC NULLS LAST,
         amenity DESC, name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
         tags DESC NULLS LAST) AS rn
  FROM amenities) WHERE rn = 1
"""

DEDUPE_BY_COORDINATES_SQL = """
SELECT node_id, lat, lon, timestamp, amenity, name FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY timestamp ASC NULLS LAST,
         node_id, amenity, name ASC NULLS LAST) AS rn
  FROM amenities WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND NOT (lower(CAST(lat AS VARCHAR)) = 'nan') AND NOT (lower(CAST(lon AS VARCHAR)) = 'nan'))
WHERE rn = 1
"""

QUARANTINE_BAD_AMENITIES_SQL = """
SELECT node_id, lat, lon, timestamp, amenity, reason FROM (
  SELECT *, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'null_position'
    WHEN lower(CAST(lat AS VARCHAR)) = 'nan' OR lower(CAST(lon AS VARCHAR)) = 'nan' THEN 'nan_position'
    WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
    WHEN timestamp IS NULL THEN 'null_timestamp'
    WHEN tags IS NULL THEN 'null_tags' END AS reason
  FROM amenities) WHERE reason IS NOT NULL
"""

TAG_KEY_COUNTS_SQL = """
SELECT t.k AS tag_key, count(DISTINCT rid) AS n_rows, count(DISTINCT t.v) AS n_values
FROM (SELECT row_number() OVER () AS rid, unnest(tags) AS t FROM amenities) GROUP BY 1
"""
