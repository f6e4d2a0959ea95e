"""Which places do probe locations point at, and which map entries are
likely duplicates of each other.  All are distance joins within 50 m."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope import tables
from poiscope.functions.geo import valid_position
from poiscope.functions.text import name_key
from poiscope.operators.aggregates import nulls_last, survivor
from poiscope.operators.cooccurrence import neighbour_counts
from poiscope.operators.spatial import count_nearby, radius_join, self_radius_pairs
from poiscope.plans.common import SQL_IN_REGION, regional_amenities, regional_group, sql_haversine
from poiscope.presets import NEIGHBOUR_RADIUS_KM, PLACE_MATCH_RADIUS_KM
from poiscope.sources.writers import write_jsonl

_PLACE_COLUMNS = ["node_id", "lat", "lon", "timestamp", "amenity", "name"]


def probe_place_matches(probes: DataFrame, places: DataFrame,
                        radius_km: float = PLACE_MATCH_RADIUS_KM) -> DataFrame:
    """Every probe and place row closer than the radius, with the distance.
    Probes are few, so they are the side replicated to neighbouring cells."""
    p = probes.select("probe_id", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"))
    return radius_join(p, places, radius_km, left_lat="_plat", left_lon="_plon",
                       right_lat="lat", right_lon="lon", explode="left").drop("_plat", "_plon")


def first_probe_per_position(pairs: DataFrame) -> DataFrame:
    """Collapse matches by place position, keeping the pair with the least
    probe_id, then node_id, then earliest time: a place keeps its distance to
    the first matching probe, not the nearest.  Category and name break any
    remaining tie so the choice is deterministic."""
    order = [F.col("probe_id"), F.col("node_id"), *nulls_last(F.col("timestamp")),
             F.col("amenity"), *nulls_last(F.col("name"))]
    return survivor(pairs, ["lat", "lon"], order, [*_PLACE_COLUMNS, "probe_id", "dist"], keep="min")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    places = regional_group(spark, root, "entertainment").select(*_PLACE_COLUMNS)
    return tables.probes(spark, root), places


def places_near_probes(spark: SparkSession, root: str) -> DataFrame:
    """Entertainment places within 50 m of any probe, one per position."""
    probes, places = _inputs(spark, root)
    return first_probe_per_position(probe_place_matches(probes, places))


def places_near_probes_job(spark: SparkSession, root: str, output: str) -> None:
    """Write the matched places as JSON Lines."""
    write_jsonl(places_near_probes(spark, root), output, compression=None)


def probe_place_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every probe and regional entertainment place within 50 m, with the distance."""
    probes, places = _inputs(spark, root)
    return probe_place_matches(probes, places).select(
        "probe_id", "node_id", "lat", "lon", "amenity", "name", "dist")


def probe_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entertainment place rows within 50 m of each probe; 0 when none."""
    probes, places = _inputs(spark, root)
    anchors = probes.select("probe_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return count_nearby(anchors, places, PLACE_MATCH_RADIUS_KM, count_col="n_places").select("probe_id", "n_places")


def cooccurrence(rows: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM) -> DataFrame:
    """For each unordered pair of categories, the pairs of rows of different
    nodes closer than the radius: all near pairs less those within one node."""
    rows = rows.select("node_id", "amenity", "lat", "lon")
    every = neighbour_counts(rows, radius_km)
    own = neighbour_counts(rows, radius_km, keys=["node_id"]).withColumn("n_pairs", -F.col("n_pairs"))
    return every.unionByName(own).groupBy("category_a", "category_b").agg(F.sum("n_pairs").alias("n_pairs")).where("n_pairs > 0")


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often regional amenities of two categories lie within 100 m of each other."""
    return cooccurrence(regional_amenities(spark, root))


def near_duplicates(rows: DataFrame, radius_km: float = PLACE_MATCH_RADIUS_KM) -> DataFrame:
    """Pairs of distinct nodes with the same category and case-folded name
    closer than the radius, ``node_id_a < node_id_b``, with their least
    distance.  Repeated rows are collapsed before the self-join, whose
    equi-join key is (category, name, cell), so only same-name neighbours
    meet, each pair of cells once."""
    base = (rows.filter(valid_position("lat", "lon") & F.col("name").isNotNull() & (F.col("name") != ""))
                .select("node_id", "amenity", name_key("name").alias("_nk"), "lat", "lon").distinct())
    pairs = self_radius_pairs(base, radius_km, "node_id", keys=["amenity", "_nk"])
    return pairs.groupBy("node_id_a", "node_id_b", "amenity").agg(F.min("dist").alias("dist"))


def near_duplicate_places(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct nodes with the same category and case-folded name within 50 m."""
    return near_duplicates(tables.amenities(spark, root)).select("node_id_a", "node_id_b", "amenity", "dist")


_ENT = f"""places AS (SELECT node_id, lat, lon, timestamp, amenity, name FROM amenities
  WHERE {SQL_IN_REGION}
    AND amenity IN (SELECT amenity FROM amenity_groups WHERE group_name = 'entertainment')),
pairs AS (SELECT p.probe_id, e.*, {sql_haversine('p.latitude', 'p.longitude', 'e.lat', 'e.lon')} AS dist
  FROM probes p JOIN places e
    ON {sql_haversine('p.latitude', 'p.longitude', 'e.lat', 'e.lon')} < 0.05)"""

PROBE_PLACE_PAIRS_SQL = f"""
WITH {_ENT}
SELECT probe_id, node_id, lat, lon, amenity, name, dist FROM pairs
"""

PLACES_NEAR_PROBES_SQL = f"""
WITH {_ENT}
SELECT node_id, lat, lon, timestamp, amenity, name, probe_id, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon
                               ORDER BY probe_id, node_id, timestamp NULLS LAST,
                                        amenity, name NULLS LAST) AS rn
  FROM pairs) WHERE rn = 1
"""

PROBE_MATCH_COUNTS_SQL = f"""
WITH {_ENT}
SELECT p.probe_id, count(x.node_id) AS n_places
FROM probes p LEFT JOIN pairs x ON p.probe_id = x.probe_id
GROUP BY p.probe_id
"""

NEAR_DUPLICATE_PLACES_SQL = f"""
WITH r AS (SELECT DISTINCT node_id, amenity, lower(name) AS nk, lat, lon FROM amenities
           WHERE lat IS NOT NULL AND lon IS NOT NULL
             AND NOT (lower(CAST(lat AS VARCHAR)) = 'nan') AND NOT (lower(CAST(lon AS VARCHAR)) = 'nan')
             AND name IS NOT NULL AND name <> '')
SELECT a.node_id AS node_id_a, b.node_id AS node_id_b, a.amenity,
       min({sql_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS dist
FROM r a JOIN r b ON a.amenity = b.amenity AND a.nk = b.nk AND a.node_id < b.node_id
WHERE {sql_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 0.05
GROUP BY 1, 2, 3
"""

CATEGORY_COOCCURRENCE_SQL = f"""
WITH region AS (SELECT row_number() OVER () AS r, node_id, amenity, lat, lon FROM amenities WHERE {SQL_IN_REGION})
SELECT least(a.amenity, b.amenity) AS category_a, greatest(a.amenity, b.amenity) AS category_b, count(*) AS n_pairs
FROM region a JOIN region b ON a.r < b.r AND a.node_id <> b.node_id
  AND b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
  AND {sql_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 0.1
GROUP BY ALL
"""
