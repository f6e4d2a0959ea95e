"""The urban areas of the whole map, and what each offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope import tables
from poiscope.functions.geo import grid_cell
from poiscope.operators.areas import touching_areas
from poiscope.plans.common import sql_haversine
from poiscope.plans.fuel import score_stations, station_sides
from poiscope.presets import GRID_CELL_DEG
from poiscope.schema import AMENITY_COLUMNS
from poiscope.session import materialize
from poiscope.sources.writers import write_subsets

URBAN_CELL_ROWS = 20  # rows that make a grid cell urban
_CELL = ["cell_lat", "cell_lon"]


def _cells() -> list[Column]:
    return [grid_cell(c, GRID_CELL_DEG).alias(f"cell_{c}") for c in ("lat", "lon")]


def _placed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))


def urban_cells(rows: DataFrame, least_rows: int = URBAN_CELL_ROWS) -> DataFrame:
    """``cell_lat, cell_lon, area`` of the grid cells with at least ``least_rows``
    rows; cells that touch share their area, named by its least cell."""
    return touching_areas(_placed(rows).groupBy(*_cells()).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_rows))


def city_profiles(rows: DataFrame, groups: DataFrame, cells: DataFrame) -> DataFrame:
    """One row for each area of ``cells``: its size, the amenities in it by group,
    and the mean number of conveniences within 200 m of its fuel stations."""
    rows = _placed(rows)
    named = ["entertainment", "transport", "schools"]
    member = groups.groupBy("amenity").agg(*[F.max((F.col("group_name") == g).cast("int")).alias(f"_{g}") for g in named])
    counts = rows.groupBy(*_cells(), "amenity").agg(F.count(F.lit(1)).alias("n")).join(member, "amenity", "left")
    totals = counts.join(cells, _CELL).groupBy("area").agg(
        F.count_distinct(*_CELL).alias("n_cells"), F.sum("n").alias("n_amenities"),
        *[F.sum(F.col("n") * F.coalesce(f"_{g}", F.lit(0))).alias(f"n_{g}") for g in named])
    stations = score_stations(*station_sides(rows, groups)).select(*_cells(), "score")
    scores = stations.join(cells, _CELL).groupBy("area").agg(F.avg("score").alias("fuel_score"))
    return totals.join(scores, "area", "left").select(
        "area.*", "n_cells", "n_amenities", *[f"n_{g}" for g in named], "fuel_score")


def compare_cities(spark: SparkSession, root: str) -> DataFrame:
    """Every urban area of the map with its amenities and fuel accessibility."""
    rows = tables.amenities(spark, root)
    return city_profiles(rows, tables.amenity_groups(spark, root), urban_cells(rows))


def city_extracts_job(spark: SparkSession, root: str, output: str) -> None:
    """Write the amenity rows of each area as gzip JSON Lines, one folder
    (``city=<cell_lat>_<cell_lon>``) for each."""
    rows = _placed(tables.amenities(spark, root))
    cells = materialize(urban_cells(rows))
    inside = rows.select("*", *_cells()).join(cells, _CELL)
    write_subsets(inside.select(*AMENITY_COLUMNS, F.concat_ws("_", "area.cell_lat", "area.cell_lon").alias("city")), output, "city")


COMPARE_CITIES_SQL = f"""
WITH RECURSIVE placed AS (
  SELECT *, CAST(floor(lat / 0.01) AS BIGINT) AS y, CAST(floor(lon / 0.01) AS BIGINT) AS x, row_number() OVER () AS r FROM amenities
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT lower(CAST(lat AS VARCHAR)) = 'nan' AND NOT lower(CAST(lon AS VARCHAR)) = 'nan'),
urban AS (SELECT y, x FROM placed GROUP BY y, x HAVING count(*) >= 20),
reached AS (SELECT y, x, y AS ty, x AS tx FROM urban
  UNION SELECT a.y, a.x, u.y, u.x FROM reached a JOIN urban u ON abs(u.y - a.ty) <= 1 AND abs(u.x - a.tx) <= 1),
cells AS (SELECT y, x, min((ty, tx)) AS area FROM reached GROUP BY y, x),
conveniences AS (SELECT lat, lon FROM placed WHERE amenity IN (SELECT amenity FROM amenity_groups WHERE group_name = 'convenience')),
scores AS (SELECT s.r, any_value(s.y) AS y, any_value(s.x) AS x, count(c.lat) AS score
  FROM placed s LEFT JOIN conveniences c ON abs(c.lat - s.lat) < 0.002 AND {sql_haversine('s.lat', 's.lon', 'c.lat', 'c.lon')} < 0.2
  WHERE s.amenity = 'fuel' AND s.name IS NOT NULL AND s.name <> 'null' GROUP BY s.r),
fuel AS (SELECT area, avg(score) AS fuel_score FROM scores JOIN cells USING (y, x) GROUP BY area),
totals AS (SELECT area, count(DISTINCT (y, x)) AS n_cells, count(*) AS n_amenities,
  count(*) FILTER (amenity IN (SELECT amenity FROM amenity_groups WHERE group_name = 'entertainment')) AS n_entertainment,
  count(*) FILTER (amenity IN (SELECT amenity FROM amenity_groups WHERE group_name = 'transport')) AS n_transport,
  count(*) FILTER (amenity IN (SELECT amenity FROM amenity_groups WHERE group_name = 'schools')) AS n_schools
  FROM placed JOIN cells USING (y, x) GROUP BY area)
SELECT area[1] AS cell_lat, area[2] AS cell_lon, n_cells, n_amenities, n_entertainment, n_transport, n_schools, fuel_score
FROM totals LEFT JOIN fuel USING (area)
"""
