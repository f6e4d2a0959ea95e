"""What edits did: the change that each new version of a node brought, and the
growth of each category that these changes add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiscope import tables
from poiscope.functions.calendar import utc_month_start
from poiscope.functions.geo import distance_km, valid_position
from poiscope.operators.versions import with_previous
from poiscope.plans.common import sql_haversine
from poiscope.sources.writers import write_parquet


def node_changes(rows: DataFrame) -> DataFrame:
    """One row for each version of a node but its first: its time, category and
    name, those before it, and how far the node moved (NULL if a position is unknown)."""
    found = with_previous(rows.where(F.col("timestamp").isNotNull()), "node_id", ["timestamp", "amenity", "name", "lat", "lon"])
    known = valid_position("lat", "lon") & valid_position("previous.lat", "previous.lon")
    return found.select("node_id", "timestamp", F.col("previous.amenity").alias("old_amenity"), "amenity",
                        F.col("previous.name").alias("old_name"), "name",
                        F.when(known, distance_km("previous.lat", "previous.lon", "lat", "lon")).alias("moved_km"))


def node_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every new version of every node with what it changed."""
    return node_changes(tables.amenities(spark, root))


def node_change_log_job(spark: SparkSession, root: str, output: str) -> None:
    """Write the change log as Parquet."""
    write_parquet(node_change_log(spark, root), output)


def growth(rows: DataFrame) -> DataFrame:
    """``amenity, month, n_nodes``: how many nodes have each category at the end of
    each UTC month that holds an edit, from the category's first such month on.

    A node has the category of its latest row so far (of equal times, the
    greatest category).  Rows first shrink to one for each node and month, then
    to the months in which a node changed its category, which are counted as one
    node more and one less; running sums over the calendar give the totals."""
    timed = rows.where(F.col("timestamp").isNotNull()).select("node_id", "amenity", "timestamp", utc_month_start("timestamp").alias("month"))
    ends = timed.groupBy("node_id", "month").agg(F.max(F.struct("timestamp", "amenity"))["amenity"].alias("amenity"))
    before = F.lag("amenity").over(Window.partitionBy("node_id").orderBy("month"))
    changed = ends.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("amenity")))
    steps = F.explode(F.array(F.struct("amenity", F.lit(1).alias("step")), F.struct(F.col("_before").alias("amenity"), F.lit(-1).alias("step"))))
    moved = (changed.select("month", steps.alias("_s")).where("_s.amenity is not null")
             .groupBy("_s.amenity", "month").agg(F.sum("_s.step").alias("step")))
    # The calendar between the first and last month of a table is short.
    months = timed.select("month").distinct()
    last = months.agg(F.max("month")).first()[0]
    every = F.explode(F.sequence(F.min("month"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    grid = moved.groupBy("amenity").agg(every.alias("month")).join(months, "month", "left_semi")
    running = Window.partitionBy("amenity").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(moved, ["amenity", "month"], "left")
            .select("amenity", F.date_format("month", "yyyy-MM").alias("month"), F.sum(F.coalesce("step", F.lit(0))).over(running).alias("n_nodes")))


def category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of each category on the map at every month's end."""
    return growth(tables.amenities(spark, root))


_NAN = "lower(CAST({} AS VARCHAR)) = 'nan'"
_UNKNOWN = " OR ".join(_NAN.format(c) for c in ("lat", "lon", "old_lat", "old_lon"))

NODE_CHANGE_LOG_SQL = f"""
WITH versions AS (SELECT DISTINCT node_id, timestamp, amenity, name, lat, lon FROM amenities WHERE timestamp IS NOT NULL),
changes AS (
  SELECT *, lag(amenity) OVER w AS old_amenity, lag(name) OVER w AS old_name, lag(lat) OVER w AS old_lat,
         lag(lon) OVER w AS old_lon, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY node_id ORDER BY timestamp NULLS FIRST, amenity NULLS FIRST, name NULLS FIRST,
                             lat NULLS FIRST, lon NULLS FIRST))
SELECT node_id, timestamp, old_amenity, amenity, old_name, name,
       CASE WHEN {_UNKNOWN} THEN NULL ELSE {sql_haversine('old_lat', 'old_lon', 'lat', 'lon')} END AS moved_km
FROM changes WHERE n > 1
"""

CATEGORY_GROWTH_SQL = """
WITH rows AS (SELECT node_id, amenity, timestamp, date_trunc('month', timestamp) AS month FROM amenities WHERE timestamp IS NOT NULL),
months AS (SELECT DISTINCT month FROM rows),
states AS (SELECT m.month, r.amenity, row_number() OVER (PARTITION BY m.month, r.node_id ORDER BY r.timestamp DESC, r.amenity DESC) AS n
           FROM months m JOIN rows r ON r.month <= m.month),
counts AS (SELECT amenity, month, count(*) AS n_nodes FROM states WHERE n = 1 GROUP BY ALL),
firsts AS (SELECT amenity, min(month) AS month FROM counts GROUP BY amenity)
SELECT f.amenity, strftime(m.month, '%Y-%m') AS month, coalesce(c.n_nodes, 0) AS n_nodes
FROM firsts f JOIN months m ON m.month >= f.month LEFT JOIN counts c ON c.amenity = f.amenity AND c.month = m.month
"""
