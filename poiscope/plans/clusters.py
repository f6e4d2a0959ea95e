"""Where places concentrate: fast-food clusters overall and per chain,
entertainment hubs where a visitor would best stay, and commuter zones of
transport amenities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.functions.text import name_key
from poiscope.operators.clustering import cluster_points
from poiscope.plans.common import regional_amenities, regional_group
from poiscope.presets import CHAINS, COMMUTER_ZONES, ENTERTAINMENT_HUBS, FAST_FOOD_CLUSTERS


def cluster_degrees(rows: DataFrame, k: int, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """k-means on (lat, lon) in degrees.  Returns (rows with cluster and centre,
    centres with sizes), clusters numbered by ascending (center_lat, center_lon)."""
    c = cluster_points(rows, k, ["lat", "lon"], seed=seed)
    return c.assignments, c.centres


def _fast_food_groups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    ff = regional_amenities(spark, root).filter(F.col("amenity") == "fast_food").select("node_id", "lat", "lon", "name")
    groups = {"all": ff}
    for chain in CHAINS:
        groups[chain.replace(" ", "_")] = ff.filter(name_key("name") == F.lit(chain))
    return {g: df.select("node_id", "lat", "lon") for g, df in groups.items()}


def _fast_food_results(spark: SparkSession, root: str, k: int) -> tuple[DataFrame, DataFrame]:
    rows_out, centres_out = None, None
    for grp, df in _fast_food_groups(spark, root).items():
        labelled, sizes = cluster_degrees(df, k)
        labelled = labelled.select(F.lit(grp).alias("grp"), "node_id", "lat", "lon", "cluster",
                                   "center_lat", "center_lon")
        sizes = sizes.select(F.lit(grp).alias("grp"), "cluster", "center_lat", "center_lon", "n_points")
        rows_out = labelled if rows_out is None else rows_out.unionByName(labelled)
        centres_out = sizes if centres_out is None else centres_out.unionByName(sizes)
    return rows_out, centres_out


def fast_food_chain_clusters(spark: SparkSession, root: str, k: int = FAST_FOOD_CLUSTERS) -> DataFrame:
    """Each regional fast-food row with its cluster among 12, for all fast food and per preset chain."""
    return _fast_food_results(spark, root, k)[0]


def fast_food_chain_centres(spark: SparkSession, root: str, k: int = FAST_FOOD_CLUSTERS) -> DataFrame:
    """The fast-food cluster centres and sizes, for all fast food and per preset chain."""
    return _fast_food_results(spark, root, k)[1]


def _hubs(spark: SparkSession, root: str, k: int) -> tuple[DataFrame, DataFrame]:
    rows = regional_group(spark, root, "entertainment").select("node_id", "lat", "lon")
    return cluster_degrees(rows, k)


def entertainment_hubs(spark: SparkSession, root: str, k: int = ENTERTAINMENT_HUBS) -> DataFrame:
    """Each regional entertainment place with its hub among 20: where a visitor would best stay."""
    return _hubs(spark, root, k)[0].select("node_id", "lat", "lon", "cluster", "center_lat", "center_lon")


def entertainment_hub_centres(spark: SparkSession, root: str, k: int = ENTERTAINMENT_HUBS) -> DataFrame:
    """The entertainment hub centres with the number of places in each."""
    return _hubs(spark, root, k)[1].select("cluster", "center_lat", "center_lon", "n_points")


def commuter_zoning(rows: DataFrame, k: int, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """k-means on (lon, lat) each rescaled to [0, 1] over the rows (0.5 for a
    constant axis).  Centres are reported in degrees, as the mean position of
    each zone's rows; zones are numbered by ascending (center_lat, center_lon)."""
    c = cluster_points(rows.select("*"), k, ["lon", "lat"], scale=True, seed=seed, cluster_col="zone",
                       centre_cols=["center_lon", "center_lat"])
    order = ["zone", "center_lat", "center_lon", "n_points"]
    renumbered = _renumber_by_lat(c.centres)
    assignments = (c.assignments.drop("center_lat", "center_lon").withColumnRenamed("zone", "_z")
                   .join(renumbered.select(F.col("_z"), "zone", "center_lat", "center_lon"), on="_z").drop("_z"))
    return assignments, renumbered.select(*order)


def _renumber_by_lat(centres: DataFrame) -> DataFrame:
    """Renumber at most k centres by ascending (center_lat, center_lon)."""
    from pyspark.sql import Window
    w = Window.orderBy("center_lat", "center_lon")
    return centres.withColumnRenamed("zone", "_z").withColumn("zone", (F.row_number().over(w) - 1).cast("int"))


def _zones(spark: SparkSession, root: str, k: int) -> tuple[DataFrame, DataFrame]:
    rows = regional_group(spark, root, "transport").select("node_id", "lat", "lon")
    return commuter_zoning(rows, k)


def commuter_zones(spark: SparkSession, root: str, k: int = COMMUTER_ZONES) -> DataFrame:
    """Each regional transport amenity with its commuter zone among 7."""
    return _zones(spark, root, k)[0].select("node_id", "lat", "lon", "zone", "center_lat", "center_lon")


def commuter_zone_centres(spark: SparkSession, root: str, k: int = COMMUTER_ZONES) -> DataFrame:
    """The commuter zone centres in degrees with their sizes."""
    return _zones(spark, root, k)[1].select("zone", "center_lat", "center_lon", "n_points")
