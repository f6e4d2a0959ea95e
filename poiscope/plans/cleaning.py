"""A clean amenity table: one row for each place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope import tables
from poiscope.functions.text import name_key
from poiscope.operators.spacing import repeated_places
from poiscope.plans.profiling import latest_versions
from poiscope.presets import PLACE_MATCH_RADIUS_KM
from poiscope.schema import AMENITY_COLUMNS
from poiscope.session import materialize
from poiscope.sources.writers import write_parquet


def without_repeats(nodes: DataFrame, radius_km: float = PLACE_MATCH_RADIUS_KM) -> tuple[DataFrame, DataFrame]:
    """(kept nodes with ``n_dropped``, ``node_id`` and ``repeats`` of the dropped ones).

    A node is dropped if a kept one with a smaller id, the same category and the
    same name but for case is closer than the radius.  Nodes without a name or
    position are kept.  ``nodes`` has one row for each node_id."""
    named = nodes.where(F.col("name") != "").select("node_id", "amenity", name_key("name").alias("_nk"), "lat", "lon")
    dropped = materialize(repeated_places(named, radius_km, "node_id", ["amenity", "_nk"]))
    counts = dropped.groupBy(F.col("repeats").alias("node_id")).agg(F.count(F.lit(1)).alias("n_dropped"))
    kept = (nodes.join(dropped.select("node_id"), "node_id", "left_anti").join(counts, "node_id", "left")
            .select(*AMENITY_COLUMNS, F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")))
    return kept, dropped


def remove_duplicate_places(spark: SparkSession, root: str) -> DataFrame:
    """The current state of each node, less those that repeat an earlier one within 50 m."""
    return without_repeats(latest_versions(tables.amenities(spark, root)))[0]


def remove_duplicate_places_job(spark: SparkSession, root: str, output: str) -> None:
    """Write the cleaned table (``amenities.parquet``, readable by every analysis)
    and each dropped node with the one it repeats (``repeats``)."""
    kept, dropped = without_repeats(latest_versions(tables.amenities(spark, root)))
    write_parquet(kept, tables.table_path(output, "amenities"))
    write_parquet(dropped, f"{output.rstrip('/')}/repeats")
