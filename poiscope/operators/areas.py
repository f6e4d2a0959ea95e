"""Areas of touching grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscope.session import materialize

_CELL = ["cell_lat", "cell_lon"]


def touching_areas(cells: DataFrame) -> DataFrame:
    """``cell_lat, cell_lon, area``: each distinct cell with the least cell (a
    struct of the same two columns) that can be reached over sides and corners.

    Every cell takes the least label around it, then the label of the cell that
    this one names, so labels travel about twice as far with each turn."""
    offset = lambda name: F.explode(F.sequence(F.lit(-1), F.lit(1))).alias(name)
    labels = materialize(cells.select(*_CELL, F.struct(*_CELL).alias("area")).distinct())
    while True:
        around = (labels.select("*", offset("_dlat")).select("*", offset("_dlon"))
                  .select((F.col("cell_lat") + F.col("_dlat")).alias("cell_lat"),
                          (F.col("cell_lon") + F.col("_dlon")).alias("cell_lon"), "area")
                  .groupBy(*_CELL).agg(F.min("area").alias("_least")))
        named = labels.select(F.struct(*_CELL).alias("_least"), F.col("area").alias("_next"))
        after = materialize(labels.join(around, _CELL).join(named, "_least")
                            .select(*_CELL, F.least("_least", "_next").alias("area"), (F.col("area") != F.least("_least", "_next")).alias("_moved")))
        labels = after.drop("_moved")
        if after.where("_moved").isEmpty():
            return labels
