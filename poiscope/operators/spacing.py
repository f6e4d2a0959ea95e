"""Thinning of places that repeat each other within a distance.

Places are taken by ascending id and kept unless a kept one with equal keys is
close.  Taken literally that is a loop over all rows.  Here each turn decides
many places at once: the least open id of each small cell, wherever no
smaller one is open nearby.  Two places in one small cell are always close, so
each turn keeps at most one for each cell, and no list of all close pairs is
ever made, however many copies share a spot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscope.functions.geo import unit_xyz, valid_position
from poiscope.operators.spatial import radius_join, self_radius_pairs
from poiscope.session import materialize

_SMALL_CELL = ["_sx", "_sy", "_sz"]


def _near(kept: DataFrame, others: DataFrame, radius_km: float, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Pairs of a kept id (``_kept``) and another place's id closer than the radius."""
    left = kept.select(*keys, F.col(id_col).alias("_kept"), F.col("lat").alias("_klat"), F.col("lon").alias("_klon"))
    right = others.select(id_col, *keys, "lat", "lon")
    return radius_join(left, right, radius_km, left_lat="_klat", left_lon="_klon", keys=keys).select("_kept", id_col)


def repeated_places(places: DataFrame, radius_km: float, id_col: str, keys: Sequence[str]) -> DataFrame:
    """``id_col, repeats`` for each place that is dropped: the least kept id with
    equal ``keys`` closer than the radius.

    ``places`` holds one row for each id, with ``lat`` and ``lon``.  Places with
    a NULL key or an invalid position repeat nothing.  The number of turns is
    the length of the longest chain of close places with ascending ids, a few
    in practice; each turn works on the places still open only."""
    # The diagonal of a small cell is just below the radius.
    cells = [F.floor(c / F.lit(radius_km * 0.57)).alias(n) for c, n in zip(unit_xyz("lat", "lon"), _SMALL_CELL)]
    usable = valid_position("lat", "lon")
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    every = materialize(places.where(usable).select(id_col, *keys, "lat", "lon", *cells))
    kept, left = every.limit(0).select(id_col, *keys, "lat", "lon"), every
    while not left.isEmpty():
        least = materialize(left.groupBy(*keys, *_SMALL_CELL).agg(F.min(F.struct(id_col, "lat", "lon")).alias("_l"))
                            .select(*keys, "_l.*"))
        # Whoever is open, close and smaller shares a small cell with a least id
        # that is smaller still and at most twice as far away.
        waiting = self_radius_pairs(least, 2 * radius_km, id_col, keys=keys).select(F.col(f"{id_col}_b").alias(id_col))
        chosen = materialize(least.join(waiting, id_col, "left_anti").select(*kept.columns))
        decided = _near(chosen, left, radius_km, id_col, keys).select(id_col).unionByName(chosen.select(id_col))
        left = materialize(left.join(decided, id_col, "left_anti"))
        kept = kept.unionByName(chosen)
    dropped = every.join(kept.select(id_col), id_col, "left_anti")
    return _near(kept, dropped, radius_km, id_col, keys).groupBy(id_col).agg(F.min("_kept").alias("repeats"))
