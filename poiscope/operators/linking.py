"""One-to-one links between two tables, closest pairs first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscope.session import materialize


def closest_links(pairs: DataFrame, left: str, right: str, dist: str = "dist") -> DataFrame:
    """The pairs (``left``, ``right``, ``dist``) that are linked when all are taken
    by ascending distance, left id and right id, and a pair is linked if neither
    side is linked yet.  ``pairs`` holds each pair once.

    A pair that comes first for both of its sides is linked whatever happens
    elsewhere, so each turn links all such pairs at once and drops the pairs of
    their sides.  What is left shrinks fast; only many rows at one spot on both
    sides take a turn for each link."""
    linked, open_pairs = pairs.limit(0).select(left, right, dist), materialize(pairs.select(left, right, dist))
    while not open_pairs.isEmpty():
        order = F.struct(dist, left, right)
        firsts = [open_pairs.groupBy(side).agg(F.min(order).alias("_first")).select("_first.*") for side in (left, right)]
        found = materialize(firsts[0].join(firsts[1].select(left, right), [left, right], "left_semi").select(left, right, dist))
        open_pairs = materialize(open_pairs.join(found.select(left), left, "left_anti")
                                 .join(found.select(right), right, "left_anti").select(left, right, dist))
        linked = linked.unionByName(found)
    return linked
