"""Distance joins.

Spark has no spatial join, and a bare distance predicate plans as a nested
loop over all pairs.  These operators turn the distance predicate into an
equi-join on spatial cells:

1. Each valid point gets Cartesian coordinates on the sphere and an integer
   cell per axis, the cell edge twice the search radius.  A chord is never
   longer than its arc, so a point's partners lie in the ball of the radius
   around it; this holds at the poles and across the antimeridian, where
   latitude/longitude grids break.
2. One side is replicated to the cells its ball touches (about 7 of the 27
   around it) and equi-joined with the other side on the cell, so every
   candidate pair meets exactly once, in one task, with a hash-partitioned
   shuffle on the cell key.
3. The exact haversine predicate removes candidates beyond the radius.

Dense city cells are the skew risk.  The join carries only keys and
coordinates, repeated points are collapsed into weights before the shuffle
where only counts are needed, and cells are dealt over all shuffle partitions,
however few bytes they hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscope.functions.geo import cell_size_km, distance_km, reachable_offsets, unit_xyz, valid_position
from poiscope.presets import EARTH_DIAMETER_KM
from poiscope.session import materialize

#: Small cells along the edge of a cell, where only sums are needed.
_SMALL_CELLS = 16
CELL = ["_cx", "_cy", "_cz"]
_XYZ = ["_x", "_y", "_z"]
_LOWER = ["_lx", "_ly", "_lz"]


def with_cell(df: DataFrame, radius_km: float, lat: str, lon: str, faces: bool = False) -> DataFrame:
    """Valid rows with their cell, and with ``faces`` the distance to the lower
    face of the cell on each axis."""
    size = F.lit(cell_size_km(radius_km))
    cols = df.columns
    xyz = df.filter(valid_position(lat, lon)).select(
        *cols, *[c.alias(n) for c, n in zip(unit_xyz(lat, lon), _XYZ)])
    cells = [F.floor(F.col(x) / size).alias(c) for x, c in zip(_XYZ, CELL)]
    out = xyz.select(*cols, *_XYZ, *cells)
    extra = [(F.col(x) - F.col(c) * size).alias(lw) for x, c, lw in zip(_XYZ, CELL, _LOWER)] if faces else []
    return out.select(*cols, *CELL, *extra)


def exploded(df: DataFrame, radius_km: float, forward_only: bool = False, home: bool = False) -> DataFrame:
    """Replicate rows to the cells their search balls touch; with ``home``,
    flag the copy that stays in the row's own cell."""
    cols = [c for c in df.columns if c not in CELL and c not in _LOWER]
    o = F.explode(reachable_offsets(radius_km, _LOWER, forward_only)).alias("_o")
    flag = [((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0)).alias("_home")] if home else []
    return (df.select(*cols, *CELL, o)
              .select(*cols,
                      (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                      (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                      (F.col("_cz") + F.col("_o.dz")).alias("_cz"), *flag))


def dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows dealt by cell over all shuffle partitions.  Adaptive execution sizes
    tasks by the bytes they read; the work of a distance join lies in its pairs,
    and a few MB of crowded cells would all end up in one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *CELL, *keys)


def radius_join(left: DataFrame, right: DataFrame, radius_km: float, *,
                left_lat: str = "lat", left_lon: str = "lon",
                right_lat: str = "lat", right_lon: str = "lon",
                keys: Sequence[str] = (), inclusive: bool = False,
                explode: str = "left", dist_col: str = "dist") -> DataFrame:
    """Inner distance join: every pair of rows closer than ``radius_km``
    (at most ``radius_km`` when ``inclusive``), with their distance.

    Column names of the two sides must be disjoint apart from ``keys``, extra
    equality keys joined in addition to the cell.  Rows with NULL, NaN or
    out-of-range coordinates match nothing.  ``explode`` names the side that is
    replicated to neighbouring cells; pick the side with fewer rows.
    """
    if left_lat == right_lat or left_lon == right_lon:
        raise ValueError("left and right coordinate columns must have different names")
    lc = with_cell(left, radius_km, left_lat, left_lon, faces=explode == "left")
    rc = with_cell(right, radius_km, right_lat, right_lon, faces=explode != "left")
    if explode == "left":
        lc = exploded(lc, radius_km)
    else:
        rc = exploded(rc, radius_km)
    joined = dealt(lc, keys).join(dealt(rc, keys), on=[*CELL, *keys], how="inner")
    cols = [c for c in joined.columns if c not in CELL]
    # The partition id is non-deterministic, so the distance filter is not
    # pushed into the join condition, where the haversine would be evaluated
    # a second time for every candidate pair.
    measured = joined.select(*cols, distance_km(left_lat, left_lon, right_lat, right_lon).alias(dist_col),
                             F.spark_partition_id().alias("_part"))
    d = F.col(dist_col)
    close = d <= F.lit(radius_km) if inclusive else d < F.lit(radius_km)
    return measured.filter(close & (F.col("_part") >= 0)).drop("_part")


def self_radius_pairs(df: DataFrame, radius_km: float, id_col: str, *, lat: str = "lat", lon: str = "lon",
                      keys: Sequence[str] = (), dist_col: str = "dist") -> DataFrame:
    """Unordered pairs of rows of one DataFrame closer than ``radius_km`` and
    equal on ``keys``, as ``(<id>_a, <id>_b, *keys, dist)`` with
    ``<id>_a < <id>_b``; rows sharing an id never pair.

    Each row is replicated only to its own cell and the forward half of the
    cells its search ball touches (about 4 copies instead of 7): a pair in
    two different cells meets once, through whichever row sees the other's
    cell as forward, and a pair within one cell is kept in one order only.
    Several rows per id may still yield the same id pair more than once;
    callers aggregate per pair.
    """
    a_id, b_id = f"{id_col}_a", f"{id_col}_b"
    left = df.select(F.col(id_col).alias("_ida"), *keys, F.col(lat).alias("_alat"), F.col(lon).alias("_alon"))
    right = df.select(F.col(id_col).alias("_idb"), *keys, F.col(lat).alias("_blat"), F.col(lon).alias("_blon"))
    lc = exploded(with_cell(left, radius_km, "_alat", "_alon", faces=True), radius_km,
                   forward_only=True, home=True)
    rc = with_cell(right, radius_km, "_blat", "_blon")
    joined = lc.join(rc, on=[*CELL, *keys], how="inner").filter(
        (F.col("_ida") != F.col("_idb")) & (~F.col("_home") | (F.col("_ida") < F.col("_idb"))))
    measured = joined.select(F.least("_ida", "_idb").alias(a_id), F.greatest("_ida", "_idb").alias(b_id), *keys,
                             distance_km("_alat", "_alon", "_blat", "_blon").alias(dist_col),
                             F.spark_partition_id().alias("_part"))
    return measured.filter((F.col(dist_col) < F.lit(radius_km)) & (F.col("_part") >= 0)).drop("_part")


def weighted_positions(df: DataFrame, lat: str = "lat", lon: str = "lon", weight: str = "_w") -> DataFrame:
    """Collapse rows at one exact position into a single row with a count.
    Aggregated map-side before the shuffle, so hot positions cost one row."""
    return (df.filter(valid_position(lat, lon))
              .groupBy(lat, lon).agg(F.count(F.lit(1)).alias(weight)))


def weighted_nearby_sums(positions: DataFrame, weighted: DataFrame, radius_km: float, *,
                         lat: str = "lat", lon: str = "lon", weight: str = "_w", sum_col: str = "n") -> DataFrame:
    """For each row of ``positions`` (distinct points), the sum of ``weight``
    over ``weighted`` points closer than ``radius_km``.  Positions with no
    neighbour are absent.

    The points of each small cell travel as one row with their total.  A small
    cell that lies whole within the radius counts by its total, so the rows that
    a position meets are limited however densely the points lie."""
    pos = positions.select(F.col(lat).alias("_alat"), F.col(lon).alias("_alon"))
    left = exploded(with_cell(pos, radius_km, "_alat", "_alon", faces=True), radius_km)
    left = left.select("*", *[c.alias(f"_a{a}") for a, c in zip("xyz", unit_xyz("_alat", "_alon"))])
    placed = with_cell(weighted.select(F.col(lat).alias("_olat"), F.col(lon).alias("_olon"), F.col(weight).alias("_ow")),
                       radius_km, "_olat", "_olon")
    placed = placed.select("*", *[c.alias(f"_o{a}") for a, c in zip("xyz", unit_xyz("_olat", "_olon"))])
    small = [F.floor(F.col(f"_o{a}") / F.lit(cell_size_km(radius_km) / _SMALL_CELLS)).alias(f"_s{a}") for a in "xyz"]
    blocks = dealt(placed, []).groupBy(*CELL, *small).agg(
        F.sum("_ow").alias("_total"), *[f(f"_o{a}").alias(f"_{n}{a}") for a in "xyz" for n, f in (("low", F.min), ("high", F.max))],
        F.collect_list(F.struct("_olat", "_olon", "_ox", "_oy", "_oz", "_ow")).alias("_points"))

    # Chords are compared instead of arcs; between the two limits distances are measured.
    chord = EARTH_DIAMETER_KM * math.sin(min(radius_km / EARTH_DIAMETER_KM, math.pi / 2))
    inside, outside = max(chord * (1 - 1e-9) - 1e-9, 0.0) ** 2, (chord * (1 + 1e-9) + 1e-9) ** 2

    def square(gap) -> Column:
        return reduce(lambda x, y: x + y, [gap(a) * gap(a) for a in "xyz"])

    least = square(lambda a: F.greatest(F.col(f"_low{a}") - F.col(f"_a{a}"), F.col(f"_a{a}") - F.col(f"_high{a}"), F.lit(0.0)))
    most = square(lambda a: F.greatest(F.col(f"_high{a}") - F.col(f"_a{a}"), F.col(f"_a{a}") - F.col(f"_low{a}")))

    def near(point: Column) -> Column:
        apart = square(lambda a: point[f"_o{a}"] - F.col(f"_a{a}"))
        return F.when(apart < inside, True).when(apart > outside, False).otherwise(
            distance_km("_alat", "_alon", point["_olat"], point["_olon"]) < F.lit(radius_km))

    measured = F.aggregate("_points", F.lit(None).cast(blocks.schema["_total"].dataType),
                           lambda n, o: F.when(near(o), F.coalesce(n, F.lit(0)) + o["_ow"]).otherwise(n))
    met = dealt(left, []).join(blocks, CELL).where(least <= outside)
    return (met.groupBy("_alat", "_alon").agg(F.sum(F.when(most < inside, F.col("_total")).otherwise(measured)).alias(sum_col))
               .where(F.col(sum_col).isNotNull()).select(F.col("_alat").alias(lat), F.col("_alon").alias(lon), sum_col))


def nearby_counts(anchors: DataFrame, others: DataFrame, radius_km: float, *,
                  lat: str = "lat", lon: str = "lon", count_col: str = "n") -> DataFrame:
    """For each distinct valid anchor position, how many rows of ``others`` lie
    closer than ``radius_km``; every row counts, repeats and co-located rows
    included.  Positions with no neighbour are absent (see ``count_nearby``)."""
    pos = anchors.filter(valid_position(lat, lon)).select(lat, lon).distinct()
    return weighted_nearby_sums(pos, weighted_positions(others, lat, lon), radius_km,
                                lat=lat, lon=lon, weight="_w", sum_col=count_col)


def count_nearby(anchors: DataFrame, others: DataFrame, radius_km: float, *,
                 lat: str = "lat", lon: str = "lon", count_col: str = "n") -> DataFrame:
    """Every anchor row (repeats included) with the number of ``others`` rows
    closer than ``radius_km``; anchors with none, or with invalid coordinates,
    get 0.  The count depends only on the anchor's position, so it is computed
    once per distinct position and joined back."""
    counts = nearby_counts(anchors, others, radius_km, lat=lat, lon=lon, count_col="_n")
    usable = valid_position(lat, lon)
    # Anchors without a valid position score 0 without entering the join,
    # where their NULL keys would all land in one shuffle partition.
    scored = (anchors.filter(usable).join(counts, on=[lat, lon], how="left")
                     .withColumn(count_col, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).drop("_n"))
    unscored = anchors.filter(~usable | usable.isNull()).withColumn(count_col, F.lit(0).cast("bigint"))
    return scored.unionByName(unscored.select(*scored.columns))


def without_neighbour(rows: DataFrame, others: DataFrame, radius_km: float, *, keys: Sequence[str] = (),
                      lat: str = "lat", lon: str = "lon", inclusive: bool = False) -> DataFrame:
    """Distance anti-join: the rows that have no row of ``others`` with equal
    ``keys`` closer than ``radius_km`` (at most that far when ``inclusive``).
    Rows or others with NULL keys or invalid coordinates match nothing.

    One witness settles a row, so a semi-join per lookup position stops at the
    first.  It first runs against one example for each small cell and key, which
    is enough for most rows however often a place repeats; only positions that
    no example settles are compared with all others around them."""
    limit = F.lit(radius_km)
    known = others.filter(valid_position(lat, lon)).select(*keys, F.col(lat).alias("_olat"), F.col(lon).alias("_olon")).distinct()
    small = radius_km / 8
    cell = [F.floor(c / F.lit(small)) for c in unit_xyz("_olat", "_olon")]
    example = (known.groupBy(*keys, *[c.alias(n) for c, n in zip(cell, ["_ex", "_ey", "_ez"])])
               .agg(F.min(F.struct("_olat", "_olon")).alias("_e")).select(*keys, "_e._olat", "_e._olon"))

    def settled(positions: DataFrame, among: DataFrame) -> DataFrame:
        left = exploded(with_cell(positions, radius_km, "_alat", "_alon", faces=True), radius_km).alias("l")
        right = with_cell(among, radius_km, "_olat", "_olon").alias("r")
        same = F.lit(True)
        for c in [*CELL, *keys]:
            same = same & (F.col(f"l.{c}") == F.col(f"r.{c}"))
        dist = distance_km("_alat", "_alon", "_olat", "_olon")
        near = dist <= limit if inclusive else dist < limit
        return left.join(right, same & near, "left_semi").select(*keys, "_alat", "_alon").distinct()

    at = [*keys, "_alat", "_alon"]
    positions = rows.filter(valid_position(lat, lon)).select(*keys, F.col(lat).alias("_alat"), F.col(lon).alias("_alon")).distinct()
    first = materialize(settled(positions, example))
    found = first.unionByName(settled(positions.join(first, at, "left_anti"), known))
    found = found.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_alat", "_alon")
    match = (F.col(lat) == F.col("_alat")) & (F.col(lon) == F.col("_alon"))
    for i, k in enumerate(keys):
        match = match & (F.col(k) == F.col(f"_k{i}"))
    return rows.join(found, match, "left_anti")
