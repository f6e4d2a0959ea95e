"""Distance joins against brute force, including the poles, the antimeridian,
repeated and co-located points, and NULL or NaN coordinates."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from poiscope.functions.geo import distance_km
from poiscope.operators.spatial import count_nearby, radius_join, self_radius_pairs
from poiscope.plans import proximity


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 12742.0 * math.asin(math.sqrt(min(1.0, a)))


def points(seed: int, n: int):
    rnd = random.Random(seed)
    centres = [(49.25, -123.1), (89.9995, 10.0), (-89.9999, -170.0), (10.0, 179.9995), (10.0, -179.9995), (0.0, 0.0)]
    out = []
    for i in range(n):
        c = rnd.choice(centres)
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-0.002, 0.002)))
        out.append((i, lat, c[1] + rnd.uniform(-0.003, 0.003)))
    out[1] = (1, out[0][1], out[0][2])          # co-located with row 0
    out[2] = (2, 90.0, 45.0)                     # the pole itself
    out[3] = (3, None, 10.0)
    out[4] = (4, float("nan"), 10.0)
    return [(i, la, ((lo + 180.0) % 360.0) - 180.0 if lo is not None else None) for i, la, lo in out]


def brute(left, right, radius, inclusive=False):
    res = set()
    for i, la, lo in left:
        for j, lb, lob in right:
            if None in (la, lo, lb, lob) or any(math.isnan(x) for x in (la, lo, lb, lob)):
                continue
            d = haversine(la, lo, lb, lob)
            if d < radius or (inclusive and d <= radius):
                res.add((i, j))
    return res


@pytest.mark.parametrize("seed,radius", [(1, 0.05), (2, 0.2), (3, 0.5)])
def test_radius_join_equals_brute_force(spark, seed, radius):
    left = points(seed, 150)
    right = points(seed + 100, 200) + [(999, left[0][1], left[0][2])]
    schema = "id long, lat double, lon double"
    l_df = spark.createDataFrame(left, schema).select(F.col("id").alias("a"), F.col("lat").alias("alat"),
                                                      F.col("lon").alias("alon"))
    r_df = spark.createDataFrame(right, schema).select(F.col("id").alias("b"), F.col("lat").alias("blat"),
                                                       F.col("lon").alias("blon"))
    for explode in ("left", "right"):
        got = radius_join(l_df, r_df, radius, left_lat="alat", left_lon="alon", right_lat="blat",
                          right_lon="blon", explode=explode)
        rows = got.collect()
        assert len(rows) == len({(r.a, r.b) for r in rows})
        assert {(r.a, r.b) for r in rows} == brute(left, right, radius)


def test_distance_matches_haversine_and_keeps_null(spark):
    df = spark.createDataFrame([(49.0, -123.0, 49.001, -123.002), (89.9, 0.0, 89.9, 180.0), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(distance_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(haversine(49.0, -123.0, 49.001, -123.002), rel=1e-12)
    assert got[1] == pytest.approx(haversine(89.9, 0.0, 89.9, 180.0), rel=1e-12)
    assert got[2] is None


def test_count_nearby_keeps_every_anchor_row(spark):
    anchors = spark.createDataFrame(
        [(1, 49.0, -123.0), (1, 49.0, -123.0), (2, None, -123.0), (3, 10.0, 10.0)], "id long, lat double, lon double")
    others = spark.createDataFrame(
        [(49.0005, -123.0), (49.0005, -123.0), (49.0, -123.0), (49.01, -123.0), (None, None)], "lat double, lon double")
    got = sorted((r.id, r.n) for r in count_nearby(anchors, others, 0.2).collect())
    assert got == [(1, 3), (1, 3), (2, 0), (3, 0)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [ proximity.places_near_probes,
                                   proximity.probe_match_counts, proximity.near_duplicate_places,
                                   ])
def test_distance_plans_have_no_nested_loops_or_python(spark, small, query):
    plan = _plan(query(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_region_filter_and_pruning_reach_the_scan(spark, small):
    from poiscope.plans.common import regional_amenities
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(regional_amenities(spark, small).select("node_id", "lat", "lon", "amenity", "name"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("GreaterThan(lat,49.0)", "LessThan(lat,49.5)", "GreaterThan(lon,-123.5)", "LessThan(lon,-122.0)"):
        assert pushed in plan
    assert "ReadSchema: struct<node_id:bigint,lat:double,lon:double,amenity:string,name:string>" in plan


@pytest.mark.parametrize("seed,radius", [(4, 0.05), (5, 0.2)])
def test_self_pairs_equal_brute_force(spark, seed, radius):
    pts = points(seed, 250) + [(900, 10.0, 179.9999), (901, 10.0, -179.9999), (902, 90.0, 10.0)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = self_radius_pairs(df, radius, "id").collect()
    got_pairs = {(r.id_a, r.id_b) for r in got}
    assert len(got) == len(got_pairs)
    expected = {(min(a, b), max(a, b)) for a, b in brute(pts, pts, radius) if a != b}
    assert got_pairs == expected
