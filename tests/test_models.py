"""Trend fitting against NumPy, and k-means fixed points on separated blobs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from poiscope.operators.clustering import kmeans
from poiscope.operators.trend import fit_trends
from poiscope.plans.clusters import cluster_degrees, commuter_zoning


def test_trend_matches_polyfit_per_group(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        for m in range(30):
            x = 1.2e9 + m * 2.6e6
            rows.append((g, x, float(20 + m + rnd.randint(-5, 5) + (0.05 * m * m if g == "b" else 0))))
    rows += [("c", 1.0e9 + i, 3.0) for i in range(4)]
    got = fit_trends(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y", 4).collect()
    for g in ("a", "b"):
        xs = np.array([r[1] for r in rows if r[0] == g])
        ys = np.array([r[2] for r in rows if r[0] == g])
        z = (xs - xs.mean()) / xs.std()
        ref = np.polyval(np.polyfit(z, ys, 4), z)
        mine = sorted((r.x, r.fitted) for r in got if r.g == g)
        assert [m[1] for m in mine] == pytest.approx(list(ref[np.argsort(xs)]), rel=1e-8)
    assert all(r.fitted is None for r in got if r.g == "c")


def blobs(seed=1):
    rnd = random.Random(seed)
    centres = [(49.1, -123.2), (49.3, -122.5), (49.45, -122.9)]
    rows = []
    for i in range(300):
        c = centres[i % 3]
        rows.append((i, c[0] + rnd.gauss(0, 0.005), c[1] + rnd.gauss(0, 0.005)))
    return rows + rows[:10]


def test_kmeans_recovers_separated_blobs(spark):
    rows = blobs()
    df = spark.createDataFrame(rows, "node_id long, lat double, lon double")
    labelled, sizes = cluster_degrees(df, 3)
    got = labelled.collect()
    assert len(got) == len(rows)
    by_blob = {}
    for r in got:
        by_blob.setdefault(r.node_id % 3, set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_blob.values())
    cs = sorted((r.cluster, r.center_lat, r.center_lon, r.n_points) for r in sizes.collect())
    assert [c[0] for c in cs] == [0, 1, 2] and [c[1] for c in cs] == sorted(c[1] for c in cs)
    for c in cs:
        members = [r for r in got if r.cluster == c[0]]
        assert c[3] == len(members)
        assert c[1] == pytest.approx(np.mean([m.lat for m in members]), rel=1e-9)


def test_kmeans_is_a_fixed_point_and_handles_few_points(spark):
    df = spark.createDataFrame(blobs(2), "node_id long, lat double, lon double")
    centres = np.array(kmeans(df, ["lat", "lon"], 7))
    pts = np.array([(r[1], r[2]) for r in blobs(2)])
    assign = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    for k in range(len(centres)):
        assert centres[k] == pytest.approx(pts[assign == k].mean(0), rel=1e-9)
    few = spark.createDataFrame([(1, 49.0, -123.0), (2, 49.0, -123.0), (3, 49.1, -123.0)],
                                "node_id long, lat double, lon double")
    assert len(kmeans(few, ["lat", "lon"], 12)) == 2
    assert kmeans(few.limit(0), ["lat", "lon"], 12) == []


def test_commuter_zones_rescale_and_report_degrees(spark):
    rows = blobs(4)
    df = spark.createDataFrame(rows, "node_id long, lat double, lon double")
    labelled, sizes = commuter_zoning(df, 3)
    got = labelled.collect()
    assert len(got) == len(rows)
    for s in sizes.collect():
        members = [r for r in got if r.zone == s.zone]
        assert s.n_points == len(members)
        assert s.center_lat == pytest.approx(np.mean([m.lat for m in members]), rel=1e-9)
        assert s.center_lon == pytest.approx(np.mean([m.lon for m in members]), rel=1e-9)
