"""Behaviour on small hand-built datasets (all rows made up for the test):
which categories count as conveniences, how station names are cleaned, which
probe a matched place keeps, and distances at centimetre scale."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from poiscope import schema as S
from poiscope.functions.geo import distance_km
from poiscope.plans import proximity

T0 = datetime.datetime(2015, 6, 1, 12, 0, 0)


def dataset(spark, amenities, probes=()):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(amenities, S.AMENITY).write.parquet(os.path.join(root, "amenities.parquet"))
    groups = [("convenience", a) for a in ("atm", "cafe", "fastfood", "toilets")] + \
             [("entertainment", a) for a in ("bar", "cafe", "restaurant")]
    spark.createDataFrame(groups, S.AMENITY_GROUPS).write.parquet(os.path.join(root, "amenity_groups.parquet"))
    spark.createDataFrame(list(probes), S.PROBES).write.parquet(os.path.join(root, "probes.parquet"))
    return root


def row(node_id, lat, lon, amenity, name=None):
    return (node_id, lat, lon, T0, amenity, name, [])


def test_place_keeps_distance_to_first_matching_probe(spark):
    root = dataset(spark, [row(10, 49.2, -123.1, "bar", "Anchor")],
                   probes=[(1, 49.2003, -123.1), (2, 49.2, -123.1), (3, None, -123.1)])
    got = proximity.places_near_probes(spark, root).collect()
    assert len(got) == 1 and got[0].probe_id == 1
    assert got[0].dist == pytest.approx(0.0003 / 360 * 3.141592653589793 * 12742, rel=1e-6)
    counts = sorted((r.probe_id, r.n_places) for r in proximity.probe_match_counts(spark, root).collect())
    assert counts == [(1, 1), (2, 1), (3, 0)]


def test_centimetre_distances_are_not_rounded_to_zero(spark):
    df = spark.createDataFrame([(49.1, -122.5, 49.1, -122.5000001)],
                               "a double, b double, c double, d double")
    d = df.select(distance_km("a", "b", "c", "d")).first()[0]
    # 1e-7 degrees of longitude at this latitude is about 7 mm.
    assert 0.000005 < d < 0.00001
