"""Readers and small operators: JSON Lines amenity records with extra
columns and epoch-millisecond times, ordered probe CSVs, tag-key filters,
group means and score ranking."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
from pyspark.sql import types as T

from poiscope.operators.aggregates import group_means, rank_by_score
from poiscope.operators.filters import with_tag


def test_with_tag_group_means_and_ranking(spark):
    df = spark.createDataFrame([
        (1, {"amenity": "cafe"}, "a", 4.0, 3), (2, {"shop": "x"}, "a", None, 5),
        (3, None, "b", float("nan"), 5), (4, {"amenity": ""}, "b", 2.0, 1)],
        "node_id long, tags map<string,string>, g string, v double, score long")
    assert sorted(r.node_id for r in with_tag(df, "amenity").collect()) == [1, 4]
    means = {r.g: (r.mean, r.n) for r in group_means(df, "g", "v").collect()}
    assert means == {"a": (4.0, 1), "b": (2.0, 1)}
    assert [r.node_id for r in rank_by_score(df).collect()] == [2, 3, 1, 4]
