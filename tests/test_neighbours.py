"""Nearest places, distance anti-joins, neighbour counts and version changes
against brute force, with dense spots, far places, the poles and the
antimeridian.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from poiscope.operators import cooccurrence, versions
from poiscope.operators.spatial import radius_join, weighted_nearby_sums, without_neighbour
from poiscope.schema import RATING_PLACES
from tests.test_spatial import brute, haversine, points

PLACES = "node_id long, lat double, lon double, amenity string"


def placed(seed, n, categories):
    """Points in dense spots, some far away, with repeated rows and ids."""
    rnd = random.Random(seed)
    rows = [(i % (n - 20), la, lo, rnd.choice(categories)) for i, la, lo in points(seed, n)]
    rows += [(i + 5000, rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.choice(categories)) for i in range(15)]
    return rows + rows[:12] + [(9000, 10.0, 179.9999, categories[0]), (9001, 10.0, 179.9999, categories[0]), (9002, 10.0, 179.9999, categories[0])]


def known(row):
    return None not in row[1:3] and all(x == x for x in row[1:3])


@pytest.mark.parametrize("inclusive", [False, True])
def test_rows_without_neighbour(spark, inclusive):
    left, right = placed(3, 200, ["a", "b"]), placed(4, 150, ["a", "b"])
    left.append((1, 0.5, 0.5, None))
    got = without_neighbour(spark.createDataFrame(left, PLACES), spark.createDataFrame(right, PLACES), 0.1, keys=["amenity"], inclusive=inclusive)
    near = {(i, j) for i, j in brute([(i, r[1], r[2]) for i, r in enumerate(left)], [(j, r[1], r[2]) for j, r in enumerate(right)], 0.1, inclusive)
            if left[i][3] == right[j][3] and left[i][3] is not None}
    want = [r for i, r in enumerate(left) if i not in {i for i, _ in near}]
    assert 20 < len(want) < len(left) - 20
    assert Counter(map(repr, want)) == Counter(repr(tuple(r)) for r in got.collect())


@pytest.mark.parametrize("few, radius", [(256, 0.1), (0, 0.1), (4, 0.03)])
def test_neighbour_counts_equal_all_pairs(spark, monkeypatch, few, radius):
    monkeypatch.setattr(cooccurrence, "FEW_PAIRS", few)
    rows = placed(5, 260, ["a", "b", "c"])
    for keys in ([], ["node_id"]):
        want = Counter()
        for i, p in enumerate(rows):
            for q in rows[:i]:
                if known(p) and known(q) and (not keys or p[0] == q[0]) and haversine(p[1], p[2], q[1], q[2]) < radius:
                    want[min(p[3], q[3]), max(p[3], q[3])] += 1
        got = cooccurrence.neighbour_counts(spark.createDataFrame(rows, PLACES), radius, keys=keys).collect()
        assert {(r.category_a, r.category_b): r.n_pairs for r in got} == want


def test_a_dense_block_is_counted_without_its_pairs(spark):
    n = 30_000
    block = spark.range(n).select(F.col("id").alias("node_id"), (F.lit(49.2) + F.rand(1) * 0.0004).alias("lat"),
                                  (F.lit(-123.0) + F.rand(2) * 0.0006).alias("lon"), F.lit("a").alias("amenity"))
    assert [r.n_pairs for r in cooccurrence.neighbour_counts(block, 0.1).collect()] == [n * (n - 1) // 2]


def test_neighbours_are_counted_where_they_meet(spark):
    """No join lists pairs of positions or cells, whose number grows with the square of the density."""
    rows = spark.createDataFrame(placed(5, 60, ["a", "b"]), PLACES)
    assert "Join" not in cooccurrence.neighbour_counts(rows, 0.1)._jdf.queryExecution().executedPlan().toString()


def test_versions_of_a_frequent_key_span_several_ranges(spark):
    rnd = random.Random(9)
    value = lambda: rnd.choice([None, float("nan"), 1.0, 2.0, -3.0])
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3, 4, None]), rnd.randrange(400), rnd.choice([None, "x", "é", "Z"]), value()) for _ in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = versions.with_previous(spark.createDataFrame(rows, "k long, t int, s string, v double"), "k", ["t", "s", "v"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = lambda r: (r[1], r[2] is not None, (r[2] or "").encode(), r[3] is not None, r[3] != r[3], 0 if r[3] is None or r[3] != r[3] else r[3])
    by_key = defaultdict(dict)
    for r in rows:
        if r[0] is not None:
            by_key[r[0]][order(r)] = r
    want = [repr((b, a)) for own in by_key.values() for a, b in zip([own[o] for o in sorted(own)], [own[o] for o in sorted(own)][1:])]
    assert sorted(repr((tuple(r)[:4], tuple(r.previous))) for r in got) == sorted(want)


def test_crowded_cells_are_dealt_over_all_tasks(spark):
    points = spark.range(2000).selectExpr("49 + id % 50 * 0.01 AS lat", "-123 + id div 50 * 0.01 AS lon")
    others = points.selectExpr("lat AS b_lat", "lon AS b_lon")
    joined = radius_join(points, others, 0.2, right_lat="b_lat", right_lon="b_lon")
    used = joined.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_dense_block_is_summed_without_its_pairs(spark):
    """Their 900 million pairs would take minutes."""
    n = 30_000
    block = spark.range(n).select((F.lit(49.2) + F.rand(1) * 0.0004).alias("lat"), (F.lit(-123.0) + F.rand(2) * 0.0006).alias("lon"))
    sums = weighted_nearby_sums(block, block.withColumn("_w", F.lit(2)), 0.2, sum_col="s")
    assert sums.groupBy("s").count().collect() == [(2 * n, n)]
