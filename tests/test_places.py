"""Repeated places, one-to-one links, touching areas and outlines against plain
loops.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from poiscope.operators.areas import touching_areas
from poiscope.operators.linking import closest_links
from poiscope.operators.spacing import repeated_places
from poiscope.plans import cleaning, ways
from poiscope.schema import AMENITY, RATING_PLACES
from tests.test_spatial import haversine

PLACE = "id long, kind string, lat double, lon double"


def crowded(seed, n):
    """Places in a few dense streets, with shared spots and unusable rows."""
    rnd = random.Random(seed)
    ids = rnd.sample(range(10 * n), n)
    rows = [(i, rnd.choice("ab"), 49.2 + rnd.randrange(3) * 0.01 + rnd.random() * 0.0015, -123.0 + rnd.random() * 0.002) for i in ids[:-40]]
    rows += [(i, "a", 49.5, -123.5) for i in ids[-40:-10]]
    return rows + [(i, rnd.choice(["a", None]), rnd.choice([None, float("nan"), 49.5]), -123.5) for i in ids[-10:]]


def thinned(rows, radius):
    """Taking places one by one: dropped id to the least kept one nearby."""
    kept, dropped = [], {}
    usable = [r for r in sorted(rows, key=lambda r: r[0]) if r[1] is not None and r[2] is not None and r[2] == r[2]]
    near = lambda p, q: p[1] == q[1] and haversine(p[2], p[3], q[2], q[3]) < radius
    for p in usable:
        if not any(near(p, q) for q in kept):
            kept.append(p)
    for p in usable:
        if p not in kept:
            dropped[p[0]] = min(q[0] for q in kept if near(p, q))
    return dropped


@pytest.mark.parametrize("seed, radius", [(1, 0.05), (2, 0.02)])
def test_repeated_places_equal_a_loop(spark, seed, radius):
    rows = crowded(seed, 400)
    got = repeated_places(spark.createDataFrame(rows, PLACE), radius, "id", ["kind"])
    want = thinned(rows, radius)
    assert len(want) > 100
    assert {r.id: r.repeats for r in got.collect()} == want


def test_a_chain_of_places_keeps_every_other_one(spark):
    rows = [(i, "a", 49.0 + i * 0.0004, -123.0) for i in range(7)]
    got = repeated_places(spark.createDataFrame(rows, PLACE), 0.05, "id", ["kind"])
    assert {r.id: r.repeats for r in got.collect()} == {1: 0, 3: 2, 5: 4}


def test_many_copies_at_one_spot_repeat_the_first(spark):
    block = spark.range(20_000).select("id", F.lit("a").alias("kind"), F.lit(49.2).alias("lat"), F.lit(-123.0).alias("lon"))
    got = repeated_places(block, 0.05, "id", ["kind"]).groupBy("repeats").count().collect()
    assert [tuple(r) for r in got] == [(0, 19_999)]


def test_cleaned_table_keeps_nameless_rows_and_counts_the_dropped(spark):
    at = lambda i, name, lat=49.2: (i, lat, -123.0, None, "cafe", name, [])
    rows = [at(3, "Blue"), at(1, "blue"), at(2, "BLUE"), at(4, None), at(5, None), at(6, ""), at(7, "blue", None), at(8, "red")]
    kept, dropped = cleaning.without_repeats(spark.createDataFrame(rows, AMENITY))
    assert {r.node_id: r.n_dropped for r in kept.collect()} == {1: 2, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0}
    assert {r.node_id: r.repeats for r in dropped.collect()} == {2: 1, 3: 1}


def matched(pairs):
    left, right, out = set(), set(), []
    for d, a, b in sorted((d, a, b) for a, b, d in pairs):
        if a not in left and b not in right:
            left.add(a), right.add(b), out.append((a, b, d))
    return sorted(out)


def test_closest_links_equal_a_loop(spark):
    rnd = random.Random(4)
    pairs = list({(a, b): (a, b, float(rnd.randrange(6))) for a, b in ((rnd.randrange(60), rnd.randrange(50)) for _ in range(500))}.values())
    got = closest_links(spark.createDataFrame(pairs, "a long, b long, dist double"), "a", "b")
    assert sorted(map(tuple, got.collect())) == matched(pairs)


def test_touching_areas_equal_a_flood_fill(spark):
    rnd = random.Random(5)
    cells = {(rnd.randrange(-20, 20), rnd.randrange(-20, 20)) for _ in range(560)} | {(40, x) for x in range(60)}
    want, open_cells = {}, set(cells)
    for first in sorted(cells):
        queue = [first] if first in open_cells else []
        open_cells.discard(first)
        while queue:
            y, x = queue.pop()
            want[y, x] = first
            around = {(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & open_cells
            open_cells -= around
            queue += around
    got = touching_areas(spark.createDataFrame(sorted(cells), "cell_lat long, cell_lon long")).collect()
    assert len(got) == len(cells)
    assert {(r.cell_lat, r.cell_lon): tuple(r.area) for r in got} == want


def test_ways_lie_at_the_mean_of_their_nodes(spark):
    time = 'timestamp="2012-03-21T14:00:00Z"'
    amenity = '<tag k="amenity" v="parking"/>'
    node = lambda i, lat, lon: f'<node id="{i}" lat="{lat}" lon="{lon}" {time}/>'
    way = lambda i, refs, more=amenity, when=time: f'<way id="{i}" {when}>{"".join(f"""<nd ref="{r}"/>""" for r in refs)}{more}</way>'
    lines = [node(1, 49.0, -123.0), node(2, 49.2, -123.0), node(3, 49.4, -122.4), node(4, "NaN", -122.0),
             way(10, [1, 2, 3, 1], amenity + '<tag k="name" v="Lot A"/><tag k="fee" v="yes"/>'), way(11, [2, 4, "x", 99]), way(11, [2, 4, "x", 99]),
             way(12, [4, 99]), way(13, [1], when=""), way(14, [1], '<tag k="highway" v="path"/>'), way(15, [1]) + "<way/>",
             way(16, []), f'<way id="17" {time}><ND ref="1"/><nd REF="1"/>{amenity}</way>']
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "ways")
    got = sorted(ways.extract_ways_job(spark, table, out, out + "-bad").collect(), key=lambda r: r.way_id)
    assert [(r.way_id, round(r.lat, 9), round(r.lon, 9), r.amenity, r.name, r.tags, r.n_nodes) for r in got] == [
        (10, 49.2, -122.8, "parking", "Lot A", {"fee": "yes"}, 3), (11, 49.2, -123.0, "parking", None, {}, 1), (11, 49.2, -123.0, "parking", None, {}, 1)]
    bad = spark.read.parquet(out + "-bad").collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(7, "missing_nodes"), (8, "missing_timestamp"), (11, "missing_nodes"), (12, "missing_nodes")]
