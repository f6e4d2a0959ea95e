"""Row-level rules: the open region box, UTC calendar periods in any session
time zone, edit-time parsing, rating-match ordering, and sketch error bounds."""

from __future__ import annotations

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from poiscope.functions.calendar import edit_time, month_label, utc_day, weekday
from poiscope.operators.filters import in_box, in_categories, named, of_chain, with_extra_tags, with_value


def test_region_box_is_open_and_drops_nan(spark):
    rows = [(49.25, -123.0), (49.0, -123.0), (49.5, -123.0), (49.25, -123.5), (49.25, -122.0),
            (float("nan"), -123.0), (49.25, float("nan")), (None, -123.0), (49.0000001, -122.0000001)]
    got = [r[0] for r in spark.createDataFrame(rows, "lat double, lon double").select(in_box()).collect()]
    assert [bool(g) for g in got] == [True, False, False, False, False, False, False, False, True]


def test_named_and_chain_rules(spark):
    df = spark.createDataFrame([("Subway",), ("SUBWAY",), ("Subway ",), ("null",), ("",), (None,), ("Null",)],
                               "name string")
    assert sorted(r.name for r in named(df).collect()) == ["", "Null", "SUBWAY", "Subway", "Subway "]
    assert sorted(r.name for r in of_chain(df, "subway").collect()) == ["SUBWAY", "Subway"]


@pytest.mark.parametrize("zone", ["UTC", "America/Vancouver", "Asia/Tokyo"])
def test_calendar_periods_are_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2020-03-01T01:30:00Z",), ("2020-02-29T23:59:59Z",)], "s string")
        got = df.select(edit_time("s").alias("t")).select(
            utc_day("t").alias("d"), month_label("t").alias("m"), weekday(utc_day("t")).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r.d, r.m, r.w) for r in got] == [(datetime.date(2020, 3, 1), "2020-03", 6),
                                              (datetime.date(2020, 2, 29), "2020-02", 5)]


def test_edit_time_formats(spark):
    texts = ["2009-06-02T06:58:44+05:00", "2009-02-01T09:09:13.885Z", "2009-02-01T09:09:13Z", "yesterday", "",
             None, "2009-02-01T09:09:13", "2012-13-01T00:00:00Z", "2013-02-30T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(F.unix_seconds(edit_time("s")).alias("u"))
    got = [r.u for r in df.collect()]
    base = int(datetime.datetime(2009, 2, 1, 9, 9, 13, tzinfo=datetime.timezone.utc).timestamp())
    assert got == [int(datetime.datetime(2009, 6, 2, 1, 58, 44, tzinfo=datetime.timezone.utc).timestamp()),
                   base, base, None, None, None, base, None, None]


def test_category_tag_and_value_filters(spark):
    df = spark.createDataFrame(
        [("cafe", [("a", "1")], 4.0), (" cafe", [], 3.0), ("Cafe", None, float("nan")), ("bar", [], None)],
        "amenity string, tags array<struct<k:string,v:string>>, rating double")
    assert sorted(r.amenity for r in in_categories(df, ["cafe", "bar"]).collect()) == ["bar", "cafe"]
    assert [r.amenity for r in with_extra_tags(df).collect()] == ["cafe"]
    assert sorted(r.amenity for r in with_value(df, "rating").collect()) == [" cafe", "cafe"]


def test_kmeans_moves_on_until_its_centres_stay(spark):
    from poiscope.operators.clustering import _close, _lloyd_step, kmeans
    df = spark.range(20000).selectExpr("(id * 7919) % 20011 / 20011.0D x", "(id * 104729) % 20021 / 20021.0D y")
    centres = kmeans(df, ["x", "y"], 12, max_iter=1)
    assert _close(_lloyd_step(df, ["x", "y"], centres), centres)


def test_tag_key_counts_count_a_row_once_per_key(spark):
    import os
    import tempfile
    from poiscope.plans.profiling import tag_key_counts
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1, [("a", "1"), ("a", "2"), ("b", "")]), (2, [("a", "1")]), (3, None), (4, [])],
                               "node_id long, tags array<struct<k:string,v:string>>")
    df.write.parquet(os.path.join(root, "amenities.parquet"))
    assert sorted(tuple(r) for r in tag_key_counts(spark, root).collect()) == [("a", 2, 2), ("b", 1, 1)]
