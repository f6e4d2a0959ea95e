"""End-to-end jobs through the command-line entry."""

from __future__ import annotations

import glob
import os
import tempfile

from poiscope.__main__ import main
from poiscope.plans import profiling


def test_validate_splits_every_row_once(spark, small):
    root = tempfile.mkdtemp(prefix="run-")
    main(["validate", "--data", small, "--out", os.path.join(root, "ok"), "--quarantine", os.path.join(root, "bad")])
    good = spark.read.parquet(os.path.join(root, "ok")).count()
    bad = spark.read.parquet(os.path.join(root, "bad")).count()
    assert good + bad == spark.read.parquet(f"{small}/amenities.parquet").count()
    assert bad == profiling.quarantine_bad_amenities(spark, small).count()


def test_dataset_jobs_write_their_outputs(spark, small):
    root = tempfile.mkdtemp(prefix="run-")
    for job in ("region-extract", "places-near-probes", "rate-fast-food", "latest-versions"):
        main([job, "--data", small, "--out", os.path.join(root, job)])
        assert glob.glob(os.path.join(root, job, "part-*"))


def test_extract_reads_gzip_text_lines(spark):
    import gzip
    # Made-up map lines for the test.
    lines = [
        '<node id="1" lat="49.1" lon="-123.1" timestamp="2012-03-21T14:00:00Z"><tag k="amenity" v="cafe"/></node>',
        '<node id="2" lat="49.1" lon="-123.1" timestamp="2012-03-21T14:00:00Z"><tag k="amenity" v="ba',
        '<way id="3"><tag k="amenity" v="parking"/></way>',
    ]
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "dump")
    os.makedirs(src)
    with gzip.open(os.path.join(src, "part-000.xml.gz"), "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    main(["extract", "--lines", src, "--text", "--out", os.path.join(root, "out"),
          "--quarantine", os.path.join(root, "bad")])
    got = spark.read.parquet(os.path.join(root, "out-parquet")).collect()
    assert [(r.node_id, r.amenity) for r in got] == [(1, "cafe")]
    bad = spark.read.parquet(os.path.join(root, "bad")).collect()
    assert [r.reason for r in bad] == ["malformed"] and bad[0].file_name.endswith("part-000.xml.gz")


def test_whole_xml_files_read_per_element(spark):
    from poiscope.sources.xml_documents import read_map_xml
    root = tempfile.mkdtemp(prefix="run-")
    # A made-up extract for the test.
    with open(os.path.join(root, "extract.xml"), "w") as fh:
        fh.write('<?xml version="1.0"?>\n<map>\n <node id="1" lat="49.1" lon="-123.1">\n'
                 '  <tag k="amenity" v="pub"/>\n </node>\n <way id="2"><nd ref="1"/></way>\n'
                 ' <node id="3" lat="49.2" lon="-123.2"/>\n</map>\n')
    nodes = read_map_xml(spark, root, "node").select("_id").collect()
    assert sorted(r._id for r in nodes) == [1, 3]
