"""One XML file read in ranges of any size gives the same elements as a parser
of the whole.  All documents are made up for the tests."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET

import pytest

from poiscope.sources.xml_file import read_elements

HARD = """﻿<?xml version="1.0"?>
<!DOCTYPE map [ <!ELEMENT map ANY> <!-- ]x --> ]>
<!-- <node id="0"/> and </map> -->
<map note="a > b">
  <node id="1" user='x id="9" > y' lat="1"/><node
     id = '2'><tag k="a>b" v="1
2"/>
     <tag k="c" v="&lt;&amp;&#10;"/><!-- <tag k="no" v="no"/> --></node>
  <![CDATA[ <node id="3"/> ]]>
  <way id="x7"><nd ref="1"/><node id="4"><node id="5"/></node><?go <nd/> ?>text
 here<![CDATA[<b> & ]]>more &gt; <nd ref="2"/> tail</way>
  <Node/><relation identity="5" id="-12"><member>\t</member></relation  >
</map>
<!-- <map> -->
"""


def shape(element):
    text = lambda t: t if t and not t.isspace() else ""
    return (element.tag, sorted(element.attrib.items()), text(element.text),
            [(shape(child), text(child.tail)) for child in element])


def elements(spark, path, size, **options):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        return sorted(read_elements(spark, str(path), **options).collect(), key=lambda r: (r.block, r.place))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("size", [23, 64, 150, 1 << 20])
def test_elements_equal_those_of_a_parser(spark, tmp_path, size):
    path = tmp_path / "map.xml"
    path.write_text(HARD, encoding="utf-8")
    want = list(ET.fromstring(HARD.encode("utf-8")))
    got = elements(spark, path, size)
    assert [shape(ET.fromstring(r.line)) for r in got] == [shape(e) for e in want]
    assert [(r.kind, r.id, r.n_children) for r in got] == [
        ("node", 1, 0), ("node", 2, 2), ("way", None, 3), ("Node", None, 0), ("relation", -12, 1)]
    assert not any("\n" in r.line for r in got)


@pytest.mark.parametrize("white", ["", "\n", "\r\n  "])
def test_borders_neither_lose_nor_repeat_elements(spark, tmp_path, white):
    rnd = random.Random(4)
    nodes = [f'<node id="{i}">' + white.join(f'<tag k="{k}" v="{"v" * rnd.randint(0, 90)}"/>' for k in range(rnd.randint(0, 9))) + "</node>"
             for i in range(300)]
    path = tmp_path / "map.xml"
    path.write_text(f"<map>{white}{white.join(nodes)}</map>", newline="")
    got = elements(spark, path, 700)
    assert [r.id for r in got] == list(range(300))
    assert [r.n_children for r in got] == [n.count("<tag") for n in nodes]
    assert len({r.block for r in got}) > 50


def test_a_file_that_is_cut_off(spark, tmp_path):
    path = tmp_path / "map.xml"
    path.write_text('<map><node id="1"><tag k="a" v="b"/></node><node id="2"/><node id="3"><tag k="a" v="b"/><tag k="c" v="')
    with pytest.raises(ValueError, match="ends inside"):
        elements(spark, path, 40)
    assert [r.id for r in elements(spark, path, 40, allow_cut=True)] == [1, 2]


def test_documents_without_elements(spark, tmp_path):
    for i, text in enumerate(["<map/>", "<map></map>", "<?xml version='1.0'?>\n<map>\n</map>\n"]):
        path = tmp_path / f"{i}.xml"
        path.write_text(text)
        assert elements(spark, path, 10) == []
