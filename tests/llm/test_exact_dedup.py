"""Exact duplicates against groups made in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from poiscope.llm import exact_dedup
from poiscope.streaming.sources import exact_glob, stream_files

DOCS = "doc_id long, text string, digest string, size int, kept string"
ROWS = [(1, "Same TEXT"), (9, "same text"), (4, "sAME text"), (2, "same text "), (3, None), (8, ""), (5, "É"), (6, "é"),
        (7, "x" * 200_000), (10, "X" * 200_000), (11, "alone"), (None, "alone"), (12, "twice"), (12, "twice")]


def table(spark, path, rows=ROWS, parts=3):
    made = spark.createDataFrame([(i, t, "own", 5, "own") for i, t in rows], DOCS)
    made.repartition(parts).write.mode("append").parquet(str(path))
    return str(path)


def expected(rows):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    return sorted(((i, max((x for x in groups[lower(t)] if x is not None), default=None), len(groups[lower(t)]),
                    hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows), key=repr)


def found(result):
    rows = result.select("doc_id", "keep_id", "group_size", F.lower(F.hex("digest")), "kept").collect()
    return sorted((tuple(r)[:4] for r in rows), key=repr), {r.doc_id for r in rows if r.kept}


def test_one_row_of_each_text_stays(spark, tmp_path):
    rows, kept = found(exact_dedup.exact_duplicates(spark, table(spark, tmp_path / "docs")))
    assert rows == expected(ROWS)
    assert kept == {9, 2, 8, 5, 6, 10, 11, 12}


def test_texts_that_share_a_digest_are_told_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES_A_TASK", 2)
    path = table(spark, tmp_path / "docs")
    weak = lambda text: F.unhex(F.sha2(F.substring(text, 1, 1), 256))
    stream = stream_files(spark, exact_glob(path), spark.read.parquet(path).schema)
    exact_dedup.start_tracking(stream, str(tmp_path / "state"), str(tmp_path / "check"), weak).awaitTermination()
    result = exact_dedup.duplicates(spark.read.parquet(path), exact_dedup.retained(spark, str(tmp_path / "state")), weak)
    rows, kept = found(result)
    assert [r[:3] for r in rows] == [r[:3] for r in expected(ROWS)]
    assert kept == {9, 2, 8, 5, 6, 10, 11, 12}


def test_later_files_meet_the_state_of_earlier_ones(spark, tmp_path):
    path, more = table(spark, tmp_path / "docs"), [(20, "SAME text"), (21, "new"), (0, "é")]
    for run in range(2):
        stream = stream_files(spark, path, spark.read.parquet(path).schema)
        exact_dedup.start_tracking(stream, str(tmp_path / "state"), str(tmp_path / "check")).awaitTermination()
        last = exact_dedup.duplicates(spark.read.parquet(path), exact_dedup.retained(spark, str(tmp_path / "state")))
        rows = found(last)[0]
        if run == 0:
            table(spark, path, more, 1)
    assert rows == expected(ROWS + more)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_texts(spark, tmp_path, rows):
    assert found(exact_dedup.exact_duplicates(spark, table(spark, tmp_path / "docs", rows, 1)))[0] == expected(rows)
