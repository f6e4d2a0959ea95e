"""Repeated and nearly repeated lines, by a join on deletion neighbourhoods.

Two lines of words are alike when one changed, added or missing word tells
them apart.  Leaving out each word in turn gives a line's neighbourhood; lines
that are alike have equal hashes among those variants.  Of lines that are alike
or equal the earliest stays.  In scripts that set no spaces between words, such
as Chinese, Japanese and Thai, each character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.llm import words as W
from poiscope.llm.storage import saved

_STEP = 0x9E3779B97F4A7C15
#: Characters of scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_ALONE = "\u0e00-\u107f\u1780-\u17ff\u3000-\u9fff\uf900-\ufaff\uff00-\uffff\U00020000-\U0003ffff"
_WORD = re.compile(f"[{_ALONE}]|[^ \t-\r{_ALONE}]+")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, with characters of ``_ALONE`` as words of their own."""
    starts, ends, row = W.spans(data, offsets, W.NOT_SPACE)
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return starts, ends, row
    a, b = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    alone = ((a == 0xE0) & (b >= 0xB8) | (a == 0xE1) & ((b <= 0x81) | (b == 0x9E) | (b == 0x9F)) | (a >= 0xE3) & (a <= 0xE9)
             | (a == 0xEF) & ((b >= 0xA4) & (b <= 0xAB) | (b >= 0xBC)) | (a == 0xF0) & (b >= 0xA0))
    lead, a = lead[alone], a[alone]
    cut = np.zeros(len(data) + 4, bool)
    cut[lead] = cut[lead + 3 + (a == 0xF0)] = True
    cut = cut[:len(data)] & W.NOT_SPACE[data]
    cut[starts] = False
    at = np.flatnonzero(cut)
    starts, ends = np.sort(np.concatenate((starts, at))), np.sort(np.concatenate((ends, at)))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class _Runs:
    """Hashes of runs of words, from sums of word hashes times powers."""

    def __init__(self, h: np.ndarray):
        steps = np.full(len(h) + 1, _STEP, np.uint64)
        steps[0] = 1
        self.total = np.zeros(len(h) + 1, np.uint64)
        np.cumsum(h * np.cumprod(steps, dtype=np.uint64)[:-1], out=self.total[1:])
        steps[1:] = self.back = np.uint64(pow(_STEP, -1, 1 << 64))
        self.inverse = np.cumprod(steps, dtype=np.uint64)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def without(self, start: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The run from start to end but for the word ``at``; equal to the hash of a run of just those words."""
        return (self.total[at] - self.total[start] + (self.total[end] - self.total[at + 1]) * self.back) * self.inverse[start]


def _lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Of every line with a word: its row, doc_id, number and hash, and from ``least`` words on the
    hashes of its halves.  One changed word leaves a half of two alike lines equal."""
    for batch in batches:
        for first, data, offsets in W.pieces(batch.column(1)):
            breaks = np.flatnonzero(data == 10) + 1
            at = np.concatenate((offsets[:-1], breaks))
            row = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks - 1, "right") - 1))
            order = np.argsort(row * (len(data) + 1) + at, kind="stable")
            at, row = at[order], row[order]
            number = np.arange(len(at)) - np.searchsorted(row, row, "left")
            starts, ends, line = _words(data, np.append(at, len(data)))
            runs = _Runs(W.hashes(data, starts, ends))
            count = np.bincount(line, minlength=len(at))
            begin = np.concatenate(([0], np.cumsum(count)))[:-1]
            keep = np.flatnonzero(count)
            n, b = count[keep], begin[keep]
            whole = runs.between(b, b + n)
            long = n >= least
            b, m, halves = b[long], n[long], []
            for size in (m, m + 1):  # lines of size and size - 1 words share halves of size // 2 words
                half, tag = size // 2, size.astype(np.uint64) * np.uint64(4)
                halves += [runs.between(b, b + half) + tag, runs.between(b + m - (size - 1 - half), b + m) + tag + np.uint64(1)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row[keep] + first)) for c in (0, 2)), pa.array(number[keep].astype(np.int32)),
                 pa.array(W.mixed(whole ^ W.mixed(n.astype(np.uint64))).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(4 * long))).astype(np.int32)),
                                          pa.array(W.mixed(np.stack(halves, axis=1).reshape(-1)).view(np.int64)))],
                names=["row", "doc_id", "number", "line", "halves"])


#: What a key is made from: the whole line, the line without a word, or that with the word's place.
WHOLE, SHORTER, PLACED = 0, 1, 2


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for the line and for each way to leave out a word; and again with the
    word's place, which only lines that differ in that word share."""
    for batch in batches:
        for first, data, offsets in W.pieces(batch.column(1)):
            starts, ends, line = _words(data, offsets)
            h, count = W.hashes(data, starts, ends), np.bincount(line, minlength=len(offsets) - 1)
            begin, runs, at = np.concatenate(([0], np.cumsum(count))), _Runs(h), np.arange(len(h))
            without = runs.without(begin[line], at, begin[line + 1])
            placed = W.mixed(without ^ W.mixed((at - begin[line] + 1).astype(np.uint64)))
            new = np.ones(len(h), bool)  # leaving out either of two equal neighbours gives the same
            new[1:] = (h[1:] != h[:-1]) | (line[1:] != line[:-1])
            keys = [runs.between(begin[:-1], begin[1:]), without[new], placed]
            rows = np.concatenate((np.arange(len(count)), line[new], line))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.arange(3, dtype=np.int32), [len(k) for k in keys])),
                 batch.column(0).take(pa.array(rows + first))], names=["key", "kind", "line"])


def one_word_apart(a: str, b: str) -> bool:
    """True when at most one changed, added or missing word tells two texts apart."""
    lower = {c: c + 32 for c in range(65, 91)}
    x, y = (_WORD.findall(t.translate(lower)) for t in (a, b))
    while x and y and x[-1] == y[-1]:
        x.pop(), y.pop()
    same = next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), min(len(x), len(y)))
    return max(len(x), len(y)) - same <= 1


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ok = [one_word_apart(a.as_py(), b.as_py()) for a, b in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(ok, pa.bool_()))], names=["line"])


def without_repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` with every line taken out that has an equal or alike line before
    it, and ``lines_removed``, the number of those.

    Lines are compared as lower-case words.  Earlier is the smaller doc_id (null
    last), then the smaller hash of the row's id and text, then the line's place;
    rows with equal doc_id and text count as one document and are treated alike.
    Lines of fewer than ``least_words`` words go only when equal to an earlier one, as one
    word is too much of them.  Lines without a word and null texts stay.  A line goes when an earlier one is alike, whether or not that
    one stays.  Other columns are returned as they are.
    """
    least = least_words
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # A repeated row gives the same lines again, which is cheaper than to shuffle all texts for the distinct ones.
    lines = saved(keyed.select("__row", "text", "doc_id").mapInArrow(
        lambda batches: _lines(batches, least), f"row long, doc_id {id_type}, number int, line long, halves array<long>"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "number")
    first = saved(lines.groupBy("line").agg(F.min(place).alias("at"), F.count("*").alias("n")), "first")

    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    maybe = first.join(halves.join(shared, "half", "left_semi").select("line").distinct(), "line")
    wanted = maybe.groupBy(F.col("at.row").alias("__row")).agg(F.collect_list(F.struct(F.col("at.number"), "line", "at")).alias("found"))
    texts = saved(keyed.select("__row", "text").join(wanted, "__row")
                  .select(F.split("text", "\n").alias("all"), F.explode("found").alias("f"))
                  .select("f.line", "f.at", F.expr("all[f.number]").alias("text")).dropDuplicates(["line"]), "line-texts")
    variants = texts.select("line", "text").mapInArrow(_variants, "key long, kind int, line long").join(texts.select("line", "at"), "line")
    # A line is alike to all that share a key with a word's place, and a whole line to all that become it without a word.
    own = F.struct("at", "line")
    earliest = variants.groupBy("key").agg(*(F.min(F.when(F.col("kind") == kind, own)).alias(name) for kind, name in (
        (WHOLE, "whole"), (SHORTER, "shorter"), (PLACED, "placed"))), F.count("*").alias("n")).where("n > 1")
    other = F.when(F.col("kind") == WHOLE, F.col("shorter")).when(F.col("kind") == SHORTER, F.col("whole")).otherwise(F.col("placed"))
    pairs = (variants.join(earliest, "key").select("line", "at", other.alias("e")).where("e.at < at")
             .select("line", F.col("e.line").alias("other")).distinct())
    alike = saved(pairs.join(texts.select("line", "text"), "line")
                  .join(texts.select(F.col("line").alias("other"), F.col("text").alias("text_b")), "other")
                  .select("line", "text", "text_b").mapInArrow(_confirmed, "line long").distinct(), "alike-lines")

    gone = (lines.select("row", "number", "line").join(
        first.where("n > 1").select("line", "at").join(alike.withColumn("alike", F.lit(True)), "line", "full"), "line")
        .where("alike or at.row <> row or at.number <> number"))
    gone = gone.groupBy(F.col("row").alias("__row")).agg(F.collect_set("number").alias("__gone"))
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("__gone", i))
    return keyed.join(gone, "__row", "left").select(
        *(F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns), F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each line kept once in the corpus."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
