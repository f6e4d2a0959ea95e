"""One large XML file read by many tasks.

Spark reads the file as text records that end at each ``<``, so a record is one
tag or other markup with the text behind it, and any byte range of the file can
be read on its own.  A range does not know, though, how deep in the document it
starts, or whether it starts inside a comment.  Two passes settle that:

1. Each range reports what it does to the depth, for every kind of text that it
   might start in.  Put together in file order, these few numbers give the depth
   and kind of text at each border.
2. Each range emits the elements that it holds whole.  Of an element that
   crosses borders every range emits its own part, and a small aggregation joins
   the parts.

The file must be UTF-8 and uncompressed to be shared among tasks; a compressed
one is read by a single task.  Entities that a document type declares are left
as they are written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.functions.shipping import ship_by_value

ship_by_value(__name__)

# What a range can start in, and what ends it.
CONTENT, COMMENT, CDATA, INSTRUCTION, DOCTYPE = range(5)
_ENDS = {COMMENT: re.compile("-->"), CDATA: re.compile("]]>"), INSTRUCTION: re.compile(r"\?>"), DOCTYPE: re.compile(r"\]\s*>")}
_OPENS = (("!--", COMMENT), ("![CDATA[", CDATA), ("?", INSTRUCTION), ("!DOCTYPE", DOCTYPE))

_TAG = re.compile(r"""[^"'>]*(?:"[^"]*"[^"'>]*|'[^']*'[^"'>]*)*>""")
_ID = re.compile(r"""(?:\s+(?!id\s*=)[^\s=]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s+id\s*=\s*(?:"([^"]*)"|'([^']*)')""")

_BORDERS = "block long, state long, after long, change long, least long"
_PARTS = "owner long, block long, place long, whole boolean, kind string, id string, n_children long, line string"


def _special(record: str) -> tuple[int, int]:
    """Kind of markup that a record opens other than a tag, and the length of its opening."""
    if record[:1] not in ("!", "?"):
        return CONTENT, 0
    for opening, state in _OPENS:
        if record.startswith(opening):
            return state, len(opening)
    return CONTENT, 0


def _tag_end(record: str) -> int:
    """Where the tag of a record ends; a ``>`` within quotes is part of a value."""
    if record.count(">") == 1:
        return record.index(">") + 1
    found = _TAG.match(record)
    return found.end() if found else len(record)


def _left(state: int, record: str, start: int = 0) -> int | None:
    """Where the comment or the like of ``state`` ends in a record."""
    if state == DOCTYPE and start and "[" not in record:
        return _tag_end(record)
    found = _ENDS[state].search(record, start)
    return found.end() if found else None


def _depth_change(record: str) -> int:
    if record[:1] == "/":
        return -1
    return 0 if record[_tag_end(record) - 2:_tag_end(record)] == "/>" else 1


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, str]]:
    """Block, whether it begins here, and text of every record that follows a ``<``."""
    last = None
    for batch in batches:
        for block, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if block != last and block == 0:  # what stands before the first <
                last = block
                yield block, True, None
                continue
            yield block, block != last, text
            last = block


class _Lane:
    """Kinds of text at the start of a range that have led to the same kind of text by now."""

    def __init__(self, state: int) -> None:
        self.state, self.change, self.least = state, 0, 0
        self.starts = {state: (0, 0)}  # depth change and least depth up to the last call of settled()

    def settled(self) -> dict[int, tuple[int, int]]:
        self.starts = {s: (c + self.change, min(low, c + self.least)) for s, (c, low) in self.starts.items()}
        self.change = self.least = 0
        return self.starts

    def read(self, record: str) -> bool:
        """Take in a record; whether the kind of text changed."""
        if self.state != CONTENT:
            if _left(self.state, record) is None:
                return False
            self.state = CONTENT
            return True
        special, start = _special(record)
        if not special:
            self.change += _depth_change(record)
            self.least = min(self.least, self.change)
        elif _left(special, record, start) is None:
            self.state = special
            return True
        return False


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each range does to the depth and kind of text, for each kind that it may start in."""
    out: list[tuple] = []
    own, lanes = 0, []
    for block, begins, record in _records(batches):
        if begins:
            out += [(own, start, lane.state, *moved) for lane in lanes for start, moved in lane.settled().items()]
            own, lanes = block, [_Lane(s) for s in (CONTENT, *_ENDS)]
        if record is not None and any([lane.read(record) for lane in lanes]):
            met: dict[int, _Lane] = {}
            for lane in lanes:
                first = met.setdefault(lane.state, lane)
                if first is not lane:
                    first.starts = first.settled() | lane.settled()
            lanes = list(met.values())
    out += [(own, start, lane.state, *moved) for lane in lanes for start, moved in lane.settled().items()]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 5)],
                                     names=["block", "state", "after", "change", "least"])


def _in_order(borders: list) -> tuple[dict[int, tuple[int, int, int]], tuple[int, int, int]]:
    """For each range its kind of text and depth at the start, and the range in
    which the element that is open there began; and the same for the end of the file."""
    ranges: dict[int, dict] = {}
    for block, start, after, change, least in borders:
        ranges.setdefault(block, {})[start] = after, change, least
    out, state, depth, owner = {}, CONTENT, 0, 0
    for block in sorted(ranges):
        out[block] = state, depth, owner
        state, change, least = ranges[block][state]
        if depth + least <= 1:
            owner = block
        depth += change
    return out, (state, depth, owner)


def _flat(text: str) -> str:
    """Text between tags on one line; white space alone means nothing."""
    return "" if not text or text.isspace() else re.sub("\r\n?|\n", "&#10;", text)


def _elements(starts: dict[int, tuple[int, int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        block_now = owner = place = depth = n_children = 0
        state, kind, id_text, text, from_start = CONTENT, None, None, [], False

        def emit(whole: bool) -> None:
            out.append((owner, block_now, place, whole and not from_start, kind, id_text, n_children, "".join(text)))

        for block, begins, record in _records(batches):
            if begins:
                if depth > 1:
                    emit(False)
                state, depth, owner = starts[block]
                block_now, place, n_children, kind, id_text, text, from_start = block, 0, 0, None, None, [], depth > 1
            if record is None:
                continue
            after = 0
            if state == CONTENT:
                special, after = _special(record)
                if not special:
                    end, change = _tag_end(record), _depth_change(record)
                    tag = re.sub("\r\n?|\n", " ", record[:end])
                    if depth == 1 and change >= 0:
                        owner, place, n_children, text, from_start = block, place + 1, 0, [], False
                        kind = re.match(r"[^\s/>]*", tag)[0]
                        found = _ID.match(tag, len(kind))
                        id_text = unescape(found[1] if found[1] is not None else found[2]) if found else None
                    n_children += depth == 2 and change >= 0
                    if depth > 1 or depth == 1 and change >= 0:
                        text.append("<" + tag)
                        if depth + change == 1:
                            emit(True)
                            text, from_start = [], False
                    depth += change
                    if depth > 1:
                        text.append(_flat(record[end:]))
                    if len(out) >= 10_000:
                        yield _batch(out)
                        out.clear()
                    continue
                state = special
            end = _left(state, record, after)
            if depth > 1:
                if state == CDATA:
                    inside = record[after:None if end is None else end - 3]
                    text.append(re.sub("\r\n?|\n", "&#10;", escape(inside if after else "<" + inside)))
                if end is not None:
                    text.append(_flat(record[end:]))
            if end is not None:
                state = CONTENT
        if depth > 1:
            emit(False)
        yield _batch(out)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 8, kinds)],
                                      names=["owner", "block", "place", "whole", "kind", "id", "n_children", "line"])


def read_elements(spark: SparkSession, path: str, allow_cut: bool = False) -> DataFrame:
    """The children of the root of one XML file, one row each: ``block, place``
    (their order in the file), ``kind`` (element name), ``id`` (that attribute;
    NULL if absent or no whole number), ``n_children`` and ``line``, the element
    on one line without comments or white space between tags.

    ``path`` may be a folder that holds the one file.  A file that ends inside
    an element is an error, or with ``allow_cut`` gives all elements before that."""
    records = spark.read.option("lineSep", "<").text(path)
    if len(records.inputFiles()) != 1:
        raise ValueError(f"{path} must hold one XML file")
    records = records.select(F.col("_metadata.file_block_start").alias("block"), "value")
    starts, (state, depth, owner) = _in_order(records.mapInArrow(_borders, _BORDERS).collect())
    if (depth or state != CONTENT) and not allow_cut:
        raise ValueError(f"{path} ends inside an element")
    parts = records.mapInArrow(_elements(starts), _PARTS)
    joined = parts.where("not whole").groupBy("owner").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "kind", "id", "n_children", "line"))).alias("p"))
    # The first part has the element's place, name and id; the last one ends it.
    joined = joined.select(F.col("owner").alias("block"), F.col("p")[0]["place"].alias("place"), F.col("p")[0]["kind"].alias("kind"),
                           F.col("p")[0]["id"].alias("id"),
                           F.aggregate("p", F.lit(0).cast("long"), lambda n, x: n + x["n_children"]).alias("n_children"),
                           F.array_join(F.transform("p", lambda x: x["line"]), "").alias("line"))
    if depth > 1:  # the element that the end of the file cuts off
        joined = joined.where(F.col("block") != owner)
    whole = parts.where("whole").select("block", "place", "kind", "id", "n_children", "line")
    return whole.unionByName(joined).withColumn("id", F.col("id").try_cast("bigint"))
