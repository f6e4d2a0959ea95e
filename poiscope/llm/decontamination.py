"""Benchmark passages in documents, by Wu-Manber multi-pattern search.

Texts become lower-case words with one space around each.  Every window of
consecutive benchmark words is a pattern.  A table gives for each hash of an
8-byte block how far the search may jump without passing a pattern's end; where
it may not jump, the block's bucket holds the few patterns to compare.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from poiscope.llm import words as W

BLOCK, TABLE_BITS = 8, 20
#: Bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 4 << 20
_PLAIN = bytes(int(W.LOWER[b]) if W.ALPHANUMERIC[b] else 32 for b in range(256))


def plain(text: bytes) -> bytes:
    """Lower-case words, each between two single spaces."""
    words = text.translate(_PLAIN).split()
    return b" %b " % b" ".join(words) if words else b" "


def _blocks(data: bytes) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    return np.ndarray((max(0, len(data) - BLOCK + 1),), "<u8", data, strides=(1,))


def _cells(blocks: np.ndarray) -> np.ndarray:
    return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class Patterns:
    """Shift table and buckets for patterns that are at least BLOCK bytes long."""

    def __init__(self, patterns: dict[bytes, set[str]]):
        self.owners, self.length = patterns, min(map(len, patterns))
        self.shift = np.full(1 << TABLE_BITS, self.length - BLOCK + 1, np.uint8 if self.length < 256 else np.int32)
        self.buckets = defaultdict(list)
        for p in patterns:
            cells = _cells(_blocks(p[:self.length]))
            np.minimum.at(self.shift, cells, np.arange(self.length - BLOCK, -1, -1).astype(self.shift.dtype))
            self.buckets[int(cells[-1])].append(p)

    def search(self, data: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence: where it starts, and the pattern.  Stretches of the data are searched side by side."""
        blocks, at = _blocks(data), np.arange(self.length, len(data) + 1, 1024)
        stop = np.minimum(at + 1024, len(data) + 1)
        while len(at):
            cells = _cells(blocks[at - BLOCK])
            jump = self.shift[cells]
            for end, cell in zip(at[jump == 0].tolist(), cells[jump == 0].tolist()):
                for p in self.buckets[cell]:
                    if data.startswith(p, end - self.length):
                        yield end - self.length, p
            at = at + np.maximum(jump, 1)
            live = at < stop
            at, stop = at[live], stop[live]


def pattern_sets(items: list[tuple[str, str]], window: int) -> list[Patterns]:
    """Windows of all items, whole ones apart from items that are shorter, so that these don't shorten every jump."""
    whole, short = defaultdict(set), defaultdict(set)
    for item, text in items:
        words = plain((text or "").encode()).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            p = b" %b " % b" ".join(words[i:i + window])
            (whole if len(words) >= window else short)[p].add(item)
    tiny = {p: short.pop(p) for p in list(short) if len(p) < BLOCK}
    return [*(Patterns(x) for x in (whole, short) if x), *([tiny] if tiny else [])]


def _occurrences(sets: list, data: bytes) -> Iterator[tuple[int, bytes, set[str]]]:
    for x in sets:
        if isinstance(x, Patterns):
            yield from ((at, p, x.owners[p]) for at, p in x.search(data))
        else:
            for p, owners in x.items():
                at = data.find(p)
                while at >= 0:
                    yield at, p, owners
                    at = data.find(p, at + 1)


def _search(shared, text_at: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = pattern_sets(shared.value, window)
        for batch in batches:
            counts, hits, found = [], [], []
            for _, data, offsets in W.pieces(batch.column(text_at)):
                raw = data.tobytes()
                texts = [plain(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                joined, starts = b"\n".join(texts), np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
                spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                before = np.searchsorted(spaces, starts)
                own_hits, own_items = defaultdict(set), defaultdict(set)
                for at, p, owners in _occurrences(sets, joined):
                    row = int(np.searchsorted(starts, at, "right")) - 1
                    word = int(np.searchsorted(spaces, at) - before[row])
                    own_hits[row].update(range(word, word + p.count(b" ") - 1))
                    own_items[row] |= owners
                counts += [t.count(b" ") - 1 for t in texts]
                hits += [sorted(own_hits.get(i, ())) for i in range(len(texts))]
                found += [sorted(own_items.get(i, ())) for i in range(len(texts))]
            new = [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "__words", "__hits", "__items"])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (places of words inside any occurrence
    of a benchmark window) and ``items`` (item_ids with such windows, sorted as strings).

    Words are runs of ASCII letters, digits and characters beyond ASCII.  An item of
    fewer than ``window`` words, but not none, is one window.  Null texts have no words.
    A large benchmark is searched for in several passes of bounded size."""
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    names = docs.columns
    out = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                      F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        shared = spark.sparkContext.broadcast([(r["item"] or "", r["text"]) for r in part])
        schema = StructType([*out.schema.fields]).add("__words", "long").add("__hits", ArrayType(IntegerType())).add("__items", ArrayType(StringType()))
        out = out.mapInArrow(_search(shared, names.index("text"), window), schema).select(
            *(F.col(f"`{c}`") for c in names), F.col("__words").alias("n_words"),
            F.array_union("hit_words", "__hits").alias("hit_words"), F.array_sort(F.array_union("items", "__items")).alias("items"))
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it lies in benchmark passages, and a digest of the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
