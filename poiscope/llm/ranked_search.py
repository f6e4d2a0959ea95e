"""Exact ranked search: for each query text, the documents with the highest scores.

A document's score is an inner product of two sparse integer vectors over the
query's terms: how rare each term is, and how much of the document it makes up.
Every task puts its documents into ball trees and searches them best-first.  A
node knows the centre of its documents and their largest distance from it,
which bounds the inner product of any of them; a subtree is skipped when that
bound, rounded up, is below the query's tenth score so far.  Distances count
only the terms of queries that are alike, such as those in one language, so that
documents that share little with them lie close to a centre near zero.  Leaves
are scored in integers.  Tasks emit their best documents for each query, and the best of
those are the result.

Queries pass through the driver in blocks of a bounded number of terms, each
searched over all documents before the next one is read.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiscope.llm import words as W
from poiscope.llm.storage import saved

#: Terms of the queries that are searched at once.
BLOCK_TERMS = 1 << 15
LEAF = 64
#: Groups of queries with radii of their own.
GROUPS = 8
#: Cells of all the centres of one tree.
TREE_CELLS = 1 << 23
_LAST_ID = 1 << 63


def terms_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Hashes of the terms of many texts, with A-Z in lower case: first row, hashes, rows after it, number of rows."""
    for first, data, offsets in W.pieces(texts):
        starts, ends, row = W.spans(data, offsets, W.ALPHANUMERIC)
        yield first, W.hashes(data, starts, ends), row, len(offsets) - 1


def _blocks(items: DataFrame) -> Iterator[dict]:
    """The distinct terms of each item, in groups of about BLOCK_TERMS terms."""
    block, size, last = {}, 0, None
    for item, text in items.where("text is not null").select("item_id", "text").orderBy("item_id").toLocalIterator():
        if size >= BLOCK_TERMS and item != last:
            yield block
            block, size = {}, 0
        found = [h for _, h, _, _ in terms_of(pa.array([text]))]
        block[item] = np.union1d(block.get(item, np.zeros(0, np.uint64)), np.concatenate(found))
        size, last = size + len(block[item]), item
    if block:
        yield block


def _counted(vocabulary: np.ndarray):
    """For each document its number of terms, and how often it holds each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, row, n in terms_of(batch.column(1)):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(n + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
                         for x in (pairs % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(np.bincount(row, minlength=n)), *lists],
                                                 names=["doc_id", "n", "terms", "counts"])
    return run


class _Tree:
    """Documents as rows of a sparse matrix, split in halves down to leaves."""

    def __init__(self, at: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray, groups: np.ndarray) -> None:
        self.at, self.terms, self.values = at, terms, values
        self.scaled = values * scale[terms]
        self.square = self._sums(self.scaled ** 2, np.arange(len(at) - 1))
        self.width, self.groups = len(scale), groups
        self.centres, self.radii, self.rows, self.children = [], [], [], []
        self._split(np.arange(len(at) - 1))

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cells of some rows, and where each row begins in them."""
        sizes = self.at[rows + 1] - self.at[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.at[rows] - begins, sizes) + np.arange(sizes.sum()), begins

    def _sums(self, cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.add.reduceat(cells, self.cells(rows)[1]) if len(cells) else np.zeros(len(rows))

    def _split(self, rows: np.ndarray) -> int:
        cells, begins = self.cells(rows)
        terms, scaled = self.terms[cells], self.scaled[cells]
        centre = np.bincount(terms, scaled, self.width) / len(rows)

        def distances(point: np.ndarray) -> np.ndarray:
            return np.maximum(self.square[rows] - 2 * np.add.reduceat(scaled * point[terms], begins) + point @ point, 0)

        away = distances(centre)
        node = len(self.rows)
        self.centres.append(centre)
        # Squared distances within the terms of each group, with room for all rounding.
        parts, own = scaled * (scaled - 2 * centre[terms]), centre ** 2
        slack = 1e-10 * (self.square[rows].max() + own.sum())
        self.radii.append([math.sqrt(max(np.add.reduceat(parts * g[terms], begins).max() + own @ g, 0) + slack) for g in self.groups])
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > LEAF:
            ends = []
            for _ in range(2):
                one, far = np.zeros(self.width), int(away.argmax())
                own = slice(begins[far], begins[far + 1] if far + 1 < len(rows) else None)
                one[terms[own]] = scaled[own]
                away = distances(one)
                ends.append(away)
            order = np.argsort(ends[0] - ends[1], kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._split(rows[order[:half]]), self._split(rows[order[half:]]))
        return node


def _alike(queries: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of queries that share terms, by k-means on their directions: the
    group of each query, and for each group 1 at the terms of its queries."""
    flat, sizes = np.concatenate([t for t, _ in queries]), np.array([len(t) for t, _ in queries])
    begins, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(queries)), sizes)

    def likeness(centre: np.ndarray) -> np.ndarray:
        return np.add.reduceat(centre[flat], begins) / np.sqrt(sizes * max(centre @ centre, 1e-9))

    centres, nearest = [], np.full(len(queries), -1.0)
    for _ in range(min(GROUPS, len(queries))):  # each first centre is the query least like those before
        centres.append(np.bincount(queries[nearest.argmin()][0], minlength=width).astype(float))
        nearest = np.maximum(nearest, likeness(centres[-1]))
    for _ in range(8):
        own = np.argmax([likeness(c) for c in centres], axis=0)
        centres = [np.bincount(flat[own[row] == g], minlength=width) / max(1, (own == g).sum()) for g in range(len(centres))]
    return own, np.array([c > 0 for c in centres]).astype(float)


def _searched(queries: list[tuple[np.ndarray, np.ndarray]], width: int, n_docs: int, n_terms: int, top: int):
    """The ``top`` best documents of a task for each query (positions of its terms, their weights)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(width, np.int64)
        for terms, weights in queries:
            weight[terms] = weights
        scale = np.sqrt(weight)
        flat = np.concatenate([t for t, _ in queries])
        begins = np.cumsum([0] + [len(t) for t, _ in queries])[:-1]
        # Scaled so that rare terms count more in distances; the product with a scaled document is the same.
        points = scale[flat]
        norms = np.sqrt(np.add.reduceat(points ** 2, begins))
        group, groups = _alike(queries, width)
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        size = max(LEAF, TREE_CELLS // width * LEAF // 4)

        def search(tree: _Tree, ids: list[int]) -> None:
            bounds = np.array([np.add.reduceat(c[flat] * points, begins) + np.array(r)[group] * norms
                               for c, r in zip(tree.centres, tree.radii)])
            bounds = bounds * (1 + 1e-9) + 1
            own = np.zeros(width, np.int64)
            for q, (terms, weights) in enumerate(queries):
                own[terms] = weights
                found, above = best[q], bounds[:, q].tolist()
                open_nodes = [(-above[0], 0)]
                while open_nodes:
                    bound, node = heapq.heappop(open_nodes)
                    if len(found) == top and -bound < found[0][0]:
                        break
                    if tree.children[node]:
                        for child in tree.children[node]:
                            heapq.heappush(open_nodes, (-above[child], child))
                        continue
                    rows = tree.rows[node]
                    cells, starts = tree.cells(rows)
                    scores = np.add.reduceat(tree.values[cells] * own[tree.terms[cells]], starts)
                    least = found[0][0] if len(found) == top else 1
                    for k in np.flatnonzero(scores >= least):
                        entry = (int(scores[k]), -ids[rows[k]])
                        if len(found) < top:
                            heapq.heappush(found, entry)
                        elif entry > found[0]:
                            heapq.heapreplace(found, entry)
                own[terms] = 0

        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                at = np.concatenate(([0], np.cumsum(part.column(2).value_lengths().to_numpy(zero_copy_only=False))))
                length = 10 + 90 * part.column(1).to_numpy().astype(np.int64) * n_docs // n_terms
                values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(at)))
                search(_Tree(at, terms, values, scale, groups), [_LAST_ID if i is None else i for i in part.column(0).to_pylist()])
        rows = [(q, None if i == -_LAST_ID else -i, s) for q, found in enumerate(best) for s, i in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.int32(), pa.int64(), pa.int64()))],
                                         names=["query", "doc_id", "score"])
    return run


def ranked(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of ``docs``
    (``doc_id``, ``text``) for each item of ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, compared
    with A-Z in lower case.  Rarity of a term: floor(1000 ln((2 N + 2) / (2 df + 1))),
    N documents having terms and df this one.  Its share in a document:
    10^9 tf div (1000 tf + 8 m), m = 10 + 90 n N div L, for tf occurrences among n
    terms, L being all terms of all documents.  Equal scores rank by doc_id, a null
    one last.  Documents that share no term with an item are not listed.  Rows that
    repeat an item_id are one item with the terms of all; null texts have none.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for block in _blocks(items):
        vocabulary = np.unique(np.concatenate(list(block.values())))
        if not len(vocabulary):
            continue
        counted = saved(docs.mapInArrow(_counted(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"), "terms")
        n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        names, queries = [], []
        for item, hashes in block.items():
            terms = np.array([t for t in np.searchsorted(vocabulary, hashes).tolist() if t in held], np.int64)
            if len(terms):
                names.append(item)
                queries.append((terms, np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                                                 for t in terms.tolist()], np.int64)))
        if queries:
            best = counted.where(F.size("terms") > 0).mapInArrow(
                _searched(queries, len(vocabulary), n_docs, n_terms, top), "query int, doc_id long, score long")
            ids = spark.createDataFrame(list(enumerate(names)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
            found.append(saved(best.join(F.broadcast(ids), "query").drop("query"), "ranked"))
    if not found:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
