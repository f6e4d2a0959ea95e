"""How many pairs of points lie near each other, without listing the pairs.

Points are collapsed to distinct positions with weights and dealt to cells as
wide as two radii, so a task holds one neighbourhood at a time.  There, small
blocks of positions are compared by the boxes around them: blocks that lie whole
within the radius of each other count by their categories' totals, blocks beyond
it count nothing, and only for the rest are distances measured.  What leaves a
task is one number for each pair of categories.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscope.functions.geo import valid_position
from poiscope.functions.shipping import ship_by_value
from poiscope.operators.spatial import CELL, dealt, exploded, with_cell
from poiscope.presets import EARTH_DIAMETER_KM

ship_by_value(__name__)

#: Neighbourhoods with at most so many pairs of positions are measured without blocks.
FEW_PAIRS = 1 << 18
#: Distances measured at once, and rows of small neighbourhoods taken in together.
_AT_ONCE, _ROWS = 1 << 22, 1 << 17
_POSITION = ["category", "lat", "lon", "weight"]


def neighbour_counts(points: DataFrame, radius_km: float, *, category: str = "amenity", keys: Sequence[str] = (),
                     lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``category_a, category_b, n_pairs``: for each unordered pair of categories
    (``category_a`` <= ``category_b``) the unordered pairs of rows, equal on
    ``keys``, that lie closer than ``radius_km``.  Repeated rows each count.
    Rows with invalid coordinates, NULL keys or no category have no neighbours."""
    usable = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in [category, *keys]], valid_position(lat, lon))
    names = [f"_k{i}" for i in range(len(keys))]
    rows = points.where(usable).select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(category).alias("category"),
                                       F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    if keys:  # most keys have a single row, which pairs with nothing
        rows = rows.join(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*names), names)
    positions = rows.groupBy(*names, "category", "lat", "lon").agg(F.count(F.lit(1)).alias("weight"))
    placed = with_cell(positions, radius_km, "lat", "lon", faces=True)
    # Each pair of cells meets once: a position searches its own cell and those after it.
    searching = exploded(placed, radius_km, forward_only=True, home=True).withColumn("side", F.when(F.col("_home"), 1).otherwise(2))
    columns = [*CELL, *names, "side", *_POSITION]
    both = placed.withColumn("side", F.lit(0)).select(*columns).unionByName(searching.select(*columns))
    met = dealt(both, names).sortWithinPartitions(*CELL, *names)
    counted = met.mapInArrow(_counter(radius_km, FEW_PAIRS, len(CELL) + len(names)), "a string, b string, twice long")
    return counted.groupBy(F.least("a", "b").alias("category_a"), F.greatest("a", "b").alias("category_b")).agg(
        (F.sum(F.col("twice").cast("decimal(38,0)")) / 2).cast("bigint").alias("n_pairs")).where("n_pairs > 0")


def _counter(radius_km: float, few: int, n_keys: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= _ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                last = int(_begins(table, n_keys)[-1])
                if last:
                    yield _counts(table.slice(0, last), n_keys, radius_km, few)
                held = table.slice(last).to_batches()
                n = 0 if last else -n  # a crowded neighbourhood is looked through again when it has doubled
        if held:
            yield _counts(pa.Table.from_batches(held).combine_chunks(), n_keys, radius_km, few)
    return run


def _begins(table: pa.Table, n_keys: int) -> np.ndarray:
    """First row of each neighbourhood in a sorted table."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for column in table.columns[:n_keys]:
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, table.num_rows - 1)).to_numpy()
    return np.flatnonzero(new)


def _counts(table: pa.Table, n_keys: int, radius_km: float, few: int) -> pa.RecordBatch:
    """Twice the pairs of rows for each pair of categories in whole neighbourhoods."""
    names = pc.unique(table["category"])
    kind = pc.index_in(table["category"], names).to_numpy()
    side, lat, lon, weight = (table[c].to_numpy() for c in ("side", "lat", "lon", "weight"))
    begins = _begins(table, n_keys)
    searching, found = (np.add.reduceat(x.astype(np.int64), begins) for x in (side > 0, side == 0))
    alone = (searching == 1) & (np.add.reduceat(weight, begins) == 2) & (np.maximum.reduceat(side, begins) == 1)
    total = np.zeros((len(names), len(names)), np.int64)
    for i in np.flatnonzero((searching > 0) & (found > 0) & ~alone):
        here = slice(begins[i], begins[i + 1] if i + 1 < len(begins) else len(side))
        at, w, s = np.column_stack([lat[here], lon[here]]), weight[here], side[here]
        kinds, k = np.unique(kind[here], return_inverse=True)
        share = np.zeros((len(k), len(kinds)))
        # Pairs within a cell are met from both ends, others from one.
        share[np.arange(len(k)), k] = np.where(s == 2, 2 * w, w)
        twice = _near_totals(at[s > 0], at[s == 0], share[s > 0], share[s == 0], radius_km, few)
        twice[np.diag_indices(len(kinds))] -= np.bincount(k[s == 1], w[s == 1], len(kinds))  # a row is not its own neighbour
        total[np.ix_(kinds, kinds)] += np.rint(twice).astype(np.int64)
    a, b = np.nonzero(total)
    return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])], names=["a", "b", "twice"])


def _xyz(at: np.ndarray) -> np.ndarray:
    phi, lmb = np.radians(at).T
    return EARTH_DIAMETER_KM / 2 * np.column_stack([np.cos(phi) * np.cos(lmb), np.cos(phi) * np.sin(lmb), np.sin(phi)])


def _haversine(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = np.radians(p).T, np.radians(q).T
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return EARTH_DIAMETER_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _blocks(xyz: np.ndarray, edge: float) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points by small cubes, and where each cube begins in it."""
    x, y, z = np.floor((xyz - xyz.min(0)) / edge).astype(np.int64).T
    code = (x * (y.max() + 1) + y) * (z.max() + 1) + z
    order = np.argsort(code, kind="stable")
    return order, np.flatnonzero(np.diff(code[order], prepend=-1))


def _near_totals(p: np.ndarray, q: np.ndarray, left: np.ndarray, right: np.ndarray, radius_km: float, few: int) -> np.ndarray:
    """``left.T @ near @ right``, where ``near`` tells for each position of ``p``
    and ``q`` (degrees) whether they are closer than the radius."""
    a, b = _xyz(p), _xyz(q)
    middle = b.mean(0)
    a, b = a - middle, b - middle
    # Chords are compared instead of arcs; between the two limits distances are measured.
    chord = EARTH_DIAMETER_KM * math.sin(min(radius_km / EARTH_DIAMETER_KM, math.pi / 2))
    inside, outside = max(chord * (1 - 1e-9) - 1e-9, 0.0) ** 2, (chord * (1 + 1e-9) + 1e-9) ** 2
    edge = math.inf if len(a) * len(b) <= few else radius_km / min(max(math.sqrt(len(b) / 256), 2), 32)
    (p_order, p_begins), (q_order, q_begins) = _blocks(a, edge), _blocks(b, edge)
    b, q, right = b[q_order], q[q_order], right[q_order]
    low, high = np.minimum.reduceat(b, q_begins), np.maximum.reduceat(b, q_begins)
    sizes, totals = np.diff(q_begins, append=len(b)), np.add.reduceat(right, q_begins)
    squares = (b * b).sum(1)
    out = np.zeros((left.shape[1], right.shape[1]))
    for block in np.split(p_order, p_begins[1:]):
        least, most = a[block].min(0), a[block].max(0)
        gap = (np.maximum(np.maximum(low - most, least - high), 0) ** 2).sum(1)
        whole = (np.maximum(high - least, most - low) ** 2).sum(1) < inside
        out += np.outer(left[block].sum(0), totals[whole].sum(0))
        rest = np.flatnonzero(np.repeat(~whole & (gap <= outside), sizes))
        for start in range(0, len(rest), _AT_ONCE // 64):
            some = rest[start:start + _AT_ONCE // 64]
            step = max(_AT_ONCE // len(some), 1)
            for part in (block[i:i + step] for i in range(0, len(block), step)):
                square = (a[part] ** 2).sum(1)[:, None] + squares[some] - 2 * (a[part] @ b[some].T)
                near = square < inside
                edges = square <= outside
                if np.count_nonzero(edges) != np.count_nonzero(near):
                    i, j = np.nonzero(edges & ~near)
                    near[i, j] = _haversine(p[part[i]], q[some[j]]) < radius_km
                used = np.flatnonzero(left[part].any(0))
                out[used] += (left[part][:, used].T @ near.astype(float)) @ right[some]
    return out
