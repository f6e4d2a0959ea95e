"""Euclidean k-means on point coordinates.

MLlib's ``KMeans`` (k-means|| initialisation, fixed seed) gives the starting
centres.  Lloyd steps then run as ordinary DataFrame aggregates until the
centres stop moving, so the result is a true fixed point: every row is
assigned to a nearest centre and every centre is the mean of its rows.  Each
step is one pass with a map-side partial average; only the k centres reach
the driver.  Empty clusters are dropped and clusters are numbered by
ascending centre coordinates, so labels do not depend on initialisation
order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Clustering:
    """Rows with their cluster and centre, and one row per cluster with its
    centre and size.  Clusters are numbered from 0 by ascending centre
    coordinates, in the order the features were given."""
    assignments: DataFrame
    centres: DataFrame


def nearest_centre(features: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to
    the lower index."""
    cands = []
    for i, c in enumerate(centres):
        d = sum(((f - F.lit(float(v))) * (f - F.lit(float(v))) for f, v in zip(features, c)), F.lit(0.0))
        cands.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands))["i"]


def _close(a: Sequence[Sequence[float]], b: Sequence[Sequence[float]], rel: float = 1e-12) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a), sorted(b)):
        for u, v in zip(x, y):
            if abs(u - v) > rel * max(1.0, abs(u), abs(v)):
                return False
    return True


def _lloyd_step(df: DataFrame, feats: Sequence[str], centres: list[tuple[float, ...]]):
    assign = nearest_centre([F.col(f) for f in feats], centres)
    rows = (df.groupBy(assign.alias("_k"))
              .agg(*[F.avg(f).alias(f) for f in feats], F.count(F.lit(1)).alias("_n"))
              .collect())
    rows.sort(key=lambda r: r["_k"])
    return [tuple(float(r[f]) for f in feats) for r in rows]


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 42, max_iter: int = 100) -> list[tuple[float, ...]]:
    """Centres of a k-means fixed point of the rows' ``features`` (empty list
    for no rows).  Rows with a NULL feature are ignored.  ``max_iter`` bounds the
    first fit only; Lloyd steps follow until no centre moves."""
    feats = list(features)
    pts = df.select(*feats).dropna()
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pts.isEmpty():
            return []
        vec = VectorAssembler(inputCols=feats, outputCol="_features").transform(pts)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features",
                       predictionCol="_pred").fit(vec)
        centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        while True:
            new = _lloyd_step(pts, feats, centres)
            if _close(new, centres):
                return new
            centres = new
    finally:
        pts.unpersist()


def ordered_centres(centres: list[tuple[float, ...]], order_index: Sequence[int]) -> list[tuple[float, ...]]:
    """Centres sorted by the given coordinate indexes."""
    return sorted(centres, key=lambda c: tuple(c[i] for i in order_index))


def label_rows(df: DataFrame, features: Sequence[str], centres: list[tuple[float, ...]],
               cluster_col: str = "cluster") -> DataFrame:
    """Add the index of the nearest centre to every row."""
    return df.withColumn(cluster_col, nearest_centre([F.col(f) for f in features], centres).cast("int"))


def cluster_points(df: DataFrame, k: int, features: Sequence[str] = ("lat", "lon"), scale: bool = False,
                   seed: int = 42, cluster_col: str = "cluster",
                   centre_cols: Sequence[str] = ("center_lat", "center_lon")) -> Clustering:
    """k-means fixed point of the rows on ``features``; with ``scale`` each
    feature is first rescaled to [0, 1] over the rows (0.5 when constant).

    Centres are reported in the original units as the mean of each cluster's
    rows, which is exact for the affine rescaling.  The input is materialised
    once so the fit and the labelling read it instead of the source.
    """
    from poiscope.session import materialize

    spark = df.sparkSession
    feats = list(features)
    rows = materialize(df)
    fit_cols = feats
    if scale:
        aggs = []
        for f in feats:
            aggs += [F.min(f).alias(f"{f}_lo"), F.max(f).alias(f"{f}_hi")]
        rng = rows.agg(*aggs).first()
        scaled = []
        for f in feats:
            lo, hi = rng[f"{f}_lo"], rng[f"{f}_hi"]
            if lo is None:
                expr = F.lit(None).cast("double")
            elif hi == lo:
                expr = F.lit(0.5)
            else:
                expr = (F.col(f) - F.lit(lo)) / F.lit(hi - lo)
            scaled.append(expr.alias(f"_s_{f}"))
        rows = rows.select("*", *scaled)
        fit_cols = [f"_s_{f}" for f in feats]
    centres = kmeans(rows, fit_cols, k, seed)
    out_schema = f"{cluster_col} int, " + ", ".join(f"{c} double" for c in centre_cols) + ", n_points bigint"
    if not centres:
        empty = rows.limit(0).select(*df.columns, F.lit(None).cast("int").alias(cluster_col),
                                     *[F.lit(None).cast("double").alias(c) for c in centre_cols])
        return Clustering(empty, spark.createDataFrame([], out_schema))
    present = F.lit(True)
    for c in fit_cols:
        present = present & F.col(c).isNotNull()
    valid = rows.filter(present)
    labelled = label_rows(valid, fit_cols, centres, "_k")
    sizes = labelled.groupBy("_k").agg(*[F.avg(f).alias(c) for f, c in zip(feats, centre_cols)],
                                       F.count(F.lit(1)).alias("n_points"))
    # At most k rows: numbering them with a global window is cheap.
    order = Window.orderBy(*centre_cols)
    sizes = sizes.withColumn(cluster_col, (F.row_number().over(order) - 1).cast("int"))
    assignments = (labelled.join(sizes.select("_k", cluster_col, *centre_cols), on="_k")
                           .select(*df.columns, cluster_col, *centre_cols))
    return Clustering(assignments, sizes.select(cluster_col, *centre_cols, "n_points"))
