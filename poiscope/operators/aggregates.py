"""Grouped counts, top-k, per-key survivors and density grids.

All aggregates here are decomposable (count, sum, min_by, max_by), so Spark
combines them map-side before the shuffle; a key that holds a large share of
the rows costs one partial row per task, not a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscope.functions.calendar import utc_day, utc_month_start
from poiscope.functions.geo import grid_cell


def category_counts(df: DataFrame, category: str = "amenity", counted: str = "lat") -> DataFrame:
    """Rows per category counting non-NULL ``counted`` values; a category whose
    values are all NULL appears with 0."""
    return df.groupBy(category).agg(F.count(counted).alias("count"))


def top_categories(counts: DataFrame, n: int = 100, category: str = "amenity") -> DataFrame:
    """The ``n`` largest counts, ties by category in code-point order, ranked
    from 1.  ``limit`` after ``orderBy`` plans as a per-partition top-k, so only
    ``n`` rows per task reach the final merge; the rank window then sees at
    most ``n`` rows."""
    top = counts.orderBy(F.desc("count"), F.asc(category)).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc(category))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def period_counts(df: DataFrame, period: str, keys: Sequence[str] = (), ts: str = "timestamp",
                  above: int | None = None, counted: str | None = None) -> DataFrame:
    """Rows per UTC calendar ``month`` (text yyyy-MM) or ``day`` (date) and keys.
    NULL times count nowhere.  ``above`` keeps periods with a count strictly
    above it; empty periods are absent."""
    rows = df.filter(F.col(ts).isNotNull())
    if period == "month":
        grouped = rows.groupBy(*keys, utc_month_start(ts).alias("_period"))
        label: Column = F.date_format("_period", "yyyy-MM").alias("month")
    elif period == "day":
        grouped = rows.groupBy(*keys, utc_day(ts).alias("_period"))
        label = F.col("_period").alias("day")
    else:
        raise ValueError(f"unknown period {period!r}")
    cnt = F.count(counted) if counted else F.count(F.lit(1))
    out = grouped.agg(cnt.alias("count")).select(*keys, label, "count", "_period")
    if above is not None:
        out = out.filter(F.col("count") > F.lit(above))
    return out


def group_means(df: DataFrame, group: str, value: str) -> DataFrame:
    """Mean and number of non-NULL, non-NaN ``value`` per group."""
    v = F.when(F.col(value).isNotNull() & ~F.isnan(value), F.col(value))
    return df.groupBy(group).agg(F.avg(v).alias("mean"), F.count(v).alias("n"))


def rank_by_score(df: DataFrame, score: str = "score", key: str = "node_id") -> DataFrame:
    """All rows, best score first, ties by ``key``: a range-partitioned sort."""
    return df.orderBy(F.desc(score), F.asc(key))


def grid_density(df: DataFrame, cell_deg: float, by: Sequence[str] = ()) -> DataFrame:
    """Points per grid cell (floor of degrees / cell size) and grouping keys."""
    return (df.groupBy(*by, grid_cell("lat", cell_deg).alias("cell_lat"), grid_cell("lon", cell_deg).alias("cell_lon"))
              .agg(F.count(F.lit(1)).alias("n")))


def nulls_last(c: Column) -> list[Column]:
    """Ordering terms that put NULL after every value when sorted ascending."""
    return [c.isNull(), c]


def nulls_first(c: Column) -> list[Column]:
    """Ordering terms that put NULL before every value when sorted ascending."""
    return [c.isNotNull(), c]


def survivor(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str],
             keep: str = "min") -> DataFrame:
    """One row per key: the row whose ``order`` tuple is least (``keep='min'``)
    or greatest (``'max'``).  Rows tied on the whole order are assumed equal in
    ``columns``.  Uses ``min_by``/``max_by`` aggregates, which combine
    partially before the shuffle, so a key holding a third of all rows is not
    gathered into one sort."""
    row = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    pick = F.min_by(row, ordering) if keep == "min" else F.max_by(row, ordering)
    return df.groupBy(*keys).agg(pick.alias("_r")).select("_r.*")
