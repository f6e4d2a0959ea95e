"""Histograms of several samples on shared equal-width bins.

Bins span the least and greatest value of all samples together (widened by
0.5 each way when they are equal), half-open except the last.  A value's bin
is the number of inner edges ``lo + i * ((hi - lo) / bins)`` at or below it,
the same rule as NumPy's ``histogram``.  The range is a one-row aggregate;
the counting is a grouped count on Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("bin_lo", T.DoubleType()),
    T.StructField("bin_hi", T.DoubleType()),
    T.StructField("count", T.LongType()),
])


def bin_edges(lo: float, hi: float, bins: int) -> list[float]:
    """The ``bins + 1`` edges over [lo, hi], widened by 0.5 each way for a constant sample."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    return [lo] + [lo + i * step for i in range(1, bins)] + [hi]


def shared_histogram(df: DataFrame, value: str, group: str, groups: Sequence[str], bins: int = 10,
                     weight: str | None = None) -> DataFrame:
    """``(grp, bin, bin_lo, bin_hi, count)`` for every listed group and bin,
    empty bins counting 0; no rows when there are no values.  ``weight``
    names an optional multiplicity column."""
    spark = df.sparkSession
    rows = df.filter(F.col(value).isNotNull() & ~F.isnan(value) & F.col(group).isin(list(groups)))
    stats = rows.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    edges = bin_edges(float(stats["lo"]), float(stats["hi"]), bins)
    v = F.col(value)
    bin_expr = sum((F.when(v >= F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in edges[1:-1]), F.lit(0))
    w = F.col(weight) if weight else F.lit(1)
    counts = (rows.groupBy(F.col(group).alias("grp"), bin_expr.cast("int").alias("bin"))
                  .agg(F.sum(w).cast("bigint").alias("_n")))
    grid = spark.createDataFrame(
        [(g, i, edges[i], edges[i + 1]) for g in groups for i in range(bins)],
        "grp string, bin int, bin_lo double, bin_hi double")
    return (grid.join(counts, on=["grp", "bin"], how="left")
                .select("grp", "bin", "bin_lo", "bin_hi", F.coalesce("_n", F.lit(0)).cast("bigint").alias("count")))
