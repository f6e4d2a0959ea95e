"""Cutting each sample to its first n rows in a lexicographic order, exactly,
without gathering a sample, or any one key, into one task.

The cut is found one order column at a time.  Rows are first collapsed into
counts per distinct order tuple.  For the leading column, counts per
distinct value (one row per value, so a value shared by a third of the rows
is still one row) get their cumulative count within the sample; the running
sum is computed inside value ranges cut at approximate quantiles, plus each
range's offset from a small table of range totals.  The value holding the
n-th row splits the sample: smaller values are kept whole, larger ones
dropped, and only rows with exactly that value go on to the next column with
the remaining count.  Rows tied on every order column are interchangeable.
The tuple counts are materialised once and each level applies its cut as a
literal filter, so a level costs one aggregate over the rows still in play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiscope.session import materialize

_LONG_MAX = 2 ** 63 - 1


def _sort_key(df: DataFrame, column: str) -> Column:
    """A numeric key ordering the column ascending with NULL last."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.unix_micros(c), F.lit(_LONG_MAX))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.unix_date(c).cast("long"), F.lit(_LONG_MAX))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.coalesce(c.cast("double"), F.lit(float("inf")))
    return F.coalesce(c.cast("long"), F.lit(_LONG_MAX))


def _cumulative_before(values: DataFrame, group: str, key: str, count: str, ranges: int) -> DataFrame:
    """Add ``_before``: the count of rows with a smaller key in the same group."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted({b for b in values.approxQuantile(key, probs, 0.001) if b is not None})
    if bounds:
        edges = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(edges, lambda e: e <= F.col(key)))
    else:
        bucket = F.lit(0)
    v = values.withColumn("_b", bucket)
    totals = v.groupBy(group, "_b").agg(F.sum(count).alias("_bt"))
    offsets = totals.withColumn(
        "_off", F.sum("_bt").over(Window.partitionBy(group).orderBy("_b")) - F.col("_bt")).drop("_bt")
    running = (Window.partitionBy(group, "_b").orderBy(key)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    j = v.join(offsets, on=[group, "_b"], how="inner")
    return j.withColumn("_before", F.col("_off") + F.sum(count).over(running) - F.col(count)).drop("_b", "_off")


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def first_n_per_group(df: DataFrame, group: str, order: Sequence[str], n: int,
                      ranges: int = 256, weight: str = "_w") -> DataFrame:
    """Distinct ``(group, *order)`` tuples among the ``n`` least rows of each
    group (ascending, NULLs last), with ``weight`` the number of rows kept for
    the tuple.  Only the cut per group (one value and one count) reaches the
    driver at each level."""
    keys = [f"_k{i}" for i in range(len(order))]
    rows = materialize(df.groupBy(group, *order).agg(F.count(F.lit(1)).alias("_c"))
                         .select(group, *order, *[_sort_key(df, c).alias(k) for c, k in zip(order, keys)], "_c"))
    out_cols = [group, *order]
    if n <= 0:
        return rows.limit(0).select(*out_cols, F.lit(0).cast("long").alias(weight))
    g = F.col(group)
    wanted: dict | None = None          # rows still wanted per group at the cut; None before the first level
    current = rows
    parts = []
    for key in keys:
        values = current.groupBy(group, key).agg(F.sum("_c").alias("_vc"))
        need = F.lit(int(n)) if wanted is None else _lookup(g, wanted)
        cum = _cumulative_before(values, group, key, "_vc", ranges)
        found = (cum.filter(F.col("_before") + F.col("_vc") >= need)
                    .groupBy(group).agg(F.min_by(F.struct(key, "_before", "_vc"), F.col(key)).alias("_x")).collect())
        cuts = {r[group]: (r["_x"][key], r["_x"]["_before"], r["_x"]["_vc"]) for r in found}
        # A group whose cut value is wanted in full is finished at this level.
        wanted_now = {k: (n if wanted is None else wanted[k]) for k in cuts}
        done = {k for k, (_, before, vc) in cuts.items() if before + vc == wanted_now[k]}
        keep = [(g == F.lit(k)) & ((F.col(key) <= F.lit(v)) if k in done else (F.col(key) < F.lit(v)))
                for k, (v, _, _) in cuts.items()]
        whole = (~g.isin(list(cuts)) | _any(keep)) if cuts else F.lit(True)
        parts.append(current.filter(whole).select(*out_cols, F.col("_c").alias(weight)))
        open_cuts = {k: c for k, c in cuts.items() if k not in done}
        if not open_cuts:
            wanted = {}
            break
        wanted = {k: wanted_now[k] - before for k, (_, before, _) in open_cuts.items()}
        current = current.filter(_any([(g == F.lit(k)) & (F.col(key) == F.lit(v))
                                       for k, (v, _, _) in open_cuts.items()]))
    if wanted:
        # Rows left at the last level share their whole order tuple: keep the remainder.
        parts.append(current.select(*out_cols, _lookup(g, wanted).cast("long").alias(weight)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col(weight) > 0)


def _lookup(key: Column, mapping: dict) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(int(v))) if expr is None else expr.when(key == F.lit(k), F.lit(int(v)))
    return expr if expr is not None else F.lit(None).cast("long")
