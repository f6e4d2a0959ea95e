"""Polynomial trends of period counts.

A trend is fitted per group on that group's aggregated series (one point per
calendar month), so each grouped-map call holds at most one point per period
regardless of how many rows were counted.  x is mapped affinely to [-1, 1]
before fitting: least-squares fitted values do not depend on that rescaling,
and raw epoch seconds to the fourth power would make the normal equations
hopelessly ill-conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiscope.functions.shipping import ship_by_value

ship_by_value(__name__)


def fit_polynomial(x: np.ndarray, y: np.ndarray, degree: int) -> np.ndarray | None:
    """Least-squares fitted values of a polynomial of ``degree`` plus
    intercept, or None when there are fewer than ``degree + 1`` distinct x."""
    x = np.asarray(x, dtype="float64")
    y = np.asarray(y, dtype="float64")
    if len(np.unique(x)) < degree + 1:
        return None
    lo, hi = x.min(), x.max()
    z = (2.0 * (x - lo) / (hi - lo)) - 1.0
    basis = np.vander(z, degree + 1, increasing=True)
    coef, *_ = np.linalg.lstsq(basis, y, rcond=None)
    return basis @ coef


def fit_trends(points: DataFrame, keys: Sequence[str], x: str, y: str, degree: int = 4,
               fitted: str = "fitted") -> DataFrame:
    """Add ``fitted`` to each point: the value of the group's least-squares
    polynomial in ``x`` (NULL for groups with too few distinct x)."""
    keys = list(keys)
    data = points if keys else points.withColumn("_all", F.lit(0))
    group_keys = keys or ["_all"]
    out_schema = T.StructType(list(data.schema.fields) + [T.StructField(fitted, T.DoubleType())])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        values = fit_polynomial(pdf[x].to_numpy(), pdf[y].to_numpy(), degree)
        pdf = pdf.copy()
        pdf[fitted] = values if values is not None else np.nan
        if values is None:
            pdf[fitted] = pd.Series([None] * len(pdf), dtype="object")
        return pdf

    result = data.groupBy(*group_keys).applyInPandas(per_group, out_schema)
    return result if keys else result.drop("_all")
