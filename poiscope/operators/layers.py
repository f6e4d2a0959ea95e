"""Labelled point layers for maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_layers(layers: Mapping[str, DataFrame], columns: Sequence[str] = ("lat", "lon"),
                 label: str = "layer") -> DataFrame:
    """Union of labelled point sets as ``(label, *columns)``; rows keep their multiplicity."""
    frames = [df.select(F.lit(name).alias(label), *columns) for name, df in layers.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
