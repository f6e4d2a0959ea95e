"""Text expressions on names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(name="name") -> Column:
    """Replace each ASCII hyphen with one space; nothing else changes."""
    return F.translate(_col(name), "-", " ")


def name_key(name="name") -> Column:
    """Case-folded name used to match names across sources: lower-case, untrimmed."""
    return F.lower(_col(name))
