"""Schema validation of amenity rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation rules in the order they are checked; a row is reported under the
# first rule it breaks.
AMENITY_RULES = ["null_position", "nan_position", "out_of_range", "null_timestamp", "null_tags"]


def amenity_violation(lat: str = "lat", lon: str = "lon", ts: str = "timestamp", tags: str = "tags") -> Column:
    """Code of the first rule the row breaks, or NULL for a valid row."""
    la, lo = F.col(lat), F.col(lon)
    return (F.when(la.isNull() | lo.isNull(), F.lit("null_position"))
             .when(F.isnan(la) | F.isnan(lo), F.lit("nan_position"))
             .when((la < -90) | (la > 90) | (lo < -180) | (lo > 180), F.lit("out_of_range"))
             .when(F.col(ts).isNull(), F.lit("null_timestamp"))
             .when(F.col(tags).isNull(), F.lit("null_tags")))
