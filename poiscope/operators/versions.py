"""Changes between the successive versions of a key.

A window per key would put all versions of a key in one task, and a key edited
by a bot can hold much of a table.  Versions are dealt by ranges of the whole
sort order instead, so that a frequent key spans several ranges, and the last
version of each range is carried over to the first one of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiscope.session import materialize


def with_previous(rows: DataFrame, key: str, order: Sequence[str], previous: str = "previous") -> DataFrame:
    """Distinct versions (``key`` and the ``order`` columns) that have an earlier
    one of the same key, with that one as the struct ``previous``.

    Versions are ordered by ``order``, ascending, NULL first and NaN last.  Rows
    without a key are left out."""
    every = [key, *order]
    ascending = [F.asc_nulls_first(c) for c in every]
    versions = rows.where(F.col(key).isNotNull()).select(*every).distinct()
    ranged = materialize(versions.repartitionByRange(*ascending).withColumn("_range", F.spark_partition_id()))
    version = F.struct(*every)
    within = Window.partitionBy("_range").orderBy(*ascending)
    # One row for each range: its last version goes to the next range.
    ends = ranged.groupBy("_range").agg(F.max(version).alias("_end"))
    carried = ends.select("_range", F.lag("_end").over(Window.orderBy("_range")).alias("_carried"))
    joined = (ranged.withColumn("_before", F.lag(version).over(within))
              .join(F.broadcast(carried), "_range").withColumn(previous, F.coalesce("_before", "_carried")))
    return joined.where(F.col(f"{previous}.{key}") == F.col(key)).drop("_range", "_before", "_carried")
