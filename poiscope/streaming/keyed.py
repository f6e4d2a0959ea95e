"""Keyed result tables maintained by streaming aggregations.

A stateful aggregation in update mode emits, per micro-batch, the keys whose
value changed.  Each batch's changes are appended in a partition named after
its batch id, and the table's current state is the row of the latest batch
per key.  A batch that is replayed after a failure recomputes the same
changes from the same committed state and offsets, so appending it again only
adds identical rows: the table ends the same as an uninterrupted run, and
nothing is deleted.

``compact_keyed`` writes the current state as a snapshot folder named after
the last batch it covers; readers then combine the newest snapshot with only
the later batch partitions, so reads stay proportional to the live keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

BATCH_ID = "batch_id"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_keyed_updates(agg: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                        name: str | None = None, compact_every: int | None = None,
                        keys: Sequence[str] = (), snapshot_root: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation, appending each batch's changed keys.

    With ``compact_every`` (and the table's ``keys`` and ``snapshot_root``),
    every that many batches the current state is also written as a snapshot;
    a replayed batch finds its snapshot already there and skips it."""
    if compact_every and not (keys and snapshot_root):
        raise ValueError("compaction needs the table's keys and a snapshot folder")
    schema = agg.schema

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
              .write.mode("append").partitionBy(BATCH_ID).parquet(output))
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_keyed(batch.sparkSession, output, keys, schema, snapshot_root)

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start()


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def snapshots(spark: SparkSession, snapshot_root: str) -> list[int]:
    """Batch ids covered by the snapshots under ``snapshot_root`` (a folder listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(snapshot_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_keyed(spark: SparkSession, output: str, keys: Sequence[str], schema: T.StructType,
               snapshot_root: str | None = None) -> DataFrame:
    """Current state of a keyed table: the latest batch's row per key, starting
    from the newest complete snapshot when ``snapshot_root`` is given."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    changes = read_optional(spark, output, full)
    covered = snapshots(spark, snapshot_root) if snapshot_root else []
    if covered:
        upto = covered[-1]
        snap = spark.read.schema(schema).parquet(f"{snapshot_root.rstrip('/')}/upto={upto}")
        changes = (snap.withColumn(BATCH_ID, F.lit(upto).cast("long"))
                       .unionByName(changes.filter(F.col(BATCH_ID) > F.lit(upto))))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH_ID))
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_keyed(spark: SparkSession, output: str, keys: Sequence[str], schema: T.StructType,
                  snapshot_root: str) -> str | None:
    """Write the current state as ``snapshot_root/upto=<last batch>`` and
    return its path (None when there is nothing newer to compact).  Earlier
    snapshots and change partitions are left in place."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    last = read_optional(spark, output, full).agg(F.max(BATCH_ID)).first()[0]
    covered = snapshots(spark, snapshot_root)
    if last is None or (covered and covered[-1] >= last):
        return None
    state = read_keyed(spark, output, keys, schema, snapshot_root)
    target = f"{snapshot_root.rstrip('/')}/upto={last}"
    state.write.mode("errorifexists").parquet(target)
    return target
