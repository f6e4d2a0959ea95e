"""Exact duplicates among documents that arrive as a stream.

A streaming aggregation keeps one row of state for each distinct text: its
digest, the largest document id that has it, where that document's content
lies (file and row) and how many rows have it.  The state lives in RocksDB on
the executors' disks, with changelogs in the checkpoint folder, and never
expires: a copy is found however long after the first text it arrives.

Digests alone decide nothing.  A text whose digest was seen before is compared
byte by byte with the content that the state points to; texts that share a
digest but differ become groups of their own.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poiscope.llm.storage import saved
from poiscope.session import work_dir
from poiscope.streaming.sources import exact_glob, stream_files

#: Copies of one text that are compared with it in one task.
COPIES_A_TASK = 2000
#: Batches upload what they changed, not the whole state; no disk is set aside for logs ahead of need.
DISK_BACKED = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.allowFAllocate": "false",
}
_STATE = "digest binary, size long, last struct<doc_id:long,file:string,row:long>"


def normalised(text: str | Column = "text") -> Column:
    """The text with A-Z in lower case and all else unchanged; null is empty."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents with the digest of their text and the place of their row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("text"),
                       F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
                       ).withColumn("digest", digest(F.col("text")))


def start_tracking(docs: DataFrame, output: str, checkpoint: str, digest: Callable[[Column], Column] = sha256,
                   trigger: dict | None = None) -> StreamingQuery:
    """Follow a stream of Parquet documents (``doc_id``, ``text``) and append to
    ``output`` the state of every text that a batch brings.  A restart with the
    same checkpoint goes on where the last run ended.  A replayed batch appends
    the same rows again, which changes nothing."""
    for name, value in DISK_BACKED.items():
        docs.sparkSession.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    state = _located(docs, digest).groupBy("digest").agg(
        F.count(F.lit(1)).alias("size"), F.max(F.struct("doc_id", "file", "row")).alias("last"))
    return (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(output))
            .trigger(**(trigger or {"availableNow": True})).start())


def retained(spark: SparkSession, output: str) -> DataFrame:
    """The latest state of each text: a text's size only grows."""
    found = spark.read.schema(_STATE).parquet(output)
    return found.groupBy("digest").agg(F.max(F.struct("size", "last")).alias("s")).select("digest", "s.size", "s.last")


def duplicates(docs: DataFrame, state: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``,
    a table read from the Parquet files that ``state`` was gathered from.

    Of equal texts the row with the largest doc_id stays; among rows that repeat
    this id, the last one by file and row; ids that are null come before all
    others.  Only texts that occur more than once are shuffled a second time,
    and the copies of a frequent text are compared with it in many tasks."""
    rows = _located(docs, digest)
    once = F.col("size").isNull()
    copied = state.where("size > 1").withColumn("parts", F.ceil(F.col("size") / COPIES_A_TASK))
    placed = saved(rows.join(copied, "digest", "left").select(
        "doc_id", "digest", "size", "last", "parts", F.struct("doc_id", "file", "row").alias("place"),
        F.when(~once, F.col("text")).alias("text")), "copies")
    own = placed.where(once).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                    F.lit(True).alias("kept"), "digest")

    part = F.pmod(F.xxhash64("place"), "parts")
    several = placed.where(~once).withColumn("part", part)
    kept = (placed.where(F.col("place").eqNullSafe(F.col("last")))
            .select("digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    compared = saved(several.join(kept, ["digest", "part"]).withColumn("same", F.col("text") == F.col("kept_text"))
                     .select("doc_id", "digest", "size", "last", "place", "same", F.when(~F.col("same"), F.col("text")).alias("text")),
                     "compared")

    kept_row = F.col("place").eqNullSafe(F.col("last"))
    same = compared.where("same").select("doc_id", F.col("last.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                                         kept_row.alias("kept"), "digest")
    other = compared.where("not same")
    if other.isEmpty():
        return own.unionByName(same)

    # Texts that only share their digest with the one that stays are grouped by their bytes.
    groups = other.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"), F.max("place").alias("top"))
    apart = other.join(groups, ["digest", "text"]).select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("place").eqNullSafe(F.col("top")).alias("kept"), "digest")
    others = groups.groupBy("digest").agg(F.sum("n").alias("others"))
    same = same.join(others, "digest", "left").withColumn(
        "group_size", F.col("group_size") - F.coalesce("others", F.lit(0))).drop("others")
    return own.unionByName(same).unionByName(apart)


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """``duplicates`` of the Parquet table at ``path``, followed as a stream up
    to its present end."""
    folder = work_dir(spark, "exact-duplicates")
    own = spark.newSession()  # the state store is set for this stream alone
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    docs = spark.read.parquet(path)
    start_tracking(stream_files(own, exact_glob(path), docs.schema), f"{folder}/state", f"{folder}/checkpoint").awaitTermination()
    return duplicates(docs, retained(spark, f"{folder}/state"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text but for the case of A-Z."""
    return exact_duplicates(spark, f"{folder}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
