"""Mixing sources to target weights along a low-discrepancy schedule.

Slot i of the mix has the golden-ratio point frac(i * phi), which falls into the
share of one source; the sources' slots so alternate as evenly as their shares
allow.  A source's documents lie in a shuffled order, cut into blocks of equal
word counts, and its r-th slot takes its r-th block, starting over after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiscope.llm.storage import saved

PHI = 0.6180339887498949
#: Rows that one window orders, about, when running totals are built part by part.
PART_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    plain = F.trim(F.translate(text, "\t\n\x0b\f\r", "     "))
    return F.when(F.coalesce(F.length(plain), F.lit(0)) == 0, F.lit(0)).otherwise(F.size(F.split(plain, " +"))).cast("long")


def target_sizes(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150, most: int = 2) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share
    ``percent`` of the summed sizes.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight until none is above."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = F.col("source_size") * F.lit(most).cast("double")
    ranked = sources.withColumn("weight", weight.cast("double")).withColumn("ratio", full / F.col("weight"))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    below, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (everything * (percent / 100) - F.coalesce(F.sum(full).over(below), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level).withColumn("open", F.col("ratio") > F.col("level"))
    common = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("common", common).select(
        "source", "source_size", F.when(F.col("open"), F.col("weight") * F.col("common")).otherwise(full).alias("target"))


def running_total(df: DataFrame, part: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of the same ``source`` before
    each row.  ``part`` is a long column that rises with ``order``: totals of the
    parts come first, so a source of any size is ordered in many tasks."""
    parts = df.groupBy("source", part).agg(F.sum(value).alias("__size"))
    before = Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("__source"), F.col(part).alias("__part"),
                         F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("source", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(parts, F.col("source").eqNullSafe(F.col("__source")) & (F.col(part) == F.col("__part")))
            .withColumn(name, F.col("__before") + F.col("__within")).drop("__source", "__part", "__before", "__within"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150, most: int = 2,
        block: int = 1024, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The documents with their place, and the mix.

    The first table has ``doc_id, row`` (a hash of id and text), ``source, size,
    source_size, target, start`` (the document's first word in its source's shuffled
    order).  The second has ``slot, source, row, start, skip, words``: slot by slot,
    which words of which document come.  A source's slots end with its target, to
    the word; slots that rounding leaves missing follow at the end.  Texts without
    words are in the first table only.  Equal input gives an equal mix; rows that
    repeat an id and text are told apart by ``start``.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row"))
    rows = saved(rows.withColumn("key", F.xxhash64("row", F.lit(seed))), "sizes")
    count = rows.count()
    bits = max(1, (count // PART_ROWS).bit_length())
    targets = saved(target_sizes(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, percent, most), "targets")
    goal = targets.select(F.col("source").alias("s"), "source_size", "target", F.floor("target").alias("goal"))
    rows = running_total(rows.withColumn("part", F.shiftrightunsigned("key", 64 - bits)), "part",
                         [F.shiftrightunsigned("key", 1), F.col("key"), F.col("doc_id"), F.col("size")], F.col("size"), "start")
    placed = saved(rows.join(goal, F.col("source").eqNullSafe(F.col("s")))
                   .select("doc_id", "row", "source", "size", "source_size", "target", "goal", "start"), "placed")

    # Shares of the unit interval, and the cells of it that each share touches: a point meets its source by an equi-join.
    total = float(targets.agg(F.sum("target")).first()[0] or 0)
    n_slots, cells = int(total // block) + 1, 1 << 12
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    shares = (targets.where("target >= 1").withColumn("high", F.sum("target").over(upto) / F.lit(total or 1.0))
              .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells)))))
    point = F.col("slot") * F.lit(PHI) - F.floor(F.col("slot") * F.lit(PHI))
    slots = (docs.sparkSession.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * cells)).join(shares, "cell")
             .where("point >= low and point < high").select("slot", "source"))
    slots = running_total(slots.withColumn("part", F.floor(F.col("slot") / PART_ROWS)), "part", [F.col("slot")], F.lit(1), "rank")
    slots = saved(slots.select("slot", "source", "rank"), "slots")
    had = slots.groupBy(F.col("source").alias("h")).agg(F.count("*").alias("had"))
    needed = F.ceil(F.col("goal") / block)
    missing = (goal.join(had, F.col("s").eqNullSafe(F.col("h")), "left").withColumn("had", F.coalesce("had", F.lit(0)))
               .where(needed > F.col("had")).select(F.col("s").alias("source"), F.explode(F.sequence("had", needed - 1)).alias("rank")))
    slots = slots.unionByName(missing.select(F.lit(n_slots).cast("long").alias("slot"), "source", "rank"))

    # A document's words lie at start, start + source_size, ... of the source's endless text; those below the goal are taken.
    turns = placed.where("size > 0").withColumn("at", F.explode(F.sequence(
        F.col("start"), F.col("start") + F.col("source_size") * (most - 1), F.col("source_size")))).where("at < goal")
    turns = turns.withColumn("end", F.least(F.col("at") + F.col("size"), F.col("goal")))
    blocks = turns.withColumn("rank", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block))))
    first, last = F.greatest("at", F.col("rank") * block), F.least("end", (F.col("rank") + 1) * block)
    blocks = blocks.select(F.col("source").alias("s"), F.col("rank").alias("r"), "row", "start",
                           (first - F.col("at")).alias("skip"), (last - first).alias("words"))
    taken = (slots.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") == F.col("r")))
             .select("slot", "source", "row", "start", "skip", "words"))
    return placed.drop("goal"), taken


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, row, size, source_size, target, taken``: how many words of each document the mix takes."""
    placed, taken = mix(docs, **options)
    sums = taken.groupBy("source", "row", "start").agg(F.sum("words").alias("taken")).select(
        F.col("source").alias("s"), F.col("row").alias("r"), F.col("start").alias("at"), "taken")
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("row") == F.col("r")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    return placed.join(sums, same, "left").select(
        "doc_id", "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each."""
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet")).drop("row")
