"""The corpus pipeline: quality rules, line dedup, near-duplicate removal,
benchmark decontamination and the mix of sources, each over all that the stage
before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.llm.decontamination import benchmark_hits
from poiscope.llm.line_dedup import without_repeated_lines
from poiscope.llm.mixing import word_count, words_taken
from poiscope.llm.near_duplicates import near_duplicates
from poiscope.llm.quality_rules import judged
from poiscope.llm.storage import saved


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  The text stays beside its counts, so no join brings it back."""
    found = judged(docs.withColumn("whole_text", F.col("text")), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.where("kept").select(*(F.col("whole_text").alias("text") if c == "text" else c for c in docs.columns))


def new_lines_only(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated lines; one that has no word left was a copy and goes."""
    left = without_repeated_lines(docs)
    left = left.where((F.col("lines_removed") == 0) | (word_count(F.col("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row for each doc_id and text."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix draws from, whole, with the number of words it takes of each."""
    taken = words_taken(docs).where("taken > 0").select(F.col("row").alias("__row"), "size", "source_size", "target", "taken")
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(taken, "__row").drop("__row")


STAGES = [("quality", good_quality), ("lines", new_lines_only), ("near duplicates", one_of_each_group),
          ("benchmarks", without_benchmarks), ("mix", mixed_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a table that the next stage reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
