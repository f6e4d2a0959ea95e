"""Streaming sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from poiscope import tables


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream, oldest first, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.  The file source needs a folder as its
    base; a one-character class in the last segment lets it watch a table
    stored as a single file as well as one stored as a folder of parts."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of the dataset at ``root`` read as a stream."""
    path = tables.table_path(root, name)
    return stream_files(spark, exact_glob(path), tables.SCHEMAS[name], "parquet", max_files_per_trigger)
