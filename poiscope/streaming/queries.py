"""The streaming jobs run over a dataset's tables to completion: each query
streams the table from its start with an available-now trigger into a fresh
work folder and returns the job's result as a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiscope import tables
from poiscope.session import work_dir
from poiscope.streaming.sources import stream_table


def _run(spark: SparkSession, purpose: str, start, read, *args) -> DataFrame:
    folder = work_dir(spark, purpose)
    query = start(*args, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return read(spark, f"{folder}/out")
