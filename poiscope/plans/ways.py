"""Amenities that the map draws as outlines, such as car parks: ways whose corner
nodes hold the position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.functions.xml import RAW_WAY, amenity_fields, element_name, has_tag
from poiscope.schema import RECORD_COLUMNS
from poiscope.session import materialize
from poiscope.sources.writers import write_jsonl, write_parquet
from poiscope.sources.xml_lines import classify_lines, keep_parsed

WAY_COLUMNS = ["way_id", *RECORD_COLUMNS[1:], "n_nodes"]


def node_positions(lines: DataFrame) -> DataFrame:
    """``ref, lat, lon`` of every node line with a finite position: the last edited
    one where an id occurs more than once."""
    nodes = keep_parsed(classify_lines(lines.where(element_name("line") == "node")), F.col("kind") == "node")
    at = nodes.select(*amenity_fields("_x", "_tags")).select("node_id", "timestamp", "lat", "lon")
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")) & F.col("node_id").isNotNull()
    return at.where(finite).groupBy(F.col("node_id").alias("ref")).agg(F.max(F.struct("timestamp", "lat", "lon")).alias("_p")).select("ref", "_p.lat", "_p.lon")


def way_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(amenity records of ways, quarantine) from map lines.

    Records: one for each well-formed way line with a tag keyed exactly
    ``amenity``, placed at the plain mean of its distinct nodes, as a closed
    outline names its first node twice.  Quarantine: amenity ways none of whose
    nodes is known (``missing_nodes``) or without a valid time
    (``missing_timestamp``), with their line."""
    ways = keep_parsed(classify_lines(lines.where(element_name("line") == "way"), schema=RAW_WAY),
                       (F.col("kind") == "way") & has_tag("_tags", "amenity"))
    refs = F.array_distinct(F.transform("_x.nd", lambda nd: nd["_ref"].try_cast("bigint")))
    fields = ways.select("file_name", "line_no", "line", refs.alias("_refs"), *amenity_fields("_x", "_tags"))
    # Repeated lines give repeated rows, so rows are told apart by a number that
    # is saved with them.
    ways = materialize(fields.drop("lat", "lon").withColumnRenamed("node_id", "way_id").withColumn("_row", F.monotonically_increasing_id()))
    corners = ways.select("_row", F.explode("_refs").alias("ref")).join(node_positions(lines), "ref")
    placed = corners.groupBy("_row").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("n_nodes"))
    reason = (F.when(F.col("n_nodes").isNull(), F.lit("missing_nodes"))
              .when(F.col("timestamp").isNull(), F.lit("missing_timestamp")))
    found = materialize(ways.drop("_refs").join(placed, "_row", "left").withColumn("reason", reason))
    return (found.where(F.col("reason").isNull()).select(*WAY_COLUMNS),
            found.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))


def extract_ways_job(spark: SparkSession, lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write the records as Parquet (``output + '-parquet'``) and gzip JSON Lines
    (``output``), and the quarantine as Parquet; return the records as written."""
    records, bad = way_records(lines)
    write_parquet(records, output + "-parquet")
    written = spark.read.parquet(output + "-parquet")
    write_jsonl(written, output)
    write_parquet(bad, quarantine)
    return written
