"""Loading the named tables of a dataset folder.

A dataset folder holds one table per name: Parquet (``amenities.parquet``), JSON
Lines (``amenities.json``) or CSV with a header (``amenities.csv``), each a file
or a folder of part files.  Paths may be local folders or any Hadoop file-system
URI.  What the extraction jobs write can be read as it is: the tags of amenities
may be a map or a list of keys and values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiscope import schema as S
from poiscope.sources.readers import read_locations

SCHEMAS = {
    "amenities": S.AMENITY,
    "map_lines": S.MAP_LINES,
    "map_documents": S.MAP_DOCUMENTS,
    "rating_places": S.RATING_PLACES,
    "probes": S.PROBES,
    "amenity_groups": S.AMENITY_GROUPS,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Path and format of table ``name``: Parquet if that exists, else JSON Lines, else CSV."""
    jvm, base = spark.sparkContext._jvm, f"{root.rstrip('/')}/{name}"
    for fmt in ("parquet", "json", "csv"):
        path = jvm.org.apache.hadoop.fs.Path(f"{base}.{fmt}")
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return f"{base}.{fmt}", fmt
    raise FileNotFoundError(f"no table {name} in {root}")


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.option("timeZone", "UTC")
    if fmt != "csv":
        return reader.schema(schema).format(fmt).load(path)
    # Columns are found by the names in the header, in any order.
    names = spark.read.option("header", "true").csv(path).columns
    found = T.StructType([schema[c] if c in schema.fieldNames() else T.StructField(c, T.StringType()) for c in names])
    df = reader.option("header", "true").option("escape", '"').schema(found).csv(path)
    return df.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset at ``root`` with its declared schema."""
    path, fmt = stored_path(spark, root, name)
    if name in SCHEMAS:
        return _read(spark, path, fmt, SCHEMAS[name])
    return spark.read.parquet(path)


def _tag_list(entries) -> Column:
    return F.transform(F.map_entries(entries), lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v")))


def amenities(spark: SparkSession, root: str) -> DataFrame:
    """Parsed amenity records: the largest table."""
    path, fmt = stored_path(spark, root, "amenities")
    if fmt == "parquet":
        if not isinstance(spark.read.parquet(path).schema["tags"].dataType, T.MapType):
            return _read(spark, path, fmt, S.AMENITY)
        return _read(spark, path, fmt, S.AMENITY_RECORD).withColumn("tags", _tag_list("tags"))
    # Text formats hold tags as a JSON object or a JSON list.
    text = T.StructType([T.StructField("tags", T.StringType()) if f.name == "tags" else f for f in S.AMENITY.fields])
    tags = F.when(F.col("tags").startswith("{"), _tag_list(F.from_json("tags", S.TAG_MAP))).otherwise(F.from_json("tags", S.TAG_LIST))
    return _read(spark, path, fmt, text).withColumn("tags", tags)


def amenity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Preset category groups (entertainment, transport, schools, convenience)."""
    return read_table(spark, root, "amenity_groups")


def rating_places(spark: SparkSession, root: str) -> DataFrame:
    """A rating provider's places."""
    return read_table(spark, root, "rating_places")


def probes(spark: SparkSession, root: str) -> DataFrame:
    """Ordered probe locations."""
    path, fmt = stored_path(spark, root, "probes")
    return read_locations(spark, path) if fmt == "csv" else read_table(spark, root, "probes")


def map_lines(spark: SparkSession, root: str) -> DataFrame:
    """The map export, one top-level XML element per line."""
    return read_table(spark, root, "map_lines")


def map_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whole small XML map extracts."""
    return read_table(spark, root, "map_documents")
