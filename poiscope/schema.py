"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
TAG_LIST = T.ArrayType(TAG)
TAG_MAP = T.MapType(T.StringType(), T.StringType())

# Amenity table as analyses read it: remaining tags as an ordered key/value list.
AMENITY = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", TAG_LIST),
])
AMENITY_COLUMNS = [f.name for f in AMENITY.fields]

# Amenity records as extraction produces them: remaining tags as a map.
AMENITY_RECORD = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", TAG_MAP),
])
RECORD_COLUMNS = [f.name for f in AMENITY_RECORD.fields]

MAP_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MAP_DOCUMENTS = T.StructType([
    T.StructField("doc_name", T.StringType()),
    T.StructField("xml", T.StringType()),
])

RATING_PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("user_ratings_total", T.LongType()),
    T.StructField("kind", T.StringType()),
])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

AMENITY_GROUPS = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("amenity", T.StringType()),
])
