"""poiscope: Spark-native analytics over map points of interest.

The library turns raw map XML into a typed amenity table, selects places by
region, category and chain, joins places by great-circle distance, attaches
provider ratings, counts edits over calendar periods, compares groups with
two-sample tests, fits trends and clusters locations.  Every operator takes
and returns a Spark DataFrame, so analyses compose with ``DataFrame.transform``
and run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
