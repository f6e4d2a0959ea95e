"""Structured Streaming jobs that keep the amenity outputs current as rows
arrive: appends go to exactly-once file sinks, keyed results are maintained
by stateful aggregations, and every job resumes from its checkpoint."""
