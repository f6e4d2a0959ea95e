"""Command-line entry for the batch jobs, for use with ``spark-submit``:

    spark-submit --py-files poiscope.zip -m poiscope extract-and-split \\
        --lines s3://bucket/map_lines --groups s3://bucket/amenity_groups --out s3://bucket/poi

Each job reads its inputs from the given paths and writes its outputs; the
analyses that read a dataset folder take ``--data``, the folder holding one
Parquet table per name.
"""

from __future__ import annotations

import argparse

from poiscope import tables
from poiscope.plans import cities, cleaning, extraction, fuel, profiling, proximity, ratings, regional, ways
from poiscope.session import build_session
from poiscope.sources.writers import write_clustered_by_position


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="poiscope", description="Map point-of-interest batch jobs.")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("extract", help="map lines to amenity records, JSON Lines and Parquet, with a quarantine")
    s.add_argument("--lines", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--text", action="store_true", help="lines are text files, not a Parquet table")
    s.add_argument("--strict", action="store_true", help="fail on the first bad line")

    s = sub.add_parser("extract-ways", help="amenities drawn as outlines, placed by their corner nodes")
    s.add_argument("--lines", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--text", action="store_true")

    s = sub.add_parser("ingest-file", help="one large XML map file to lines and amenity records")
    s.add_argument("--file", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--strict", action="store_true")
    s.add_argument("--allow-cut", action="store_true", help="take a file that ends inside an element")

    s = sub.add_parser("extract-documents", help="whole XML documents to amenity records, with a quarantine")
    s.add_argument("--documents", required=True, help="Parquet table with doc_name and xml")
    s.add_argument("--out", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("extract-and-split", help="map lines to regional category subsets, all outputs kept")
    s.add_argument("--lines", required=True)
    s.add_argument("--groups", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--text", action="store_true")
    s.add_argument("--strict", action="store_true")

    for name, help_text in [
        ("region-extract", "regional rows as gzip JSON Lines"),
        ("entertainment", "regional entertainment places as gzip JSON Lines"),
        ("fast-food", "regional fast food as gzip JSON Lines"),
        ("subsets", "transport, schools, bikes and fuel subsets, one folder each"),
        ("fuel-scores", "fuel stations ranked by nearby conveniences, headerless CSV"),
        ("places-near-probes", "entertainment places near probe locations, JSON Lines"),
        ("rate-entertainment", "entertainment places with provider ratings"),
        ("rate-fast-food", "fast food with provider ratings"),
        ("latest-versions", "latest version of every node, keyed by node_id"),
        ("remove-duplicates", "one row for each place, and what each dropped node repeats"),
        ("link-provider", "map nodes and the rating provider's places linked one to one"),
        ("city-extracts", "amenity rows of every urban area, one folder each"),
    ]:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--data", required=True)
        s.add_argument("--out", required=True)

    s = sub.add_parser("cluster-amenities", help="rewrite the amenity table clustered by position")
    s.add_argument("--data", required=True)
    s.add_argument("--out", required=True, help="folder for the clustered amenities.parquet")
    s.add_argument("--cell-deg", type=float, default=1.0)

    s = sub.add_parser("validate", help="split amenities into validated rows and a quarantine")
    s.add_argument("--data", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--quarantine", required=True)
    return p


_DATASET_JOBS = {
    "region-extract": regional.region_extract_job,
    "entertainment": regional.entertainment_places_job,
    "fast-food": regional.fast_food_places_job,
    "subsets": regional.category_subsets_job,
    "fuel-scores": fuel.fuel_accessibility_job,
    "places-near-probes": proximity.places_near_probes_job,
    "rate-entertainment": ratings.rate_entertainment_job,
    "rate-fast-food": ratings.rate_fast_food_job,
    "latest-versions": profiling.latest_amenity_versions_job,
    "remove-duplicates": cleaning.remove_duplicate_places_job,
    "link-provider": ratings.link_places_to_provider_job,
    "city-extracts": cities.city_extracts_job,
}


def main(argv: list[str] | None = None) -> None:
    """Run one job from command-line arguments."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"poiscope-{args.job}")
    if args.job == "extract":
        extraction.extract_amenities_job(spark, args.lines, args.out, args.quarantine, args.strict, args.text)
    elif args.job == "extract-ways":
        ways.extract_ways_job(spark, extraction.read_lines(spark, args.lines, args.text), args.out, args.quarantine)
    elif args.job == "ingest-file":
        extraction.ingest_map_file_job(spark, args.file, args.out, args.strict, args.allow_cut)
    elif args.job == "extract-documents":
        extraction.extract_documents_job(spark, spark.read.parquet(args.documents), args.out, args.quarantine)
    elif args.job == "extract-and-split":
        extraction.extract_and_split_job(spark, args.lines, args.groups, args.out, args.strict, args.text)
    elif args.job == "cluster-amenities":
        write_clustered_by_position(tables.amenities(spark, args.data), tables.table_path(args.out, "amenities"),
                                    args.cell_deg)
    elif args.job == "validate":
        profiling.quarantine_job(spark, args.data, args.out, args.quarantine)
    else:
        _DATASET_JOBS[args.job](spark, args.data, args.out)


if __name__ == "__main__":
    main()
