"""End-to-end analyses.  Each public function takes a SparkSession and the
folder of a dataset (one Parquet table per name) and returns the analysis
result as a DataFrame; ``*_job`` functions also write their outputs."""
