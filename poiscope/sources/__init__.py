"""Readers and writers of the formats the pipeline exchanges: map XML as lines
or whole documents, JSON Lines, Parquet, headed and headerless CSV."""
