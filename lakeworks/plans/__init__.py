"""End-to-end jobs. Each public job function takes a SparkSession and the folder that holds the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame; the parametrised building
blocks beside them take DataFrames, so the same logic serves other inputs and streams."""
