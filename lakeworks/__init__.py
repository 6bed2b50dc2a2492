"""lakeworks: data-lake jobs on Spark's DataFrame, SQL, Structured Streaming and ML APIs.

The package is a set of composable functions that take and return DataFrames or Columns:

- ``sources``: readers and writers for delimited text, JSON, Avro, Parquet, JDBC and catalog tables.
- ``functions``: Column expressions for text, time, numbers and message bodies.
- ``operators``: relational building blocks (lookups, grouping, de-duplication, merges, sampling,
  checks) that stay inside Spark's optimizer.
- ``tables``: versioned Parquet tables with an audit history, time travel, compaction, clustering
  and expiry.
- ``streaming``: file and table streams, exactly-once sinks and progress reporting.
- ``ml``: MLlib pipelines for classification, recommendation, clustering, tuning and scoring.
- ``plans``: the end-to-end jobs built from the pieces above, each a function of a session and a
  folder of input tables.
"""

__version__ = "0.1.0"
