"""Structured Streaming sources, sinks and run control.

Streams read files or versioned tables with declared schemas, bound each micro-batch, and write
through checkpointed sinks: a file sink, an exactly-once versioned-table appender, a replaced
summary table, a merge into a table, or an in-memory view for small running results."""
