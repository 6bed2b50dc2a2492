"""Relational building blocks over DataFrames: lookups, grouping, de-duplication, merges, sampling
and data checks. Each is a plain composition of DataFrame operators, so Catalyst plans it."""
