"""Column expressions: every function here returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation and works the same in batch and streaming."""
