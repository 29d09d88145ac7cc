"""jobmart: a job-board warehouse on Spark.

Raw vacancy, employer, area and currency payloads are flattened into keyed
tables, validated, kept current (SCD type 1 dimensions) and versioned (SCD
type 2 vacancy history), then reported on.  Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
the whole job.
"""

__all__ = ["config", "schemas", "session", "storage"]
