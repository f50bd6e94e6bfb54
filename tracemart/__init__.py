"""A traceable order warehouse on Spark: ingestion, data quality checks, models, analytics and lineage."""

__version__ = "0.1.0"
