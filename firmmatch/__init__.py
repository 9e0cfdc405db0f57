"""Company matching, grading, enrichment and watchlists on Apache Spark."""

__version__ = "0.1.0"
