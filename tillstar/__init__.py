"""Load flat retail sales into a star schema with Spark for data quality checks, reports and ML."""

__version__ = "0.1.0"
