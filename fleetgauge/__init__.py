"""Server fleet telemetry on Spark: streaming ingest, layered tables, dashboards and analytics."""

__version__ = "0.1.0"
