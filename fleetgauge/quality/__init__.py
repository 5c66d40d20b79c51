"""Data quality reports for invalid, missing, duplicate, late or stuck telemetry."""
