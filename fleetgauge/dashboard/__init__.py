"""Monitoring dashboard metrics, computed from the gold tables."""
