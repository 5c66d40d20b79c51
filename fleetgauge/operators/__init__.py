"""Reusable DataFrame transformations: medallion layer logic and general-purpose, skew-resistant operators."""
