"""Spark jobs for review search, ratings preparation and recommendation."""

__version__ = "0.1.0"
