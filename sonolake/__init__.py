"""Spark jobs that ingest, store and analyse sound levels from networks of monitoring stations."""

__version__ = "0.1.0"
