"""Batch jobs that modify a store or export files from it."""
