"""Sinks that write results to output directories and per-station report files."""
