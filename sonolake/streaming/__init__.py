"""Structured Streaming jobs that keep tables current as workbooks and live readings arrive."""
