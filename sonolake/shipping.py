"""Serialize executor-side helpers with their tasks, so executors do not need the package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value. Its executor-side functions must not use other package modules."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
