"""Ad hoc SQL over the four stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sonolake.sources.store import Snapshot


def run_sql(
    snapshot: Snapshot, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Register each table as a temporary view of the same name and run Spark SQL with ``:name`` parameters.

    Parameters are bound as values, which prevents SQL injection through them. A statement without a
    result set returns an empty DataFrame.
    """
    for name, df in snapshot.by_name().items():
        df.createOrReplaceTempView(name)
    return snapshot.stations.sparkSession.sql(statement, args=dict(parameters or {}))
