"""Joins to the station registry and to other per-key tables.

The registry grows with the network, so it never gets a broadcast hint without a row count check. Spark broadcasts
a side whose measured size is under its threshold; otherwise it shuffles, and adaptive query execution (AQE)
splits the skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A task can sort this many narrow rows in about 100 MB of memory, which avoids spilling.
ROWS_PER_TASK = 1_000_000

# Hash partitioning is balanced only if at least this many groups fit in a task.
_GROUPS_PER_TASK = 10


def resolve_station_ids(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the id for each ``station_name``, dropping rows without an exact name match in the registry."""
    return rows.join(
        stations.select("station_id", F.col("name").alias("station_name")),
        "station_name",
    )


def attach_station_names(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``name`` for each ``station_id``, dropping rows with unregistered ids."""
    return rows.join(stations.select("station_id", "name"), "station_id")


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a DataFrame that was just aggregated by the join key, preserving AQE skew join handling.

    AQE splits a skewed join only when both sides come directly from a shuffle, which an aggregate on the
    same key does not. Repartitioning the aggregate by a hash of the key forces that shuffle. Spark cannot
    know the aggregate's size in advance, so the merge hint stops it from broadcasting ``rows`` instead.
    """
    join_keys = [on] if isinstance(on, str) else on
    return rows.join(
        aggregated.repartition(F.xxhash64(*join_keys)).hint("merge"), join_keys, how
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _target_partition_count(rows: DataFrame, n_rows: int) -> int:
    return max(_get_shuffle_partitions(rows), math.ceil(n_rows / ROWS_PER_TASK))


def spread(rows: DataFrame, *key: str, n_rows: int = 0) -> DataFrame:
    """Repartition across all shuffle partitions, for work that costs far more than Spark infers from the input size.

    Uses more partitions if ``n_rows`` would otherwise exceed ``ROWS_PER_TASK`` per partition.
    """
    return rows.repartition(_target_partition_count(rows, n_rows), *key)


def needs_dedicated_partition(n_rows: Column) -> Column:
    """Return whether a group is so large that a few of its size, hashed to one partition, would overload the task."""
    return n_rows > ROWS_PER_TASK // _GROUPS_PER_TASK


def repartition_skewed_groups(
    rows: DataFrame, group_id_col: str, n_large_groups: int, n_other_rows: int
) -> DataFrame:
    """Repartition like ``spread``, with a dedicated partition for each large group.

    Large groups must have ids starting from 0, and all other groups negative ids.
    """
    group_id = F.col(group_id_col)
    n_shared = _target_partition_count(rows, n_other_rows)
    partition_id = F.when(group_id >= 0, group_id).otherwise(
        F.pmod(group_id, F.lit(n_shared)) + n_large_groups
    )
    return rows.repartitionById(n_large_groups + n_shared, partition_id.cast("int"))


def _partition_count_args(rows: DataFrame, n_rows: int) -> list[int]:
    """Return the partition count as an argument list, or an empty list if Spark's default is sure to be enough."""
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return (
        [n_partitions]
        if n_partitions
        > min(
            rows.sparkSession.sparkContext.defaultParallelism,
            _get_shuffle_partitions(rows),
        )
        else []
    )


def repartition_by_key(rows: DataFrame, *key: str, n_rows: int) -> DataFrame:
    """Hash-partition about ``n_rows`` rows by key so that each partition fits in a task's memory."""
    return rows.repartition(*_partition_count_args(rows, n_rows), *key)


def repartition_by_range(
    rows: DataFrame, *sort_cols: str, n_rows: int = 0
) -> DataFrame:
    """Range-partition about ``n_rows`` rows evenly so that each partition fits in a task's memory."""
    return rows.repartitionByRange(*_partition_count_args(rows, n_rows), *sort_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimiser prunes from any join or union."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
