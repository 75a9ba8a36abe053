"""Consecutive row numbers in a global order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.operators.joins import repartition_by_range
from sonolake.operators.merges import hint_hash_join
from sonolake.scratch import ScratchDir

# Number of low bits in which ``monotonically_increasing_id`` stores the row offset within a partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    scratch: ScratchDir,
    after: int = 0,
    n_rows: int = 0,
) -> DataFrame:
    """Add column ``name`` with ``after + 1, after + 2, ...`` in the given order.

    Rows are range-partitioned, sorted and materialised, so the numbers are stable across task retries.
    Only one count per partition is collected. Pass ``n_rows``, if known, to limit the partition size.
    """
    sorted_rows = repartition_by_range(
        rows, *order_by, n_rows=n_rows
    ).sortWithinPartitions(*order_by)
    indexed = scratch.keep(
        sorted_rows.withColumn(name, F.monotonically_increasing_id())
    )
    row_offset = F.col(name).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    if len(indexed.inputFiles()) <= 1:
        return indexed.withColumn(name, row_offset + (after + 1))
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    partition_starts = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    return indexed.withColumn(name, partition_starts[partition_id] + row_offset)


def number_rows_within(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    scratch: ScratchDir,
    n_rows: int = 0,
) -> DataFrame:
    """Like ``row_number`` over a window, for groups that are too large for one task."""
    numbered = number_rows(rows, [*group_by, *order_by], name, scratch, n_rows=n_rows)
    group_starts = scratch.keep(
        numbered.groupBy(*group_by).agg(F.min(name).alias("group_start"))
    )
    joined = numbered.join(
        hint_hash_join(group_starts, group_starts.count()), list(group_by)
    )
    return joined.withColumn(name, F.col(name) - F.col("group_start") + 1).drop(
        "group_start"
    )
