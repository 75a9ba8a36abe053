"""A partitioned Parquet table that supports copy-on-write and merge-on-read updates.

Batch jobs overwrite the affected partitions. That is too expensive for every micro-batch, so streaming jobs
append their rows to a change log as a numbered *delta*. Reads merge the deltas into the base rows, keeping the
latest version of each key, and the next rewrite of a partition compacts its deltas.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake import filesystem
from sonolake.operators.joins import repartition_by_range, empty_frame
from sonolake.operators.merges import (
    MAX_BROADCAST_KEYS,
    apply_changes,
    upsert_range_partitioned,
    split_by_keys,
    split_by_periods,
)
from sonolake.session import configure

# Above this partition count, an extra job is worthwhile to avoid full scans or every task writing to every partition.
_FEW_PARTITIONS = 12

# Above this many station ranges, the filter prunes too little data to be worthwhile.
_MAX_STATION_RANGES = 100

# Compact a partition once it has this many deltas and their size reaches this fraction of its base files.
# This bounds write amplification to a constant factor.
CHANGES_BEFORE_FOLDING = 32
_COMPACTION_THRESHOLD = 0.25

# Above this change log size, an extra job is worthwhile to exclude unaffected base rows from the merge.
_FEW_CHANGED_BYTES = 128 << 10

# A batch that exceeds the broadcast key limit by this factor likely spans too many station-months to broadcast.
_KEYS_PER_MONTH = 31 * 24

# Reading ids and timestamps increase within a station, so delta encoding makes the files about four times smaller.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#reading_id": "false",
    "parquet.enable.dictionary#ts_utc": "false",
}


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its derivation from the row key. Values are calendar periods, so cardinality is low."""

    name: str
    value: Callable[[], Column]
    data_type: str = "date"


# Spark stages a partition overwrite and swaps it in on commit, but clears an unpartitioned table before
# writing. Tables that are not partitioned by time therefore use a single constant partition.
SINGLE_PARTITION = Partitioning("edition", lambda: F.lit("current"), "string")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``retained`` columns keep their original values when a delta updates the row."""

    name: str
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning
    retained: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {self.partitioning.name} {self.partitioning.data_type}"


class Table:
    """A table defined by ``spec`` and stored in a subdirectory of ``location``. Assumes one writer at a time.

    Old files are replaced only after every write task has succeeded, so a write may read from its target
    table, and losing an executor only requires retrying its tasks.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = configure(spark)
        self.spec = spec
        self.path = f"{location}/{spec.name}"
        self._changes_path = f"{location}/changes/{spec.name}"
        self.partition = spec.partitioning.name
        self._empty = empty_frame(spark, spec.stored_schema)
        self._catalog_name: str | None = None
        self.columns = self._empty.columns[:-1]

    def create(self, database: str) -> None:
        """Create the table in the session catalog if it does not exist, and register any existing partitions.

        The catalog exposes only the base rows, so it lags behind streaming writes until ``compact`` has run.
        """
        self._catalog_name = f"{database}.{self.spec.name}"
        filesystem.make_directory(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name} ({self.spec.stored_schema}) USING parquet "
            f"PARTITIONED BY ({self.partition}) LOCATION :path",
            {"path": self.path},
        )
        if self._folders():
            self._refresh_catalog()

    def read(
        self,
        partitions: Collection | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the current rows, including the partition column. Only the given partitions are listed.

        ``key_filter`` may filter rows by key. It is applied first, so changes to other keys are never merged.
        """
        base_df = self._settled(partitions)
        pending = self._pending(partitions)
        base_df = base_df if base_df is self._empty else key_filter(base_df)
        if not pending:
            return base_df
        changes_df = key_filter(self._changes(pending))
        merge_key = (*self.spec.key, self.partition)
        if (
            partitions is not None
            or filesystem.total_bytes(self.spark, self._changes_path)
            <= _FEW_CHANGED_BYTES
        ):
            return apply_changes(base_df, changes_df, merge_key, self.spec.retained)
        affected_df, unaffected_df = split_by_periods(
            base_df, changes_df.select(*self.spec.key)
        )
        return apply_changes(
            affected_df, changes_df, merge_key, self.spec.retained, are_few=False
        ).unionByName(unaffected_df)

    def rows(self, partitions: Collection | None = None) -> DataFrame:
        """Return the current rows without the partition column."""
        return self.read(partitions).drop(self.partition)

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` per partition, keyed by the partition value as it appears in directory names."""
        counts_df = rows.groupBy(self.spec.partitioning.value().alias("value")).count()
        return dict(counts_df.selectExpr("string(value)", "count").collect())

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys`` on station and partition.

        The matching partitions are filtered to the requested station ranges. Files are sorted by station,
        so Parquet statistics allow the remaining data to be skipped.
        """
        station_col = F.col(self.spec.key[0])
        ranges_df = keys.groupBy(self.spec.partitioning.value().cast("string")).agg(
            F.min(station_col), F.max(station_col)
        )
        predicates = {
            partition: station_col.between(low, high)
            for partition, low, high in ranges_df.collect()
        }
        if len(predicates) > _MAX_STATION_RANGES:
            return self.rows(predicates)
        return self.rows(predicates).filter(
            reduce(
                lambda acc, predicate: acc | predicate,
                predicates.values(),
                F.lit(False),
            )
        )

    def is_empty(self) -> bool:
        """Return whether the table has never been written to, without running a Spark job."""
        return not self._folders() and not self._pending()

    def greatest(self, column: str) -> DataFrame:
        """Return an upper bound for an id column as a single row. An empty table yields no row or a null.

        Only the latest delta is fully scanned or, without deltas, the latest partition of a table that has many.
        Elsewhere, Parquet statistics skip every row group that has no greater value.
        """
        if self.is_empty():
            return self._empty.select(column)
        rows = self._settled()
        pending = self._pending()
        partition_dirs = self._folders()
        latest_df = None
        if pending:
            changes_df = self._changes(pending)
            latest_df = changes_df.filter(
                F.col("change_no") == max(map(max, pending.values()))
            )
            rows = rows.select(column).union(changes_df.select(column))
        elif len(partition_dirs) > _FEW_PARTITIONS:
            latest_df = rows.filter(
                F.col(self.partition) == partition_dirs[-1].partition("=")[2]
            )
        if latest_df is not None:
            rows = rows.filter(
                F.col(column)
                >= latest_df.agg(F.coalesce(F.max(column), F.lit(-(2**63)))).scalar()
            )
        return rows.agg(F.max(column).alias(column))

    def append(self, rows: DataFrame) -> None:
        self._write(rows.sortWithinPartitions(*self.spec.key), "append")

    def amend(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by appending a delta instead of rewriting partitions. Expects one row per key."""
        self._record(rows, is_removed=False)

    def retract(self, keys: DataFrame) -> None:
        """Delete rows by appending tombstones to the change log. ``keys`` must be distinct."""
        self._record(
            keys.unionByName(self._empty, allowMissingColumns=True), is_removed=True
        )

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection,
        in_ranges: bool = False,
        n_rows: int = 0,
    ) -> None:
        """Overwrite the given partitions with ``rows``. Each partition must receive at least one row.

        Writes to many partitions are always range-partitioned; otherwise every task would write a small file to each.
        Pass ``n_rows``, if known, to limit the size of each range.
        """
        in_ranges = in_ranges or len(partitions) > _FEW_PARTITIONS
        self._overwrite(
            self._in_ranges(rows, n_rows) if in_ranges else rows, partitions
        )

    def rewrite_sorted(self, rows: DataFrame, partitions: Collection) -> None:
        """Like ``rewrite``, for rows that are already range-partitioned and sorted by partition and station."""
        self._overwrite(rows, partitions)

    def replace(self, rows: DataFrame, partitions: Collection) -> None:
        """Like ``rewrite``, but truncate any of the given partitions that receive no rows."""
        if not partitions:
            return
        empty_partitions = set(partitions) - set(self.partitions_of(rows))
        self.rewrite(rows, partitions)
        for partition in empty_partitions:
            empty_df = self._empty.drop(self.partition)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._folder_of(partition)}"
            )
        if empty_partitions:
            self._refresh_catalog()

    def upsert(
        self,
        updates_df: DataFrame,
        retain: Sequence[str] = (),
        partitions: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert one row per key in a single write, preserving the ``retain`` columns of matched rows.

        Pass the result of ``partitions_of`` if available. Batch size affects only the join strategy: small batches
        broadcast their keys, or else the periods those keys fall in, so rows that cannot match are copied
        without a shuffle. The merged rows are shuffled once, into the key ranges used for the write.
        """
        partitions = (
            self.partitions_of(updates_df) if partitions is None else partitions
        )
        if self.is_empty():
            self.rewrite(updates_df.sortWithinPartitions(*self.spec.key), partitions)
            return
        affected_df = self.rows(partitions)
        unaffected_df = self._empty
        keys = updates_df.select(*self.spec.key)
        n_rows = sum(partitions.values())
        # With many partitions, copying rows without a shuffle would write a small file per task to each one.
        can_skip_shuffle = len(partitions) <= _FEW_PARTITIONS
        if can_skip_shuffle and n_rows <= MAX_BROADCAST_KEYS:
            affected_df, unaffected_df = split_by_keys(affected_df, keys)
        elif can_skip_shuffle and n_rows <= MAX_BROADCAST_KEYS * _KEYS_PER_MONTH:
            affected_df, unaffected_df = split_by_periods(affected_df, keys)
            n_rows += affected_df.count()
        merge_key = (self.partition, *self.spec.key)
        merged_df = upsert_range_partitioned(
            self._with_partition(affected_df),
            self._with_partition(updates_df),
            merge_key,
            retain,
            n_rows,
        )
        self._overwrite(
            merged_df.select(*self.columns).union(unaffected_df.select(*self.columns)),
            partitions,
        )

    def compact(self, partitions: Collection | None = None) -> None:
        """Rewrite partitions (all by default) as evenly sized files that each hold one sorted key range.

        Upserts and streaming writes fragment a station's rows across many files. Compaction clusters them again,
        which reduces file size and lets a single-station query skip nearly all files.
        """
        partition_counts = self.partitions_of(self.rows(partitions))
        self.rewrite(
            self.rows(partition_counts),
            partition_counts,
            in_ranges=True,
            n_rows=sum(partition_counts.values()),
        )

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns."""
        partitions = self.partitions_of(self.rows().join(keys, keys.columns, "semi"))
        self.replace(self.rows(partitions).join(keys, keys.columns, "anti"), partitions)

    def _settled(self, partitions: Collection | None = None) -> DataFrame:
        reader = self.spark.read.schema(self.spec.stored_schema)
        if partitions is None:
            return reader.parquet(self.path) if self._folders() else self._empty
        paths = self._existing_paths(partitions)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else self._empty
        )

    def _pending(self, partitions: Collection | None = None) -> dict[str, list[int]]:
        """Map each partition with uncompacted deltas to its change numbers."""

        def list_partition_values(path: str, column: str) -> list[str]:
            names = filesystem.list_child_names(self.spark, path)
            return [
                name.removeprefix(f"{column}=")
                for name in names
                if name.startswith(f"{column}=")
            ]

        changed_partitions = set(
            list_partition_values(self._changes_path, self.partition)
        )
        return {
            partition: list(map(int, change_numbers))
            for partition in (
                changed_partitions
                if partitions is None
                else changed_partitions.intersection(map(str, partitions))
            )
            if (
                change_numbers := list_partition_values(
                    f"{self._changes_path}/{self._folder_of(partition)}", "change_no"
                )
            )
        }

    def _changes(self, partitions: Collection) -> DataFrame:
        reader = self.spark.read.schema(
            f"is_removed boolean, {self.spec.stored_schema}, change_no bigint"
        )
        paths = (
            f"{self._changes_path}/{self._folder_of(partition)}"
            for partition in partitions
        )
        return reader.option("basePath", self._changes_path).parquet(*paths)

    def _record(self, rows: DataFrame, is_removed: bool) -> None:
        pending = self._pending()
        change_no = max(map(max, pending.values()), default=0) + 1
        changes_df = self._with_partition(rows).withColumns(
            {"is_removed": F.lit(is_removed), "change_no": F.lit(change_no)}
        )
        writer = changes_df.sortWithinPartitions(
            self.partition, *self.spec.key
        ).write.options(**_WRITE_OPTIONS)
        writer.parquet(self._changes_path, "append", [self.partition, "change_no"])

        def get_size_bytes(root: str, partition: str) -> int:
            path = f"{root}/{self._folder_of(partition)}"
            return (
                filesystem.total_bytes(self.spark, path)
                if filesystem.exists(self.spark, path)
                else 0
            )

        candidates = (
            partition
            for partition, change_numbers in pending.items()
            if len(change_numbers) >= CHANGES_BEFORE_FOLDING
        )
        if to_compact := [
            p
            for p in candidates
            if get_size_bytes(self._changes_path, p)
            >= get_size_bytes(self.path, p) * _COMPACTION_THRESHOLD
        ]:
            self.compact(to_compact)

    def _folders(self) -> list[str]:
        names = filesystem.list_child_names(self.spark, self.path)
        return sorted(name for name in names if name.startswith(f"{self.partition}="))

    def _folder_of(self, partition: object) -> str:
        return f"{self.partition}={partition}"

    def _existing_paths(self, partitions: Collection) -> list[str]:
        requested_dirs = set(map(self._folder_of, partitions))
        return [
            f"{self.path}/{name}" for name in self._folders() if name in requested_dirs
        ]

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        typed_df = rows.select(*self.columns).to(
            self._empty.drop(self.partition).schema
        )
        return typed_df.withColumn(self.partition, self.spec.partitioning.value())

    def _in_ranges(self, rows: DataFrame, n_rows: int) -> DataFrame:
        sort_cols = (self.partition, *self.spec.key, *self.spec.retained)
        return repartition_by_range(
            self._with_partition(rows), *sort_cols, n_rows=n_rows
        ).sortWithinPartitions(*sort_cols)

    def _overwrite(self, rows: DataFrame, partitions: Collection) -> None:
        """Overwrite the partitions and clear their deltas, which ``rows`` must already include."""
        if not partitions:
            return
        self._write(rows, "overwrite")
        truncate_writer = self._empty.withColumn("change_no", F.lit(0)).write.option(
            "partitionOverwriteMode", "static"
        )
        for partition in self._pending(partitions):
            truncate_writer.parquet(
                f"{self._changes_path}/{self._folder_of(partition)}",
                "overwrite",
                "change_no",
            )

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._with_partition(rows).write.options(**_WRITE_OPTIONS).parquet(
            self.path, mode, self.partition
        )
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        if self._catalog_name:
            self.spark.catalog.recoverPartitions(self._catalog_name)


SeedLoader = Callable[[TableSpec], DataFrame]


class SeededTable(Table):
    """A table initialized from external read-only seed data, which is materialized on the first append or overwrite."""

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec, seed: SeedLoader
    ):
        super().__init__(spark, location, spec)
        self._seed: SeedLoader | None = seed

    def is_empty(self) -> bool:
        return self._seed is None and super().is_empty()

    def append(self, rows: DataFrame) -> None:
        super().append(self._with_seed(rows, replaced=()))
        self._seed = None

    def _overwrite(self, rows: DataFrame, partitions: Collection) -> None:
        if partitions:
            super()._overwrite(self._with_seed(rows, replaced=partitions), partitions)
            self._seed = None

    def _settled(self, partitions: Collection | None = None) -> DataFrame:
        if self._seed is None:
            return super()._settled(partitions)
        rows = self._with_partition(self._seed(self.spec))
        return (
            rows
            if partitions is None
            else rows.filter(F.col(self.partition).isin(list(partitions)))
        )

    def _with_seed(self, rows: DataFrame, replaced: Collection) -> DataFrame:
        if self._seed is None:
            return rows
        unaffected_df = self._settled().filter(
            ~F.col(self.partition).isin(list(replaced))
        )
        return rows.select(*self.columns).unionByName(
            unaffected_df.select(*self.columns)
        )
