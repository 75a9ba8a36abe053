"""Update the station registry and cascade the changes to the other tables.

Jobs that modify several tables write the registry last. If a job is interrupted, a rerun evaluates the same
requests to the same outcomes and completes the remaining writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.concurrency import run_concurrently
from sonolake.operators import registry
from sonolake.operators.joins import union_all
from sonolake.scratch import ScratchDir
from sonolake.sources.store import Store


def register_stations(
    store: Store, names: DataFrame, scratch: ScratchDir, skip_orphans: bool = False
) -> DataFrame:
    """Register any new stations among the distinct ``names`` and return their registry rows.

    New ids start after the maximum id in the registry. With ``skip_orphans`` they start after the maximum in any
    table, so that a new station cannot inherit orphaned rows.
    """
    tables = store.tables if skip_orphans else [store.stations]
    max_id_rows = (
        union_all(table.greatest("station_id") for table in tables).dropna().collect()
    )
    max_id = max((row.station_id for row in max_id_rows), default=0)
    new_stations = registry.build_new_stations(
        store.stations.rows(), names, max_id, scratch
    )
    store.stations.append(new_stations)
    return new_stations


def update_coordinates(
    store: Store, coordinates: DataFrame, scratch: ScratchDir, on: str = "station_id"
) -> DataFrame:
    """Update stations with their latest valid coordinates and return the registry with a ``surveyed`` flag."""
    updated = scratch.keep(
        registry.apply_coordinates(store.stations.rows(), coordinates, on)
    )
    store.stations.upsert(updated.filter("surveyed"))
    return updated


def retire_stations(
    store: Store, requests: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Delete requested stations that have no readings, along with their levels, and return each request's outcome."""
    outcomes = scratch.keep(
        registry.evaluate_retire_requests(requests, *store.snapshot())
    )
    retired_ids = outcomes.filter(F.col("outcome") == "retired").select("station_id")
    run_concurrently(
        store.spark,
        lambda: store.hourly.remove(retired_ids),
        lambda: store.daily.remove(retired_ids),
    )
    store.stations.remove(retired_ids)
    return outcomes


def rekey_stations(store: Store, requests: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Apply valid id change requests to stations and their readings, and return each request's outcome."""
    outcomes = scratch.keep(
        registry.evaluate_rekey_requests(requests, *store.snapshot())
    )
    id_mapping = outcomes.filter(F.col("outcome") == "moved").select(
        "station_id", "new_station_id"
    )
    for table in (store.readings, store.stations):
        partitions = table.partitions_of(
            table.rows().join(id_mapping, "station_id", "semi")
        )
        joined = table.rows(partitions).join(id_mapping, "station_id", "left")
        table.rewrite(
            joined.withColumn("station_id", F.coalesce("new_station_id", "station_id")),
            partitions,
        )
    return outcomes
