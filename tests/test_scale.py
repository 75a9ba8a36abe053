"""Test query plan properties that determine scalability on a cluster."""

import re
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sonolake.operators import levels, peaks, proximity, sheets
from sonolake.operators.joins import attach_station_names, join_aggregate
from sonolake.operators.merges import split_by_keys
from sonolake.scratch import get_checkpoint_dir
from sonolake.session import configure
from sonolake.sources.folder import TableFolder
from sonolake.sources.store import Store
from tests.physical import get_query_plan


@pytest.fixture(scope="module")
def store(spark, awkward_folder, tmp_path_factory):
    populated_store = Store(spark, str(tmp_path_factory.mktemp("store")))
    populated_store.append(TableFolder(spark, awkward_folder).snapshot())
    return populated_store


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.select(F.spark_partition_id())
        .toArrow()
        .column(0)
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


def test_time_range_prunes_partitions_and_pushes_down_filters(store):
    plan = get_query_plan(
        levels.filter_readings_by_time(
            store.readings.read(), datetime(2024, 1, 28), datetime(2024, 3, 1)
        )
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-01.*<= 2024-02-29", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts_utc.*LessThan\(ts_utc", plan
    )


def test_peak_report_prunes_partitions_and_pushes_down_filters(store):
    plan = get_query_plan(
        peaks.peak_report(store.hourly.read(), 1, date(2024, 1, 10), date(2024, 2, 1))
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-01.*< 2024-02-01", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(station_id,1\).*GreaterThanOrEqual\(ts_hour_kst",
        plan,
    )
    assert "created_at" not in plan


def test_hourly_rollup_reads_three_columns_and_shuffles_once(store):
    plan = get_query_plan(levels.hourly_laeq(store.readings.read()))
    assert (
        "ReadSchema: struct<station_id:bigint,ts_utc:timestamp,db_level:decimal(5,2)>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_registry_is_broadcast_only_below_threshold(store, set_conf):
    assert "BroadcastHashJoin" in get_query_plan(
        attach_station_names(store.readings.read(), store.stations.read())
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10")
    assert "Broadcast" not in get_query_plan(
        attach_station_names(store.readings.read(), store.stations.read())
    )


def test_small_merge_does_not_shuffle_unmatched_rows(store, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    target = store.daily.rows()
    _, unmatched = split_by_keys(
        target, target.filter("station_id = 1").select("station_id", "d_kst")
    )
    assert "hashpartitioning" not in get_query_plan(unmatched)


def test_join_aggregate_splits_skewed_key(spark, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    assert (
        max_partition_fraction(
            join_aggregate(df, df.groupBy("key").count(), "key").filter(
                "id + count > 0"
            )
        )
        < 0.2
    )


def test_large_sheet_is_parsed_in_parallel(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cells = "if(id = 0, array('측정일', '1'), array(string(date_from_unix_date(int(id))), '60')) AS cells"
    readings = sheets.extract_hourly_readings(
        spark.range(30_001).selectExpr(
            "'f' path", "'s' sheet", "int(id) row_idx", cells
        )
    )
    assert readings.count() == 30_000
    assert max_partition_fraction(readings) < 0.3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_explicit_config(spark, set_conf):
    set_conf("spark.sql.files.openCostInBytes", "1g")
    assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "1g"


def test_radius_join_spreads_dense_block_pairs_across_partitions(spark):
    points = spark.range(3000).selectExpr(
        "id", "127 + id % 60 * 1e-5 AS lon", "37 + id div 60 * 1e-5 AS lat"
    )
    pairs = proximity.find_pairs_within_radius(points, points, 500).filter(
        "id < other_id"
    )
    partition_sizes = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
