"""Equivalent levels (Leq) at every grain: by hour, date, week, month and hour of day.

Every aggregate here uses a map-side combine, so data from high-frequency loggers is reduced before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.acoustics import (
    REFERENCE_LEVELS,
    to_decibels,
    to_energy,
    energy_mean,
    round_level,
    wide_range_decibels,
    wide_range_energy_mean,
)
from sonolake.functions.clock import LOCAL_ZONE
from sonolake.operators.joins import (
    attach_station_names,
    repartition_by_range,
    join_aggregate,
)

# Maps each day-evening-night (Lden) period to its clock hours and its penalty in decibels.
RATING_PERIODS = {
    "l_day": (list(range(7, 19)), 0),
    "l_evening": (list(range(19, 23)), 5),
    "l_night": ([23, *range(7)], 10),
}


def filter_readings_by_time(
    readings: DataFrame,
    from_utc: datetime | None = None,
    to_utc: datetime | None = None,
) -> DataFrame:
    """Return the non-null readings in ``[from_utc, to_utc)``, with their ``src_month``. Both bounds are optional.

    If ``src_month`` is a stored column, it is filtered too, which enables partition pruning.
    """
    has_src_month = "src_month" in readings.columns
    filtered = readings.filter(F.col("db_level").isNotNull())
    if from_utc is not None:
        filtered = filtered.filter(F.col("ts_utc") >= clock.instant_literal(from_utc))
        if has_src_month:
            filtered = filtered.filter(
                F.col("src_month") >= clock.in_utc(from_utc).date().replace(day=1)
            )
    if to_utc is not None:
        filtered = filtered.filter(F.col("ts_utc") < clock.instant_literal(to_utc))
        if has_src_month:
            last_instant = clock.in_utc(to_utc) - timedelta(microseconds=1)
            filtered = filtered.filter(F.col("src_month") <= last_instant.date())
    return (
        filtered
        if has_src_month
        else filtered.withColumn("src_month", clock.source_month("ts_utc"))
    )


def aggregate_hours_by_date(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per station and local date, with the ``counts`` and total ``energies`` of its 24 clock hours.

    Most stations report once an hour, so grouping by hour would gain nothing from the map-side combine.
    """
    local_readings = readings.select(
        "station_id",
        clock.local_date("ts_utc", zone).alias("d_kst"),
        clock.local_clock_hour("ts_utc", zone).alias("hour"),
        to_energy("db_level").alias("energy"),
    )

    def agg_by_hour(agg_sql: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_sql} FILTER (WHERE hour = {hour})' for hour in range(24))})"
        )

    by_date = local_readings.groupBy("station_id", "d_kst")
    return by_date.agg(
        agg_by_hour("count(*)").alias("counts"),
        agg_by_hour("sum(energy)").alias("energies"),
    )


def leq_at_hour(hour_col: str) -> Column:
    """Return the rounded Leq of one hour in a row of ``aggregate_hours_by_date``; null if it has no readings."""
    return round_level(
        to_decibels(
            F.get("energies", hour_col)
            / F.greatest(F.get("counts", hour_col), F.lit(1))
        )
    )


def hourly_laeq(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the sample count and the rounded Leq per station and local hour."""
    hours = aggregate_hours_by_date(readings, zone).select(
        "*", F.posexplode("counts").alias("clock_hour", "n")
    )
    return hours.filter(F.col("n") > 0).select(
        "station_id",
        clock.label_to_wall_clock("d_kst", F.col("clock_hour") + 1).alias(
            "ts_hour_kst"
        ),
        F.col("n").cast("int").alias("n_samples"),
        leq_at_hour("clock_hour").alias("laeq"),
    )


def _align_hours_with_dates(
    hourly: DataFrame, updates: DataFrame, n_hours: int
) -> DataFrame:
    """Union both inputs into sorted range partitions, adding each date's ``counts``, ``energies`` and ``stored_mask``.

    The mask has a bit set for each ``stored_hour``, which is null unless the row's timestamp is exactly on the hour.
    """
    hour = F.hour("ts_hour_kst")
    is_on_the_hour = F.col("ts_hour_kst") == clock.label_to_wall_clock(
        "d_kst", hour + 1
    )
    with_date = hourly.withColumn("d_kst", F.to_date("ts_hour_kst"))
    combined = with_date.withColumn(
        "stored_hour", F.when(is_on_the_hour, hour)
    ).unionByName(updates, allowMissingColumns=True)
    key = ["month", "station_id", "d_kst"]
    ordered_window = Window.partitionBy(*key).orderBy(F.asc_nulls_last("ts_hour_kst"))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        name: F.last(name).over(full_window) for name in ("counts", "energies")
    }
    window_cols["stored_mask"] = F.zeroifnull(
        F.expr("bit_or(shiftleft(1, stored_hour))").over(full_window)
    )
    partitioned = repartition_by_range(
        combined.withColumn("month", clock.month_start("d_kst")), *key, n_rows=n_hours
    )
    return partitioned.withColumns(window_cols)


def refreshed_hours(
    hourly: DataFrame, updates: DataFrame, updated_at: Column, n_hours: int = 0
) -> DataFrame:
    """Return the stored ``hourly`` rows after upserting ``updates`` from ``aggregate_hours_by_date`` at ``updated_at``.

    Dates are exploded into hours only after the shuffle and the sort, which leave the rows range-partitioned by month,
    station and date. A matched row keeps its ``created_at``. Pass the total ``n_hours`` of both inputs to bound the
    partition size.
    """
    is_stored = F.col("ts_hour_kst").isNotNull()
    n_samples = F.get("counts", "clock_hour").cast("int")
    clock_hours = F.when(is_stored, F.array("stored_hour")).otherwise(
        F.lit(list(range(24)))
    )
    hours = _align_hours_with_dates(hourly, updates, n_hours).withColumn(
        "clock_hour", F.explode(clock_hours)
    )
    is_insert = (n_samples > 0) & (F.getbit("stored_mask", "clock_hour") == 0)
    on_insert = {
        "ts_hour_kst": clock.label_to_wall_clock("d_kst", F.col("clock_hour") + 1),
        "created_at": updated_at,
    }
    on_upsert = {
        "n_samples": n_samples,
        "laeq": leq_at_hour("clock_hour"),
        "updated_at": updated_at,
    }
    columns = {
        name: F.when(is_stored, F.col(name)).otherwise(value)
        for name, value in on_insert.items()
    }
    columns |= {
        name: F.when(n_samples > 0, value).otherwise(F.col(name))
        for name, value in on_upsert.items()
    }
    return (
        hours.filter(is_stored | is_insert).withColumns(columns).select(*hourly.columns)
    )


def reported_hour_masks(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per station and local date; ``hour_mask`` has a bit set for each clock hour with a reading."""
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), clock.local_clock_hour("ts_utc", zone)
    )
    by_date = readings.groupBy(
        "station_id", clock.local_date("ts_utc", zone).alias("d_kst")
    )
    return by_date.agg(F.bit_or(hour_bit).alias("hour_mask"))


def filter_affected_readings(
    readings: DataFrame,
    changed: DataFrame,
    zone: str = LOCAL_ZONE,
    use_broadcast: bool = False,
) -> DataFrame:
    """Return the readings in the station-hours that contain a ``changed`` reading.

    Set ``use_broadcast`` only after checking that the changes are small enough to broadcast. Unaffected
    readings are then dropped during the scan.
    """
    hour_masks = reported_hour_masks(changed, zone)
    with_date = readings.withColumn("d_kst", clock.local_date("ts_utc", zone))
    join_keys = ["station_id", "d_kst"]
    joined = (
        with_date.join(F.broadcast(hour_masks), join_keys)
        if use_broadcast
        else join_aggregate(with_date, hour_masks, join_keys)
    )
    return joined.filter(
        F.getbit("hour_mask", clock.local_clock_hour("ts_utc", zone)) == 1
    ).select(*readings.columns)


def affected_hourly_laeq(
    readings: DataFrame,
    changed: DataFrame,
    zone: str = LOCAL_ZONE,
    use_broadcast: bool = False,
) -> DataFrame:
    """Compute ``hourly_laeq`` for the affected hours only, applying ``filter_affected_readings`` before aggregating."""
    return hourly_laeq(
        filter_affected_readings(readings, changed, zone, use_broadcast), zone
    )


def _leq_by_station_name(
    readings: DataFrame, stations: DataFrame, period: Column, output_col: str
) -> DataFrame:
    """Compute Leq per station name and period, sorted in that order. Readings are aggregated by id before the join."""
    by_id = readings.groupBy("station_id", period).agg(
        F.sum(to_energy("db_level")).alias("energy"), F.count("db_level").alias("n")
    )
    key = ["name", by_id.columns[1]]
    by_name = attach_station_names(by_id, stations).groupBy(*key)
    return by_name.agg(
        to_decibels(F.sum("energy") / F.sum("n")).alias(output_col)
    ).orderBy(*key)


def monthly_leq(
    readings: DataFrame, stations: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Compute Leq per station name and month. Month boundaries follow ``zone``, which defaults to UTC."""
    return _leq_by_station_name(
        readings,
        stations,
        clock.local_month("ts_utc", zone).alias("month_start"),
        "leq_month",
    )


def hour_of_day_leq(
    readings: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute Leq per station name and local clock hour, across all dates."""
    return _leq_by_station_name(
        readings,
        stations,
        clock.local_clock_hour("ts_utc", zone).alias("hour_local"),
        "leq_by_hour",
    )


def daily_levels(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute day, night and 24-hour levels per station and local date. The local clock hour determines daytime."""
    local_readings = readings.select(
        "station_id",
        clock.local_date("ts_utc", zone).alias("d_kst"),
        clock.is_day(clock.local_clock_hour("ts_utc", zone)).alias("is_day"),
        to_energy("db_level").alias("energy"),
    )
    is_day, energy = F.col("is_day"), F.col("energy")
    return local_readings.groupBy("station_id", "d_kst").agg(
        F.count_if(is_day).alias("n_day"),
        F.count_if(~is_day).alias("n_night"),
        round_level(to_decibels(F.avg(F.when(is_day, energy)))).alias("laeq_day"),
        round_level(to_decibels(F.avg(F.when(~is_day, energy)))).alias("laeq_night"),
        round_level(to_decibels(F.avg(energy))).alias("laeq_24h"),
    )


def day_night_totals(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute levels per station, local month and part of day, with subtotals labelled ``all``.

    Subtotals are rolled up from the energies at the finest grain, so the readings are aggregated only once.
    """
    base_totals = readings.groupBy(
        "station_id",
        clock.local_month("ts_utc", zone).alias("month"),
        clock.part_of_day(clock.local_clock_hour("ts_utc", zone)).alias("part"),
    ).agg(
        F.count("*").alias("n"),
        F.max("db_level").alias("top"),
        F.sum(to_energy("db_level")).alias("energy"),
    )
    grouping_sets = [
        ["station_id", *cols] for cols in (["month", "part"], ["month"], ["part"], [])
    ]
    totals = base_totals.groupingSets(grouping_sets, "station_id", "month", "part").agg(
        F.sum("n").alias("n_readings"),
        F.max("top").alias("max_level"),
        to_decibels(F.sum("energy") / F.sum("n")).alias("leq"),
    )
    return totals.select(
        "station_id",
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
        F.coalesce("part", F.lit("all")).alias("day_part"),
        "n_readings",
        "max_level",
        "leq",
    )


def weekday_weekend_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute weekday and weekend Leq, and their difference, per station and local clock hour."""
    local_readings = readings.select(
        "station_id",
        clock.local_clock_hour("ts_utc", zone).alias("hour_local"),
        clock.is_weekend(clock.local_date("ts_utc", zone)).alias("is_weekend"),
        "db_level",
    )
    is_weekend = F.col("is_weekend")
    level = F.col("db_level")
    profile = local_readings.groupBy("station_id", "hour_local").agg(
        F.count_if(~is_weekend).alias("n_weekday"),
        F.count_if(is_weekend).alias("n_weekend"),
        round_level(energy_mean(F.when(~is_weekend, level))).alias("leq_weekday"),
        round_level(energy_mean(F.when(is_weekend, level))).alias("leq_weekend"),
    )
    return profile.withColumn(
        "weekend_diff", F.col("leq_weekend") - F.col("leq_weekday")
    )


def rank_loudest_stations(
    readings: DataFrame, stations: DataFrame, top_n: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the ``top_n`` loudest registered stations per local month and part of day, breaking ties by lowest id.

    Spark applies the limit inside each task before it shuffles, so no task ranks the whole network.
    """
    by_station = readings.groupBy(
        "station_id",
        clock.local_month("ts_utc", zone).alias("month_start"),
        clock.part_of_day(clock.local_clock_hour("ts_utc", zone)).alias("day_part"),
    ).agg(
        F.count("*").alias("n_readings"),
        round_level(energy_mean("db_level")).alias("leq"),
    )
    rank_window = Window.partitionBy("month_start", "day_part").orderBy(
        F.desc("leq"), "station_id"
    )
    return (
        attach_station_names(by_station, stations)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "month_start",
            "day_part",
            "place",
            "station_id",
            "name",
            "n_readings",
            "leq",
        )
    )


def weekly_leq(hourly: DataFrame) -> DataFrame:
    """Compute weekly Leq from hourly levels, both with equal weights and weighted by sample count.

    An hour without a sample count has a weight of 1.
    """
    weight = F.greatest("n_samples", F.lit(1))
    weighted_leq = wide_range_decibels(
        lambda ref: F.sum(weight * to_energy("laeq", REFERENCE_LEVELS[ref]))
        / F.sum(weight)
    )
    return hourly.groupBy(
        "station_id", clock.week_start("ts_hour_kst").alias("week_start")
    ).agg(
        F.count("*").alias("n_hours"),
        F.sum(weight).alias("total_weight"),
        wide_range_energy_mean("laeq").alias("leq_by_time"),
        weighted_leq.alias("leq_by_samples"),
    )


def daily_lden(hourly: DataFrame) -> DataFrame:
    """Compute the day-evening-night level (Lden) per station and date; null unless all three periods have a level."""
    hours_with_date = hourly.select(
        "station_id",
        F.to_date("ts_hour_kst").alias("d_kst"),
        F.hour("ts_hour_kst").alias("hour"),
        "laeq",
    )
    period_levels = hours_with_date.groupBy("station_id", "d_kst").agg(
        F.count("*").cast("int").alias("n_hours"),
        *(
            wide_range_energy_mean(
                F.when(F.col("hour").isin(hours), F.col("laeq"))
            ).alias(period)
            for period, (hours, _) in RATING_PERIODS.items()
        ),
    )

    def mean_penalised_energy(ref: str) -> Column:
        periods = RATING_PERIODS.items()
        return (
            sum(
                to_energy(period, REFERENCE_LEVELS[ref] - penalty) * len(hours)
                for period, (hours, penalty) in periods
            )
            / 24
        )

    return period_levels.withColumn("lden", wide_range_decibels(mean_penalised_energy))
