"""Distribution statistics for levels: percentiles, outliers, sigma-clipped means and distinct station counts.

Readings have two decimal places, so any number of them reduces to a histogram of bounded size. That makes
exact percentiles as cheap as a sketch, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.acoustics import (
    READING_TYPE,
    to_decibels,
    to_energy,
    from_hundredths,
    to_hundredths,
)
from sonolake.functions.clock import LOCAL_ZONE
from sonolake.functions.columns import evaluate_once, let

# Maps each exceedance level to its decile: 9 tenths of all readings are at or below L10, for example.
EXCEEDANCE_DECILES = {"l10": 9, "l50": 5, "l90": 1}

# HyperLogLog sketches with 2^14 registers have a standard error under one percent.
_SKETCH_BITS = 14


def _compute_exceedance_levels(
    readings: DataFrame, group_cols: Sequence[Column]
) -> DataFrame:
    histogram = readings.groupBy(*group_cols, "db_level").agg(F.count("*").alias("n"))
    group_names = histogram.columns[:-2]
    window = Window.partitionBy(*group_names).orderBy("db_level")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative.groupBy(*group_names).agg(
        F.sum("n").alias("n_readings"),
        *(
            F.expr(f"min(if(reached * 10 >= total * {decile}, db_level, NULL))").alias(
                name
            )
            for name, decile in EXCEEDANCE_DECILES.items()
        ),
    )


def percentile_levels(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the levels exceeded by 10, 50 and 90 percent of readings per station and local month, by nearest rank."""
    return _compute_exceedance_levels(
        readings,
        [F.col("station_id"), clock.local_month("ts_utc", zone).alias("month_start")],
    )


def network_percentiles(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute L10, L50 and L90 across all stations, by local month and clock hour."""
    month = clock.local_month("ts_utc", zone)
    hour = clock.local_clock_hour("ts_utc", zone)
    return _compute_exceedance_levels(
        readings, [month.alias("month_start"), hour.alias("hour_local")]
    )


def estimate_active_stations(
    readings: DataFrame, loud_threshold: float = 75, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate how many stations reported, and how many reached ``loud_threshold``, per day, week and month.

    Two HyperLogLog sketches are built per date, then unioned into weeks and months.
    """
    station_days = readings.groupBy(
        "station_id", clock.local_date("ts_utc", zone).alias("date")
    ).agg(
        F.count("*").alias("n"), (F.max("db_level") >= loud_threshold).alias("is_loud")
    )
    daily_sketches = station_days.groupBy("date").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_agg("station_id", _SKETCH_BITS).alias("active"),
        F.hll_sketch_agg(
            F.when(F.col("is_loud"), F.col("station_id")), _SKETCH_BITS
        ).alias("loud"),
    )
    start_dates = F.array("date", clock.week_start("date"), clock.month_start("date"))
    periods = F.explode(
        F.map_from_arrays(F.lit(["day", "week", "month"]), start_dates)
    ).alias("grain", "period_start")
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("n_active"),
            F.hll_sketch_estimate(F.hll_union_agg("loud")).alias("n_loud"),
        )
    )


def find_hourly_outliers(
    hourly: DataFrame, mad_threshold: int = 5, min_rows: int = 10
) -> DataFrame:
    """Return hours more than ``mad_threshold`` median absolute deviations from their station and clock hour's median.

    Uses the lower median. Each group has one row per date, and both medians share a single shuffle.
    """
    group_window = Window.partitionBy("station_id", "hour")
    median_rank = "(n + 1) div 2"

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        ordered_window = group_window.orderBy(value_col)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = df.withColumns(
            {
                "place": F.row_number().over(ordered_window),
                "n": F.count("*").over(full_window),
            }
        )
        return ranked.withColumn(
            output_col,
            F.max(F.expr(f"if(place = {median_rank}, {value_col}, NULL)")).over(
                full_window
            ),
        )

    levels = hourly.select(
        "station_id",
        "ts_hour_kst",
        F.hour("ts_hour_kst").alias("hour"),
        to_hundredths("laeq").alias("level"),
    )
    deviations = with_median(levels, "level", "median").withColumn(
        "distance", F.expr("abs(level - median)")
    )
    outliers = with_median(deviations, "distance", "mad").filter(
        (F.col("n") >= min_rows)
        & (F.col("mad") > 0)
        & (F.col("distance") > F.col("mad") * mad_threshold)
    )
    return outliers.select(
        "station_id",
        "ts_hour_kst",
        from_hundredths("level").alias("laeq"),
        from_hundredths("median").alias("usual_laeq"),
        from_hundredths("mad", "decimal(7,2)").alias("mad"),
        F.expr("if(level > median, 'loud', 'quiet')").alias("direction"),
    )


def _sigma_clip_once(bins: Column, sigmas: int) -> Column:
    """Keep the histogram bins within ``sigmas`` standard deviations of the mean, using exact integer arithmetic."""
    exact_type = "decimal(38,0)"

    def accumulate(acc: Column, bin_: Column) -> Column:
        total = bin_["n"] * bin_["level"]
        terms = {
            "n": bin_["n"],
            "total": total,
            "squares": total.cast(exact_type) * bin_["level"],
        }
        return F.struct(
            *((acc[name] + term).alias(name) for name, term in terms.items())
        )

    def drop_outliers(sums: Column) -> Column:
        n, total = sums["n"], sums["total"]

        def filter_bins(limit: Column) -> Column:
            return F.filter(
                bins,
                lambda bin_: (diff := (n * bin_["level"] - total).cast(exact_type))
                * diff
                <= limit,
            )

        return let(
            (sums["squares"] * n - total.cast(exact_type) * total) * sigmas**2,
            filter_bins,
        )

    initial_sums = F.expr(
        f"struct(0L AS n, 0L AS total, cast(0 AS {exact_type}) AS squares)"
    )
    return F.aggregate(bins, initial_sums, accumulate, drop_outliers)


def _sigma_clip_until_converged(bins: Column, sigmas: int) -> Column:
    """Sigma-clip until convergence. Every iteration but the last removes a bin, so one iteration per bin suffices."""

    def clip_step(state: Column, _bin: Column) -> Column:
        clipped = F.struct(
            _sigma_clip_once(state["kept"], sigmas).alias("kept"),
            F.size(state["kept"]).alias("before"),
        )
        return F.when(F.size(state["kept"]) == state["before"], state).otherwise(
            clipped
        )

    return F.aggregate(
        bins, F.struct(bins.alias("kept"), F.lit(0).alias("before")), clip_step
    )["kept"]


def sigma_clipped_leq(readings: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each station's Leq after iteratively removing readings beyond ``sigmas`` standard deviations.

    All iterations run on the station's histogram, so the readings are scanned once.
    """
    bins = readings.groupBy("station_id", to_hundredths("db_level").alias("level")).agg(
        F.count("*").alias("n")
    )
    histograms = bins.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("level", "n"))).alias("bars")
    )
    bins_with_bounds = histograms.withColumn(
        "kept",
        evaluate_once(_sigma_clip_until_converged(F.col("bars"), sigmas)["level"]),
    ).selectExpr(
        "station_id",
        "kept[0] AS lowest",
        "element_at(kept, -1) AS highest",
        "inline(bars)",
    )
    n_inliers = F.expr("if(level BETWEEN lowest AND highest, n, 0)")
    return bins_with_bounds.groupBy("station_id").agg(
        F.sum("n").alias("n_readings"),
        F.sum(n_inliers).alias("n_kept"),
        from_hundredths(F.min("lowest"), READING_TYPE).alias("min_kept"),
        from_hundredths(F.max("highest"), READING_TYPE).alias("max_kept"),
        to_decibels(
            F.sum(n_inliers * to_energy(F.col("level") / 100)) / F.sum(n_inliers)
        ).alias("leq_kept"),
    )
