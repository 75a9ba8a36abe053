"""Impute missing night levels from day levels.

The day-to-night drop in level depends on the location. The model therefore uses each station's median drop,
which is robust to swapped or mistyped levels, shrunk slightly towards the network mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.operators.joins import join_aggregate

# Prior weight of the network mean, as an equivalent number of dates in the station's own history.
_PRIOR_DATES = 0.05


def estimate_night_levels(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add a ``predicted`` night level to the daily ``targets``, and a ``baseline`` using only the network mean gap."""
    gaps = training.select(
        "station_id", F.expr("double(laeq_night - laeq_day) AS gap")
    ).dropna()
    network_gap = gaps.agg(F.coalesce(F.avg("gap"), F.lit(0.0))).scalar()
    by_station = gaps.groupBy("station_id").agg(
        F.median("gap").alias("own_gap"), F.count("*").alias("n")
    )
    joined = join_aggregate(targets, by_station, "station_id", "left").select(
        "*", network_gap.alias("network_gap")
    )
    station_weight = F.col("n") / (F.col("n") + _PRIOR_DATES)
    baseline = F.col("laeq_day") + F.col("network_gap")
    correction = F.coalesce(
        station_weight * (F.col("own_gap") - F.col("network_gap")), F.lit(0.0)
    )
    return joined.select(
        *targets.columns,
        baseline.alias("baseline"),
        (baseline + correction).alias("predicted"),
    )


def impute_with_holdout(daily: DataFrame, test_every: int = 5) -> DataFrame:
    """Estimate night levels for ``missing`` rows, and for held-out ``test`` rows to evaluate accuracy.

    Dates whose day of the month is divisible by ``test_every`` are held out of training.
    """
    role = F.when(F.col("laeq_night").isNull(), "missing").when(
        F.dayofmonth("d_kst") % test_every == 0, "test"
    )
    rows = daily.filter(F.col("laeq_day").isNotNull()).withColumn("role", role)
    estimates = estimate_night_levels(
        rows.filter(F.col("role").isNull()), rows.filter(F.col("role").isNotNull())
    )
    return estimates.select(
        "station_id", "d_kst", "role", "laeq_night", "baseline", "predicted"
    )
