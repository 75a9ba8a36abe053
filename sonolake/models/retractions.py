"""Predict which live readings are spuriously high, using the feed's own corrections as labels.

A spurious reading is far above its station's recent levels. Features compare each reading only with messages
received before it, so it can be scored on arrival.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.operators.slices import ROWS_PER_SLICE, slice_readings
from sonolake.scratch import ScratchDir
from sonolake.streaming.feed import (
    READING_KEY,
    VERSION_COLUMNS,
    filter_complete_messages,
)

# Lookback size: a reading is compared with this many preceding messages from its station.
RECENT_MESSAGES = 5

# Model features. Differences are clamped, and a level beyond any microphone's range is a sentinel value, not a spike.
_FEATURES = (
    "greatest(0, least(coalesce(over_median, 0), 20))",
    "greatest(0, least(coalesce(over_latest, 0), 20))",
    "double(over_median IS NULL)",
    "double(first_level > 200)",
)


def with_recent_levels(
    messages: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add a ``recent`` array with the levels of the station's preceding messages, oldest first.

    Each station's messages are partitioned into slices by arrival time. Each slice is padded with the last few
    messages of the preceding slices, so no window partition has to hold a station's full history.
    """
    by_arrival = messages.withColumns(
        {"measured": F.col("ts_utc"), "ts_utc": F.col("received_at")}
    )
    sliced = slice_readings(by_arrival, rows_per_slice).withColumn(
        "ts_utc", F.col("measured")
    )
    slice_window = Window.partitionBy("station_id", "slice")
    recency_rank = F.row_number().over(
        slice_window.orderBy(*map(F.desc, VERSION_COLUMNS))
    )
    tails = (
        sliced.withColumn("from_end", recency_rank)
        .filter(F.col("from_end") <= RECENT_MESSAGES)
        .groupBy("station_id", "slice")
        .agg(F.collect_list(F.struct(*VERSION_COLUMNS, "db_level")).alias("tail"))
    )
    lookback_window = (
        Window.partitionBy("station_id")
        .orderBy("slice")
        .rowsBetween(-RECENT_MESSAGES, -1)
    )
    overlap = tails.withColumn(
        "tail", F.flatten(F.collect_list("tail").over(lookback_window))
    )
    padded = sliced.unionByName(
        overlap.select("station_id", "slice", F.inline("tail")),
        allowMissingColumns=True,
    )
    level = F.col("db_level").cast("double")
    ordered_window = slice_window.orderBy(*VERSION_COLUMNS)
    lagged = F.array(
        *(
            F.lag(level, offset).over(ordered_window)
            for offset in range(RECENT_MESSAGES, 0, -1)
        )
    )
    original_rows = padded.withColumn("recent", lagged).filter(
        F.col("ts_utc").isNotNull()
    )
    return original_rows.select(
        *messages.columns, F.array_compact("recent").alias("recent")
    )


def _build_labelled_readings(
    messages: DataFrame, in_training: Column, drop_db: float
) -> DataFrame:
    """Return each reading's features, its final ``is_retracted`` outcome and its training ``label``.

    ``label`` uses only the messages matching ``in_training``, and is null if the reading has none.
    """
    sorted_levels = F.sort_array("recent")
    size = F.size("recent")
    median = (
        F.get(sorted_levels, F.shiftright(size - 1, 1))
        + F.get(sorted_levels, F.shiftright(size, 1))
    ) / 2
    level = F.col("db_level")
    version = F.struct(*VERSION_COLUMNS, "db_level")
    excesses = (level - median).alias("over_median"), (
        level - F.get("recent", size - 1)
    ).alias("over_latest")
    features = F.struct(*VERSION_COLUMNS, level, *excesses)
    readings = messages.groupBy(*READING_KEY).agg(
        F.min(features).alias("first"),
        F.max(version).alias("last"),
        F.max(F.when(in_training, version)).alias("last_known"),
    )
    return readings.selectExpr(
        *READING_KEY,
        "first.db_level AS first_level",
        "first.over_median",
        "first.over_latest",
        f"first.db_level - last.db_level >= {drop_db} AS is_retracted",
        f"double(first.db_level - last_known.db_level >= {drop_db}) AS label",
    )


def score_retraction_risk(
    feed: DataFrame, train_before: datetime, scratch: ScratchDir, drop_db: float = 10
) -> DataFrame:
    """Train on messages received before ``train_before``, and score the readings first received at or after it.

    A reading ``is_retracted`` if its last message is at least ``drop_db`` below its first. If the training data
    lacks either class, no model is fitted and ``risk`` falls back to the Laplace-smoothed retraction rate.
    """
    messages = scratch.keep(filter_complete_messages(feed).distinct())
    in_training = F.col("received_at") < clock.instant_literal(train_before)
    readings = scratch.keep(
        _build_labelled_readings(with_recent_levels(messages), in_training, drop_db)
    )
    with_features = readings.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, _FEATURES)))
    )
    training = with_features.filter("label IS NOT NULL")
    new_readings = with_features.filter("label IS NULL")
    n_total, n_retracted = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    risk = F.lit((n_retracted + 1) / (n_total + 2))
    if 0 < n_retracted < n_total:
        new_readings = (
            LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-5)
            .fit(training)
            .transform(new_readings)
        )
        risk = vector_to_array("probability")[1]
    return new_readings.select(
        *READING_KEY, "first_level", "is_retracted", risk.alias("risk")
    )
