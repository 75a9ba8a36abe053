"""Classify noise peaks as real events or sensor faults.

A real event is sustained, fluctuates and often shows up at neighbouring stations. A fault is an isolated spike, a
frozen value or an implausible level, often on a day when the sensor also had a dropout. A random forest is trained
on these features, using confirmed causes if provided, or else synthetic incidents injected into the readings.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.concurrency import run_concurrently
from sonolake.functions import clock
from sonolake.functions.acoustics import (
    to_decibels,
    to_energy,
    from_hundredths,
    to_hundredths,
    round_level,
)
from sonolake.functions.clock import LOCAL_ZONE, MICROS_PER_HOUR
from sonolake.models.incidents import DAYS_PER_INCIDENT, add_incidents
from sonolake.operators.joins import union_all
from sonolake.operators.neighbours import find_nearest_stations
from sonolake.operators.slices import CLOCK_HOUR_KEY, repartition_by_clock_hour
from sonolake.scratch import ScratchDir

# Plausibility bounds for roadside noise: the maximum hourly level and the minimum single reading.
IMPLAUSIBLE_THRESHOLD_DB = 120
DROPOUT_THRESHOLD_DB = 10

# Model features. Adjacent-hour and neighbour excess are ratios to the peak's excess; -1 marks a missing value.
_FEATURES = (
    "excess",
    "coalesce(greatest(adjacent_excess, neighbour_excess) / excess, -1)",
    "coalesce(adjacent_excess / excess, -1)",
    "coalesce(neighbour_excess / excess, -1)",
    "spikiness",
    "double(is_frozen)",
    "double(has_dropout)",
    "double(laeq)",
)

_STATION_HOUR_KEY = ["station_id", "ts_hour_kst"]
_EXAMPLES_PER_TASK = 50_000

# With fewer examples than this, some incident type is likely missing, so incidents are injected on more days.
_MIN_EXAMPLES = 30


def _compute_hourly_features(readings: DataFrame, zone: str) -> DataFrame:
    """Compute features per station-hour, including ``excess`` over ``usual``, the station's median at that clock hour.

    ``spikiness`` is 0 if energy is spread evenly over the hour's readings, and 1 if one reading accounts for all of it.
    """
    n, energy = F.count("*"), to_energy("db_level")
    partitioned = repartition_by_clock_hour(readings, zone)
    hourly = partitioned.groupBy(
        *CLOCK_HOUR_KEY, clock.local_hour_start("ts_utc", zone).alias("ts_hour_kst")
    ).agg(
        round_level(to_decibels(F.avg(energy))).alias("laeq"),
        F.coalesce(
            F.try_divide(F.max(energy) / F.avg(energy) - 1, n - 1), F.lit(0.0)
        ).alias("spikiness"),
        ((n >= 4) & (F.min("db_level") == F.max("db_level"))).alias("is_flat"),
        (F.min("db_level") < DROPOUT_THRESHOLD_DB).alias("has_dropout"),
    )
    level = F.col("laeq").cast("double")
    with_baseline = hourly.withColumn(
        "usual", F.median(level).over(Window.partitionBy(*CLOCK_HOUR_KEY))
    )
    return with_baseline.withColumn("excess", level - F.col("usual"))


def _pack_hours(hourly: DataFrame, is_notable: Column) -> DataFrame:
    """Collect ``days``, their ``levels`` and full ``notable`` records into arrays per station, clock hour and month."""
    day_level = F.struct(
        F.day("ts_hour_kst").alias("day"),
        to_hundredths("laeq").cast("int").alias("level"),
    )
    full_record = F.struct(
        "ts_hour_kst", "laeq", "excess", "spikiness", "is_flat", "has_dropout"
    )
    packed = hourly.groupBy(
        *CLOCK_HOUR_KEY, clock.month_start("ts_hour_kst").alias("month")
    ).agg(
        F.max("usual").alias("usual"),
        F.sort_array(F.collect_list(day_level)).alias("hours"),
        F.collect_list(F.when(is_notable, full_record)).alias("notable"),
    )
    return packed.withColumns(
        {"days": F.col("hours.day"), "levels": F.col("hours.level")}
    ).drop("hours")


def _with_witness_levels(lookups: DataFrame, packed: DataFrame) -> DataFrame:
    """Look up ``heard_laeq`` and ``excess`` for each ``witness`` station at its ``witness_hour``, where available."""
    keyed = lookups.withColumns(
        {
            "clock_hour": F.hour("witness_hour"),
            "month": clock.month_start("witness_hour"),
        }
    )
    joined = keyed.join(
        packed.withColumnRenamed("station_id", "witness"),
        ["witness", "clock_hour", "month"],
    )
    level = from_hundredths(
        F.expr("get(levels, int(array_position(days, day(witness_hour))) - 1)")
    )
    return joined.withColumns(
        {"heard_laeq": level, "excess": level.cast("double") - F.col("usual")}
    )


def build_peak_evidence(
    readings: DataFrame,
    neighbours: DataFrame,
    scratch: ScratchDir,
    min_excess_db: float = 6,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return each station-day's highest-excess hour with its features, if the excess is at least ``min_excess_db``.

    ``adjacent_excess`` is the maximum excess of the previous and next hours. ``neighbour_excess`` is the
    maximum across ``neighbours`` in the same hour. Each is null if there is no data for those hours.
    """
    is_notable = (F.col("excess") >= min_excess_db) | F.col("has_dropout")
    packed = scratch.keep(
        _pack_hours(_compute_hourly_features(readings, zone), is_notable)
    )
    hour_index = clock.wall_clock_micros("ts_hour_kst") / MICROS_PER_HOUR
    candidate = F.struct(
        "excess",
        (-hour_index).alias("earliness"),
        "ts_hour_kst",
        "laeq",
        "spikiness",
        "is_flat",
    )
    peaks = scratch.keep(
        packed.select("station_id", F.inline("notable"))
        .groupBy("station_id", F.to_date("ts_hour_kst"))
        .agg(
            F.max(candidate).alias("peak"),
            F.bool_or("has_dropout").alias("has_dropout"),
        )
        .select("station_id", "peak.*", "has_dropout")
        .filter(F.col("excess") >= min_excess_db)
    )
    adjacent_ts = F.expr(
        "explode(array(ts_hour_kst - INTERVAL 1 HOUR, ts_hour_kst + INTERVAL 1 HOUR))"
    )
    adjacent_keys = peaks.select(
        *_STATION_HOUR_KEY,
        "laeq",
        F.col("station_id").alias("witness"),
        adjacent_ts.alias("witness_hour"),
    )
    neighbour_keys = peaks.join(neighbours, "station_id").selectExpr(
        *_STATION_HOUR_KEY,
        "laeq",
        "neighbour_id AS witness",
        "ts_hour_kst AS witness_hour",
    )
    context = (
        _with_witness_levels(adjacent_keys.unionByName(neighbour_keys), packed)
        .groupBy(*_STATION_HOUR_KEY)
        .agg(
            F.expr("max(if(witness = station_id, excess, NULL)) AS adjacent_excess"),
            F.expr("max(if(witness != station_id, excess, NULL)) AS neighbour_excess"),
            F.expr("count_if(witness = station_id AND heard_laeq = laeq) AS n_repeats"),
        )
    )
    return peaks.join(context, _STATION_HOUR_KEY, "left").selectExpr(
        *_STATION_HOUR_KEY,
        "laeq",
        "excess",
        "adjacent_excess",
        "neighbour_excess",
        "spikiness",
        "is_flat OR coalesce(n_repeats, 0) >= if(laeq = floor(laeq), 2, 1) AS is_frozen",
        "has_dropout",
    )


def _is_fault_by_rule() -> Column:
    """Rule-based baseline: flag peaks that are implausible, frozen, or absent from adjacent hours and neighbours."""
    is_isolated = (
        "coalesce(greatest(adjacent_excess, neighbour_excess), 0) < excess / 4"
    )
    return F.expr(f"laeq >= {IMPLAUSIBLE_THRESHOLD_DB} OR is_frozen OR {is_isolated}")


def _with_features(evidence: DataFrame) -> DataFrame:
    return evidence.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, _FEATURES)))
    )


def _fit_classifier(examples: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest, or return ``None`` if either class is missing.

    Bootstrap sampling depends on row position, so the examples are first partitioned and sorted deterministically.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) != 2:
        return None
    partitioned = examples.repartition(
        math.ceil(sum(class_counts.values()) / _EXAMPLES_PER_TASK), *_STATION_HOUR_KEY
    )
    training = _with_features(
        partitioned.sortWithinPartitions(*_STATION_HOUR_KEY, "label")
    )
    return RandomForestClassifier(numTrees=50, maxDepth=7, seed=1).fit(training)


def _with_predicted_causes(
    evidence: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    if model is None:
        scored = evidence
        probability = F.lit(None).cast("double")
    else:
        scored = model.transform(_with_features(evidence))
        probability = vector_to_array("probability")[1]
    cause = (
        F.when(probability > 0.5, "fault")
        .when(probability <= 0.5, "event")
        .otherwise("unknown")
    )
    return scored.select(
        *evidence.columns, probability.alias("fault_probability"), cause.alias("cause")
    )


class PeakClassificationResult(NamedTuple):
    """The classified ``peaks`` and a single-row ``score`` with evaluation metrics for the held-out stations."""

    peaks: DataFrame
    score: DataFrame


def classify_peaks(
    readings: DataFrame,
    stations: DataFrame,
    scratch: ScratchDir,
    confirmed: DataFrame | None = None,
) -> PeakClassificationResult:
    """Add a ``fault_probability`` and a ``cause`` (``fault`` or ``event``) to each row of ``build_peak_evidence``.

    ``confirmed`` optionally provides ``is_fault`` labels, keyed by ``station_id`` and ``ts_hour_kst``. A quarter of
    the stations are held out of training; the score reports ``accuracy`` on their labelled peaks, along with that
    of a rule-based baseline. If the training data lacks either class, no model is fitted and every cause is
    ``unknown``.
    """
    neighbours = scratch.keep(find_nearest_stations(stations, scratch))

    def label_peaks(source_readings: DataFrame, ground_truth: DataFrame) -> DataFrame:
        labels = ground_truth.select(
            *_STATION_HOUR_KEY, F.col("is_fault").cast("double").alias("label")
        ).dropna()
        return scratch.keep(
            build_peak_evidence(source_readings, neighbours, scratch).join(
                labels, _STATION_HOUR_KEY
            )
        )

    def build_examples() -> DataFrame:
        if confirmed is not None:
            return label_peaks(readings, confirmed)
        batches = []
        for turn in range(DAYS_PER_INCIDENT):
            batches.append(
                label_peaks(*add_incidents(readings, neighbours, scratch, turn=turn))
            )
            if not 0 < union_all(batches).count() < _MIN_EXAMPLES:
                break
        return union_all(batches)

    labelled, evidence = run_concurrently(
        readings.sparkSession,
        build_examples,
        lambda: build_peak_evidence(readings, neighbours, scratch),
    )
    is_held_out = F.pmod(F.xxhash64("station_id"), F.lit(4)) == 0
    model = _fit_classifier(labelled.filter(~is_held_out))
    is_fault = F.col("label") == 1
    score = _with_predicted_causes(labelled.filter(is_held_out), model).agg(
        F.count("*").alias("n_peaks"),
        F.avg(
            (F.col("cause") == F.when(is_fault, "fault").otherwise("event")).cast("int")
        ).alias("accuracy"),
        F.avg((_is_fault_by_rule() == is_fault).cast("int")).alias("rule_accuracy"),
    )
    return PeakClassificationResult(_with_predicted_causes(evidence, model), score)
