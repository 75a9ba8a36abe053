"""Generate labelled training data for peak causes by injecting synthetic faults and events into real readings.

Confirmed causes are rare, but the effect of a fault or event on readings is known. An injected incident has a
ground-truth label that is independent of the features the model is later trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.acoustics import READING_TYPE
from sonolake.functions.clock import LOCAL_ZONE
from sonolake.operators.joins import spread
from sonolake.operators.slices import CLOCK_HOUR_KEY, repartition_by_clock_hour
from sonolake.scratch import ScratchDir

# One in this many station-days gets an incident, few enough to leave each station's baseline levels unchanged.
DAYS_PER_INCIDENT = 6

# Incident type -> (is_fault, min hours, max hours, min gain in dB, max gain in dB).
_INCIDENT_TYPES = {
    "spike": (True, 1, 1, 8, 30),
    "overload": (True, 1, 1, 60, 120),
    "frozen": (True, 2, 5, 8, 25),
    "roadworks": (False, 2, 5, 8, 22),
    "convoy": (False, 1, 1, 8, 22),
    "festival": (False, 2, 5, 8, 22),
}
_TYPES_AFFECTING_NEIGHBOURS = ("convoy", "festival")


def _deterministic_uniform(salt: str, *keys: str) -> Column:
    """Hash the salt, station, date and any extra key columns to a uniform value in [0, 1)."""
    return F.pmod(
        F.xxhash64(F.lit(salt), "station_id", "d_kst", *keys), F.lit(1 << 20)
    ) / (1 << 20)


def _generate_incident_hours(dated_readings: DataFrame, turn: int) -> DataFrame:
    """Return one row per incident hour, with its ``gain`` in decibels and the day's mean level as ``usual``."""
    types_sql = ", ".join(
        f"struct('{kind}', {', '.join(map(str, spec))})"
        for kind, spec in _INCIDENT_TYPES.items()
    )
    fields = "kind: string, is_fault: boolean, shortest: int, longest: int, least: int, most: int"
    sampled_type = F.expr(f"cast(array({types_sql}) AS array<struct<{fields}>>)")[
        (_deterministic_uniform("kind") * len(_INCIDENT_TYPES)).cast("int")
    ]
    start = (_deterministic_uniform("start") * 20).cast("int")
    duration = F.col("shortest") + (
        _deterministic_uniform("length") * (F.col("longest") - F.col("shortest") + 1)
    ).cast("int")
    return (
        dated_readings.filter(
            F.floor(_deterministic_uniform("day") * DAYS_PER_INCIDENT) == turn
        )
        .groupBy("station_id", "d_kst")
        .agg(F.avg("db_level").cast("double").alias("usual"))
        .select("*", F.inline(F.array(sampled_type)))
        .withColumn(
            "gain",
            F.col("least")
            + _deterministic_uniform("gain") * (F.col("most") - F.col("least")),
        )
        .withColumn("hour", F.explode(F.sequence(start, start + duration - 1)))
    )


def add_incidents(
    readings: DataFrame,
    neighbours: DataFrame,
    scratch: ScratchDir,
    zone: str = LOCAL_ZONE,
    turn: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the readings with incidents injected, and ``is_fault`` labels by ``station_id`` and ``ts_hour_kst``.

    A spike or overload affects the first minutes of an hour, and a frozen sensor repeats one high level. An event
    varies between readings, and some types propagate to ``neighbours`` with attenuated gain. The returned readings
    have the layout produced by ``repartition_by_clock_hour``. Each ``turn`` in ``range(DAYS_PER_INCIDENT)`` selects
    a disjoint sample of station-days.
    """
    date = clock.local_date("ts_utc", zone)
    incidents = scratch.keep(
        _generate_incident_hours(readings.withColumn("d_kst", date), turn)
    )
    propagated = incidents.filter(
        F.col("kind").isin(*_TYPES_AFFECTING_NEIGHBOURS)
    ).join(neighbours, "station_id")
    propagated = propagated.withColumns(
        {
            "gain": F.col("gain")
            * (0.5 + 0.5 * _deterministic_uniform("reach", "neighbour_id")),
            "station_id": F.col("neighbour_id"),
        }
    )
    strongest_effect = F.max(F.struct("gain", "kind", "usual")).alias("effect")
    combined = incidents.unionByName(
        propagated.select(*incidents.columns)
    ).withColumnRenamed("hour", "clock_hour")
    # This side determines the join's parallelism, so repartition it to match the readings.
    effects = (
        spread(combined, *CLOCK_HOUR_KEY, n_rows=readings.count())
        .groupBy(*CLOCK_HOUR_KEY, "d_kst")
        .agg(strongest_effect)
        .filter(F.col("d_kst").isNotNull())
        .groupBy(*CLOCK_HOUR_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("d_kst", "effect"))).alias(
                "by_date"
            )
        )
    )
    partitioned = repartition_by_clock_hour(readings, zone)
    joined = partitioned.join(
        effects.hint("shuffle_hash"), CLOCK_HOUR_KEY, "left"
    ).withColumn("d_kst", date)
    joined = joined.withColumn("effect", F.try_element_at("by_date", "d_kst")).select(
        "*", "effect.*"
    )

    level = F.col("db_level")
    gain = F.col("gain")
    kind = F.col("kind")
    simulated_level = (
        F.when(kind == "frozen", F.col("usual") + gain)
        .when(
            kind.isin("spike", "overload"),
            F.when(F.pmod(F.unix_seconds("ts_utc"), F.lit(3600)) < 300, level + gain),
        )
        .otherwise(
            level + gain * (0.75 + 0.5 * _deterministic_uniform("swell", "ts_utc"))
        )
    )
    augmented = joined.withColumn(
        "db_level", F.coalesce(simulated_level.try_cast(READING_TYPE), level)
    )
    hour_start = clock.label_to_wall_clock("d_kst", F.col("hour") + 1).alias(
        "ts_hour_kst"
    )
    return augmented.select(*partitioned.columns), incidents.select(
        "station_id", hour_start, "is_fault"
    )
