"""Estimate station noise levels adjusted for network-wide date effects.

The two-way fixed effects model ``laeq_day = station level + date effect`` is fitted by least squares. A station's
level is the mean of its rows after subtracting their date effects, so the station terms can be eliminated. This
leaves one normal equation per calendar date, regardless of network size, and Spark sums these over the stations.

The summed system is sparse and its size is bounded by the number of dates, so it is collected to the driver once
and solved by conjugate gradients. The system is singular, and the solver returns the minimum-norm solution. Its
effects average 0 within each connected component of dates linked by shared stations, so the components need not
be computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.operators.trends import day_series
from sonolake.scratch import ScratchDir
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

# A task recursively halves any multi-station block that has more than this many stations or distinct dates.
_BLOCK_SIDE = 2_000

# Residuals below this tolerance, relative to the magnitude of the input sums, are treated as rounding error.
_NUMERICAL_TOLERANCE = 1e-13

Batches = Iterator[pa.RecordBatch]
MatrixVectorProduct = Callable[[np.ndarray], np.ndarray]


def _unpack_batch(
    batch: pa.RecordBatch, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the station index and date index of each daily row in the batch, and the row count per station."""
    sizes = batch["days"].value_lengths().to_numpy()
    return (
        np.repeat(np.arange(len(sizes)), sizes),
        np.searchsorted(days, batch["days"].flatten().to_numpy()),
        sizes,
    )


def _compute_date_overlaps(block: pa.RecordBatch, days: np.ndarray) -> Batches:
    """Yield a station block's contribution to the weighted date co-occurrence matrix, in sparse (COO) format."""
    station_idx, date_idx, sizes = _unpack_batch(block, days)
    dates, column_idx = np.unique(date_idx, return_inverse=True)
    if len(sizes) > 1 and max(len(sizes), len(dates)) > _BLOCK_SIDE:
        for half in (block[: len(sizes) // 2], block[len(sizes) // 2 :]):
            yield from _compute_date_overlaps(half, days)
        return
    incidence = np.zeros((len(sizes), len(dates)))
    np.add.at(incidence, (station_idx, column_idx), 1)
    overlaps = incidence.T @ (incidence / sizes[:, None])
    rows, cols = np.nonzero(overlaps)
    yield pa.record_batch(
        {"first": dates[rows], "second": dates[cols], "value": overlaps[rows, cols]}
    )


def _solve_by_conjugate_gradients(
    matvec: MatrixVectorProduct, target: np.ndarray, tolerance: float
) -> np.ndarray:
    solution = np.zeros_like(target)
    residual = target
    direction = target
    for _ in range(100 + 20 * len(target)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= tolerance**2:
            return solution
        product = matvec(direction)
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("The date effects did not converge.")


def _solve_effects(series: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the dates in ascending order and their fitted effects, in hundredths of a decibel."""
    exploded = series.selectExpr(
        "total / size(days) AS mean", "inline(arrays_zip(days, levels)) AS (day, level)"
    )
    by_date = exploded.groupBy("day").agg(
        F.count("*").alias("n"),
        F.expr("sum(level - mean) AS target"),
        F.expr("sum(abs(level)) AS scale"),
    )
    days, counts, target, scale = (
        column.to_numpy() for column in by_date.toArrow().sort_by("day").columns
    )
    partials = series.select("days").mapInArrow(
        lambda batches: (
            partial
            for batch in batches
            for partial in _compute_date_overlaps(batch, days)
        ),
        "first bigint, second bigint, value double",
    )
    rows, cols, overlap = (
        column.to_numpy()
        for column in partials.groupBy("first", "second").sum("value").toArrow()
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        return counts * effects - np.bincount(rows, overlap * effects[cols], len(days))

    return days, _solve_by_conjugate_gradients(
        matvec, target, _NUMERICAL_TOLERANCE * np.linalg.norm(scale)
    )


def date_adjusted_levels(daily: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each station's raw mean day level and its level adjusted for date effects."""
    rows = F.collect_list(F.struct("day", "level"))
    series = scratch.keep(
        day_series(daily)
        .groupBy("station_id")
        .agg(
            rows["day"].alias("days"),
            rows["level"].alias("levels"),
            F.sum("level").alias("total"),
        )
    )
    days, effects = _solve_effects(series)

    @F.arrow_udf("double")
    def sum_date_effects(station_days: pa.Array) -> pa.Array:
        station_idx, date_idx, _ = _unpack_batch(
            pa.record_batch({"days": station_days}), days
        )
        return pa.array(
            np.bincount(station_idx, effects[date_idx], len(station_days)), pa.float64()
        )

    n_days = F.size("days").cast("bigint")
    return series.select(
        "station_id",
        n_days.alias("n_days"),
        (F.col("total") / (n_days * 100)).alias("raw_mean"),
        ((F.col("total") - sum_date_effects("days")) / (n_days * 100)).alias(
            "adjusted_level"
        ),
    )
