"""Decibel arithmetic.

Levels are logarithmic, so they are averaged as energies: 60 dB and 70 dB give 67.4 dB, not 65.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sonolake.functions.columns import ColumnOrName, as_column

LEVEL_TYPE = "decimal(6,2)"
READING_TYPE = "decimal(5,2)"

# Any reading's energy fits in a double, but hourly and daily levels can reach ±9999.99 dB. Their energies are
# computed relative to each of these reference levels, keyed by column name; every mean is within 2,500 dB of one.
REFERENCE_LEVELS = {
    f"energy_{index}": level
    for index, level in enumerate((0, 5_000, -5_000, 10_000, -10_000))
}


def to_energy(level: ColumnOrName, reference: int = 0) -> Column:
    """Convert a level to relative sound energy, ``10^((level - reference)/10)``."""
    return F.exp((as_column(level).cast("double") - reference) * (math.log(10) / 10))


def to_decibels(relative_energy: ColumnOrName) -> Column:
    """Convert relative sound energy to a level in decibels."""
    return F.log10(relative_energy) * 10


def energy_mean(level: ColumnOrName) -> Column:
    """Aggregate equally weighted levels into the equivalent continuous level (LAeq), ignoring nulls."""
    return to_decibels(F.avg(to_energy(level)))


def wide_range_energies(level: ColumnOrName) -> dict[str, Column]:
    """Return a level's energy relative to each of the ``REFERENCE_LEVELS``."""
    return {
        name: to_energy(level, reference)
        for name, reference in REFERENCE_LEVELS.items()
    }


def wide_range_decibels(get_mean_energy: Callable[[str], Column]) -> Column:
    """Get the mean energy for each key of ``REFERENCE_LEVELS`` and convert the first in-range one to decibels."""
    means = (
        (get_mean_energy(name), reference)
        for name, reference in REFERENCE_LEVELS.items()
    )
    return F.coalesce(
        *(
            F.when(mean.between(1e-260, 1e260), to_decibels(mean) + reference)
            for mean, reference in means
        )
    )


def wide_range_energy_mean(level: ColumnOrName) -> Column:
    """Aggregate hourly or daily levels like ``energy_mean``, with a finite result for any storable level."""
    return wide_range_decibels(
        lambda name: F.avg(to_energy(level, REFERENCE_LEVELS[name]))
    )


def to_hundredths(level: ColumnOrName) -> Column:
    """Convert a stored level to integer hundredths of a decibel for exact arithmetic."""
    return F.rint(as_column(level).cast("double") * 100).cast("bigint")


def from_hundredths(hundredths: ColumnOrName, level_type: str = LEVEL_TYPE) -> Column:
    """Convert hundredths of a decibel to a decimal level, or null on overflow."""
    return (as_column(hundredths).try_cast("int") * F.expr("0.01")).try_cast(level_type)


def round_level(level: ColumnOrName) -> Column:
    """Round a computed level to storage precision: two decimal places, half away from zero.

    Going through an integer is several times faster than casting a double to a decimal.
    """
    level = as_column(level)
    return from_hundredths(level * 100 + F.signum(level) * 0.5)


def mean_to_tenths(level: ColumnOrName) -> Column:
    """Aggregate decimal levels into their arithmetic mean, rounded to one decimal place, half away from zero.

    ``avg`` would round to six places first, and this double rounding can change the last digit.
    """
    return F.try_divide(F.sum(level), F.count(level)).try_cast("decimal(6,1)")
