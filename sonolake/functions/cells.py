"""Parse numbers, dates, names and periods from spreadsheet cell text.

Spark's built-in casts are too lenient (accepting ``nan`` and ``7d`` as numbers, ``2025`` as a date), so each value
is validated against a regex first. Text that does not match parses to null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sonolake.functions.columns import ColumnOrName, as_column

# The publisher's sheet name suffix ("hourly") and the year-month format used in titles.
SHEET_NAME_SUFFIX = "(시간별)"
PERIOD_PATTERN = r"(?U)([0-9]{4})\s*년\s*([0-9]{1,2})\s*월"
PERIOD_MARKER = "년"

# The characters with Unicode's White_Space property, which is also what ``(?U)\s`` matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = (
    r"(?U)^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

DATE_FORMATS = ("yyyy-M-d", "yyyy.M.d", "yyyy/M/d", "yyyyMMdd")

# Maps each date format field to its regex. All other characters in a format match literally.
_DATE_FIELDS = {
    "yyyy": "(?!0000)(?<y>[0-9]{4})",
    "MM": "(?<M>[0-9]{2})",
    "M": "(?<M>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
}


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_filled(cell: ColumnOrName) -> Column:
    """Check whether a cell contains a non-whitespace character."""
    return as_column(cell).rlike(r"(?U)\S")


def parse_number(cell: ColumnOrName) -> Column:
    """Parse an ASCII decimal number in a cell as a double."""
    return F.when(
        as_column(cell).rlike(_NUMBER_PATTERN), strip_whitespace(cell).cast("double")
    )


def parse_level(cell: ColumnOrName) -> Column:
    """Parse a level like ``parse_number``, also accepting a comma as the decimal separator."""
    return parse_number(F.replace(cell, F.lit(","), F.lit(".")))


def round_to_hundredths(level: ColumnOrName) -> Column:
    """Convert a parsed level to hundredths of a decibel, rounded half to even, or null if it is not finite.

    The result is a double so that a level too large to store can be distinguished from non-numeric text.
    """
    return F.when(F.abs(level) < float("inf"), F.rint(as_column(level) * 100))


def parse_hour_label(header: ColumnOrName) -> Column:
    """Parse a numeric header as an hour label from 1 to 24, rounding half to even."""
    label = F.rint(parse_number(header))
    return F.when(label.between(1, 24), label.try_cast("int"))


def _date_pattern(date_format: str) -> str:
    """Build the regex for a date format. Trailing text after a space or ``T`` is treated as a time of day."""
    tokens = re.findall("|".join([*_DATE_FIELDS, "."]), date_format)
    if sorted(token[0] for token in tokens if token in _DATE_FIELDS) != ["M", "d", "y"]:
        raise ValueError(
            f"A date format needs one each of yyyy, M or MM, and d or dd: {date_format}"
        )
    return (
        r"(?sU)^\s*+"
        + "".join(_DATE_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"(?:[ T].*+|\s*+)\z"
    )


def parse_date(cell: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a cell using the first format that yields a valid date, ignoring any time of day."""
    cell = as_column(cell)
    return F.coalesce(
        *(
            F.when(
                cell.rlike(pattern),
                F.regexp_replace(cell, pattern, "${y}-${M}-${d}").try_cast("date"),
            )
            for pattern in map(_date_pattern, formats)
        )
    )


def parse_period(cell: ColumnOrName) -> tuple[Column, Column]:
    """Extract the year and month of the first period in a cell. The month is not validated."""
    year, month = (
        F.regexp_extract(cell, PERIOD_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return year, month


def clean_station_name(sheet_name: ColumnOrName) -> Column:
    """Extract the station name from a sheet name, without case or Unicode normalisation."""
    return strip_whitespace(F.replace(sheet_name, F.lit(SHEET_NAME_SUFFIX), F.lit("")))
