"""Station registry operations: new stations, coordinates, name variants, and retire and rekey requests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import geo
from sonolake.operators.joins import join_aggregate, union_all
from sonolake.operators.merges import get_latest_rows
from sonolake.operators.numbering import number_rows
from sonolake.scratch import ScratchDir


def distinct_station_names(*deliveries: DataFrame) -> DataFrame:
    """Return the distinct non-null ``station_name`` values across all DataFrames, without normalising them."""
    return (
        union_all(
            rows.select(F.col("station_name").alias("name")) for rows in deliveries
        )
        .dropna()
        .distinct()
    )


def build_new_stations(
    stations: DataFrame, names: DataFrame, last_id: int, scratch: ScratchDir
) -> DataFrame:
    """Build registry rows for unregistered ``names``, which must be distinct.

    New stations get the placeholder location and consecutive ids after ``last_id``, in name order.
    """
    new_names = names.join(stations.select("name"), "name", "anti")
    numbered = number_rows(new_names, ["name"], "station_id", scratch, after=last_id)
    return numbered.select("station_id", "name", geo.placeholder_point().alias("geom"))


def with_station_coordinates(stations: DataFrame) -> DataFrame:
    """Flatten ``geom`` into ``lat`` and ``lon`` columns, which are null where missing or NaN."""
    return stations.selectExpr(
        "station_id",
        "name",
        "nanvl(geom.lat, NULL) AS lat",
        "nanvl(geom.lon, NULL) AS lon",
    )


def filter_located_stations(stations: DataFrame) -> DataFrame:
    """Keep stations with valid, non-placeholder coordinates."""
    has_location = geo.is_on_earth("lon", "lat") & ~geo.is_placeholder("lon", "lat")
    return stations.select("station_id", "geom.lon", "geom.lat").where(has_location)


def apply_coordinates(
    stations: DataFrame, coordinates: DataFrame, on: str = "station_id"
) -> DataFrame:
    """Update each station to its latest valid coordinates, if it has any, and flag it as ``surveyed``.

    ``coordinates`` must have ``survey_id``, ``lon``, ``lat`` and the join key ``on`` (``station_id`` or ``name``).
    """
    valid_coordinates = coordinates.where(geo.is_on_earth("lon", "lat")).select(
        on, "survey_id", "lon", "lat"
    )
    is_surveyed = F.col("lon").isNotNull()
    return stations.join(
        get_latest_rows(valid_coordinates, [on], ["survey_id"]), on, "left"
    ).select(
        "station_id",
        "name",
        F.when(is_surveyed, geo.point("lon", "lat"))
        .otherwise(F.col("geom"))
        .alias("geom"),
        is_surveyed.alias("surveyed"),
    )


def _normalise_name(column: str) -> Column:
    """NFKC-normalise and lowercase a name, and remove whitespace. Uses a UDF as Spark has no Unicode normaliser."""

    @F.pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower()

    return F.regexp_replace(normalise(column), r"(?U)\s+", "")


def find_name_variants(
    stations: DataFrame, names: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Find registered and delivered names that differ from another only in case, whitespace or Unicode form.

    ``suggested_id`` is the lowest id registered under any variant of the name.
    """
    all_names = stations.select("name", "station_id").join(names, "name", "full")
    distinct_names = all_names.groupBy("name").agg(
        F.min("station_id").alias("station_id")
    )
    normalised = scratch.keep(
        distinct_names.withColumn("folded", _normalise_name("name"))
    )
    variant_groups = normalised.groupBy("folded").agg(
        F.min("station_id").alias("suggested_id"),
        F.count("*").cast("int").alias("n_spellings"),
    )
    return join_aggregate(
        normalised, variant_groups.where("n_spellings > 1"), "folded"
    ).drop("folded")


def find_duplicate_stations(stations: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find duplicate stations by normalised name and map each to the lowest id with that name, ``survivor_id``."""
    normalised = scratch.keep(
        stations.select("station_id", "name", _normalise_name("name").alias("folded"))
    )
    survivors = normalised.groupBy("folded").agg(
        F.min("station_id").alias("survivor_id")
    )
    return (
        join_aggregate(normalised, survivors, "folded")
        .where("station_id != survivor_id")
        .drop("folded")
    )


def _with_table_row_counts(
    requests: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Add each of the four tables' row counts for the requested ``station_id``."""
    tables = {
        "n_stations": stations,
        "n_readings": readings,
        "n_hours": hourly,
        "n_days": daily,
    }
    tagged = union_all(
        rows.select("station_id", F.lit(index).alias("table_no"))
        for index, rows in enumerate(tables.values())
    )
    row_counts = tagged.groupBy("station_id").agg(
        *(
            F.count_if(F.col("table_no") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )
    return join_aggregate(requests, row_counts, "station_id", "left").fillna(
        0, list(tables)
    )


def evaluate_retire_requests(
    requests: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Evaluate ``retire`` requests per station as ``unknown``, ``refused`` (it has readings) or ``retired``."""
    requested_ids = (
        requests.where(F.col("request_kind") == "retire")
        .select("station_id")
        .dropna()
        .distinct()
    )
    outcome = (
        F.when(F.col("n_stations") == 0, "unknown")
        .when(F.col("n_readings") > 0, "refused")
        .otherwise("retired")
    )
    evaluated = _with_table_row_counts(
        requested_ids, stations, readings, hourly, daily
    ).withColumn("outcome", outcome)
    return evaluated.selectExpr(
        "station_id",
        "outcome",
        "n_readings",
        "if(outcome = 'retired', n_hours, 0) AS n_hours_removed",
        "if(outcome = 'retired', n_days, 0) AS n_days_removed",
    )


def evaluate_rekey_requests(
    requests: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Evaluate each distinct ``rekey`` request against the current state of the tables.

    The outcome is ``unknown`` for an unregistered station; ``conflict`` if the new id is taken or another request
    shares either id; ``blocked`` if the station has hourly or daily levels; otherwise ``moved``.
    """
    id_columns = ["station_id", "new_station_id"]
    id_pairs = (
        requests.where(F.col("request_kind") == "rekey")
        .select(*id_columns)
        .dropna()
        .distinct()
    )
    claimed_ids = id_pairs.select("new_station_id").union(stations.select("station_id"))
    with_counts = join_aggregate(
        id_pairs,
        id_pairs.groupBy("station_id").agg(F.count("*").alias("n_targets")),
        "station_id",
    )
    with_counts = join_aggregate(
        with_counts,
        claimed_ids.groupBy("new_station_id").agg(F.count("*").alias("n_claims")),
        "new_station_id",
    )
    outcome = (
        F.when(F.col("n_stations") == 0, "unknown")
        .when(F.greatest("n_targets", "n_claims") > 1, "conflict")
        .when(F.greatest("n_hours", "n_days") > 0, "blocked")
        .otherwise("moved")
    )
    evaluated = _with_table_row_counts(
        with_counts, stations, readings, hourly, daily
    ).withColumn("outcome", outcome)
    return evaluated.selectExpr(
        *id_columns,
        "outcome",
        "if(outcome = 'moved', n_readings, 0) AS n_readings_moved",
    )
