"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Folds are deterministic and exclude null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a pseudo-random number in the open interval (0, 1), so task retries are deterministic."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    temp_name = unique_column_name(df, "results")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def row_key(docs: DataFrame) -> Column:
    """Build a row key that sorts by ``doc_id`` with nulls last.

    A hash of all columns distinguishes rows with duplicate or null ids. Identical rows get the same key.
    """
    values = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in docs.columns
    ]
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(*values, *map(F.isnull, values)).alias("content"),
    )


def join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Add ``output_col`` by joining to ``lookup_df``, which must have one ``(row_key, value)`` row per key.

    Uses a shuffle hash join with the lookup as the build side to avoid sorting the documents. Because the join key
    reads every column, multiple such joins on the same documents in one query reuse a single shuffle.
    """
    join_key = unique_column_name(docs, "row_key")
    return docs.join(
        lookup_df.toDF(join_key, output_col).hint("shuffle_hash"),
        row_key(docs) == F.col(join_key),
        how,
    ).drop(join_key)
