"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The input folder is never modified. Queries that merge or export data write to a new scratch folder.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
