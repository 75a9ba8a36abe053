"""Data sources: workbook files, folders of Parquet tables and the store."""
