"""Outputs: published Parquet tables and CSV text."""

from shelfspark.sinks.csv import csv_field, csv_lines, number_lines, write_csv, write_csv_lines
from shelfspark.sinks.publish import is_published, path_exists, publish

__all__ = [
    "csv_field",
    "csv_lines",
    "is_published",
    "number_lines",
    "path_exists",
    "publish",
    "write_csv",
    "write_csv_lines",
]
