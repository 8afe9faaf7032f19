"""Readers and writers for CSV folders, archives, Parquet, stored tables, models and reports."""
