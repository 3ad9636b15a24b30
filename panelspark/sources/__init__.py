"""Readers and writers for tables, CSV files, uploads, run artifacts, logs and saved models."""
