"""Batch and streaming jobs that score uploaded files."""
