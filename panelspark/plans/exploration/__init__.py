"""Exploratory data analysis jobs that produce summary tables for charts."""
