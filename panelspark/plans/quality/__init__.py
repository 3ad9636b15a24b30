"""Data quality and drift monitoring jobs for the warehouse table and uploaded files."""
