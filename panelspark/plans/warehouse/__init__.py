"""Jobs that build, update and export the warehouse table."""
