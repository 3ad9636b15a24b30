"""DataFrame operators that work on any panel. Column names are always parameters."""
