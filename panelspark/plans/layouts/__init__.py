"""Jobs that reshape the panel to one row per client, for models that use full histories."""
