"""Jobs that train the application prediction model, stage by stage or end to end."""
