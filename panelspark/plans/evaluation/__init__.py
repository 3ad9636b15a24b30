"""Jobs that evaluate and recalibrate models using their logged scores and metrics."""
