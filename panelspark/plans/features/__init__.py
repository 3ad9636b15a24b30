"""Feature engineering jobs, covering individual steps and the full pipeline."""
