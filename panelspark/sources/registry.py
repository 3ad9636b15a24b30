"""Model registry: one copy is saved with the run that trained it, one is published as current."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from panelspark.sources.artifacts import Run

PREDICTOR = "predictor"


def save_model(run: Run, name: str, model: PipelineModel) -> str:
    """Save a fitted pipeline in the run's directory and return its path."""
    path = run.path(f"models/{name}")
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
