"""Base classes for defining ``pyspark.ml`` pipeline stages as dataclasses.

A fitted stage is serialized field by field: plain values as JSON, DataFrames as Parquet and MLlib
models in their native format. State that grows with the data therefore stays distributed, and a
``PipelineModel`` containing these stages can be saved and loaded as usual.
"""

import importlib
import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, is_dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.runtime import run_concurrently
from panelspark.sources import files

_METADATA_PATH = "metadata/part-00000"
_TRUSTED_MODULES = ("panelspark.", "pyspark.ml.")


@dataclass(eq=False)
class StageEstimator(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class FittedStage(Model, MLWritable, MLReadable):
    """A transformer that stores all of its state in dataclass fields."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


def _qualified_class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _import_class(qualified_name: str) -> type:
    if not qualified_name.startswith(_TRUSTED_MODULES):
        raise ValueError(f"a saved stage names the unknown class {qualified_name}")
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)


def _convert_items(
    spark: SparkSession, convert: Callable, items: Sequence, path: str
) -> list:
    """Serialize or deserialize list items, concurrently if any is an ``MLWritable`` or a dict."""
    actions = [
        partial(convert, spark, item, f"{path}/{index}")
        for index, item in enumerate(items)
    ]
    if any(isinstance(item, MLWritable | dict) for item in items):
        return run_concurrently(spark, actions)
    return [action() for action in actions]


def _serialize(spark: SparkSession, value: Any, path: str) -> Any:
    """Convert a field to a JSON-compatible value, writing DataFrames and models under ``path``."""
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return {"table": value.schema.jsonValue()}
    if is_dataclass(value):
        state = {field.name: getattr(value, field.name) for field in fields(value)}
        return {
            "class": _qualified_class_name(value),
            "fields": _serialize(spark, state, path),
        }
    if isinstance(value, MLWritable):
        value.save(path)
        return {"model": _qualified_class_name(value)}
    if isinstance(value, dict):
        return {
            "entries": {
                key: _serialize(spark, item, f"{path}/{key}")
                for key, item in value.items()
            }
        }
    if isinstance(value, list | tuple):
        return _convert_items(spark, _serialize, value, path)
    return value


def _deserialize(spark: SparkSession, stored: Any, path: str) -> Any:
    match stored:
        case {"table": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(path)
        case {"class": class_name, "fields": state}:
            return _import_class(class_name)(**_deserialize(spark, state, path))
        case {"model": class_name}:
            return _import_class(class_name).load(path)
        case {"entries": entries}:
            return {
                key: _deserialize(spark, item, f"{path}/{key}")
                for key, item in entries.items()
            }
        case list():
            return _convert_items(spark, _deserialize, stored, path)
    return stored


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _qualified_class_name(self.stage),
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": self.stage.uid,
            "paramMap": {},
            "state": _serialize(self.sparkSession, self.stage, f"{path}/state"),
        }
        files.write_text(
            self.sparkSession, f"{path}/{_METADATA_PATH}", json.dumps(metadata)
        )


class _StageReader(MLReader):
    def load(self, path: str) -> FittedStage:
        metadata = json.loads(
            files.read_text(self.sparkSession, f"{path}/{_METADATA_PATH}")
        )
        return _deserialize(self.sparkSession, metadata["state"], f"{path}/state")
