"""Save and load fitted models as JSON metadata, with DataFrames and arrays stored alongside as Parquet.

Nothing is pickled, so loading a model never executes code from the saved files.
"""

import dataclasses
import importlib
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from acclaim.learning.storable import Storable
from acclaim.runtime import parallel_map
from acclaim.sources import files
from acclaim.sources.versions import VersionedFolder

METADATA_FILE = "model.json"


def save_model(spark: SparkSession, model: Storable, path: str) -> None:
    """Save `model` under `path`. Any previous version remains current until the write completes."""
    with VersionedFolder(spark, path).next_version() as folder:
        writers: list[Callable[[str], None]] = []
        metadata = _describe(spark, model, writers)
        parallel_map(
            spark,
            lambda part_id: writers[part_id](f"{folder}/part-{part_id}"),
            range(len(writers)),
        )
        files.write_bytes(
            spark, f"{folder}/{METADATA_FILE}", json.dumps(metadata, indent=1).encode()
        )


def load_model(spark: SparkSession, path: str) -> Storable:
    """Load the model saved under `path`. Raises FileNotFoundError if it is missing or only partially written."""
    folder = VersionedFolder(spark, path).current_path()
    return _deserialize(
        spark, json.loads(files.read_bytes(spark, f"{folder}/{METADATA_FILE}")), folder
    )


def _describe(spark: SparkSession, value, writers: list):
    """Convert `value` to JSON-serialisable metadata.

    DataFrames and arrays become references to numbered Parquet parts, whose writers are appended to `writers`.
    """

    def register_writer(writer: Callable[[str], None]) -> int:
        writers.append(writer)
        return len(writers) - 1

    match value:
        case Storable():
            field_names = [field.name for field in dataclasses.fields(value)]
            fields = {
                name: _describe(spark, getattr(value, name), writers)
                for name in field_names
            }
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": fields,
            }
        case DataFrame():
            return {
                "table": register_writer(value.write.parquet),
                "schema": value.schema.toDDL(),
            }
        case np.ndarray():
            array_df = spark.createDataFrame(pa.table({"values": [value.ravel()]}))
            return {
                "array": register_writer(array_df.write.parquet),
                "shape": value.shape,
            }
        case dict():
            return {
                "items": [
                    [key, _describe(spark, item, writers)]
                    for key, item in value.items()
                ]
            }
        case list() | tuple():
            return [_describe(spark, item, writers) for item in value]
    return value


def _deserialize(spark: SparkSession, metadata, folder: str):
    match metadata:
        case {"module": module, "class": class_name, "fields": fields}:
            return _resolve_storable_class(module, class_name)(
                **{
                    key: _deserialize(spark, item, folder)
                    for key, item in fields.items()
                }
            )
        case {"table": part_id, "schema": schema}:
            return spark.read.schema(schema).parquet(f"{folder}/part-{part_id}")
        case {"array": part_id}:
            flat_array = (
                spark.read.parquet(f"{folder}/part-{part_id}")
                .toArrow()["values"][0]
                .values.to_numpy()
            )
            return flat_array.reshape(metadata.get("shape", -1))
        case {"items": items}:
            return {key: _deserialize(spark, item, folder) for key, item in items}
        case list():
            return tuple(_deserialize(spark, item, folder) for item in metadata)
    return metadata


def _resolve_storable_class(module: str, class_name: str) -> type:
    cls = (
        getattr(importlib.import_module(module), class_name, None)
        if module.startswith("acclaim.")
        else None
    )
    if not (isinstance(cls, type) and issubclass(cls, Storable)):
        raise ValueError(f"{module}.{class_name} is not a model of this library")
    return cls
