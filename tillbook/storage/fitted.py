"""Versioned storage for fitted models, committed atomically like published tables."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillbook.storage.versions import commit_manifest, get_latest_version, read_manifest


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model as the latest version under `path`, retaining earlier versions."""
    version = get_latest_version(spark, path) + 1
    folder = f"{version:010d}-{uuid4().hex}"
    model.save(f"{path}/data/{folder}")
    commit_manifest(spark, path, version, {"model": folder})


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version under `path`."""
    manifest = read_manifest(spark, path)
    if not manifest:
        raise FileNotFoundError(f"no model is published at {path}")
    return PipelineModel.load(f"{path}/data/{manifest['model']}")
