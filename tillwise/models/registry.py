"""Model registry for fitted MLlib pipelines, saved alongside a store's tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import PipelineModel

from tillwise.sources.store import TableStore


def publish_model(store: TableStore, name: str, model: PipelineModel) -> None:
    """Save a model to a new directory, then commit it as the current version of `name`."""
    relative_path = f"models/{name}/{uuid4().hex}"
    model.save(f"{store.folder}/{relative_path}")
    store.commit(models={**store.notes.get("models", {}), name: relative_path})


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the latest model published under `name`."""
    return PipelineModel.load(f"{store.folder}/{store.notes['models'][name]}")
