"""Persist trained models alongside the output tables of their run."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.ml import Model

from millrace.storage.catalog import Warehouse

Trained = TypeVar("Trained", bound=Model)


def save_and_reload_model(warehouse: Warehouse, name: str, model: Trained) -> Trained:
    """Save a model to a new timestamped directory under `models/<name>` and return the reloaded model.

    Scoring with the reloaded model guarantees that the saved artifact reproduces the published scores.
    """
    path = f"{warehouse.path('models', name)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.write().session(warehouse.spark).save(path)
    return type(model).read().session(warehouse.spark).load(path)
