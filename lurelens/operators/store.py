"""The detector in service, and those before it.

A store is a folder.  Every detector is saved whole in a folder of its own, which is
never changed.  Publishing one creates an empty file that names it, in a single step:
readers find either the old detector or the new one, and a training or save that stops
half-way leaves the old one in service.  Nothing is deleted, so one can always go back.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lurelens.session import file_exists, list_dir, touch

COMPLETE = "_COMPLETE"


def new_attempt(path: str) -> str:
    """A fresh folder under ``path`` to save a detector in; later ones sort last."""
    return f"{path}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class DetectorStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, detector: PipelineModel) -> str:
        """Save a detector without publishing it; returns its folder."""
        attempt = new_attempt(self.path)
        detector.write().save(f"{attempt}/model")
        touch(self.spark, f"{attempt}/{COMPLETE}")
        return attempt

    def publish(self, attempt: str) -> None:
        """Put a completely saved detector in service."""
        if not file_exists(self.spark, f"{attempt}/{COMPLETE}"):
            raise ValueError(f"{attempt} holds no complete detector")
        touch(self.spark, f"{self.path}/published/{time.time_ns():020d}-{attempt.rpartition('/')[2]}")

    def history(self) -> list[str]:
        """The folders of the detectors in the order they were put in service."""
        return [f"{self.path}/{name.partition('-')[2]}" for name in list_dir(self.spark, f"{self.path}/published")]

    def load(self) -> PipelineModel:
        """The detector in service."""
        history = self.history()
        if not history:
            raise ValueError(f"no detector was published in {self.path}")
        return PipelineModel.load(f"{history[-1]}/model")

    def go_back(self) -> None:
        """Put the detector in service again that the current one replaced."""
        history = self.history()
        before = history[:history.index(history[-1])] if history else []
        if not before:
            raise ValueError(f"there is no earlier detector in {self.path}")
        self.publish(before[-1])
