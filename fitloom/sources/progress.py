"""Checkpointing for iterative model fitting, so that an interrupted job can resume."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from fitloom.sources.storage import create_file, find_files, read_file, remove_file


class FitCheckpoint:
    """The latest state of a fit, saved as named arrays in a file under ``folder``. Disabled if ``folder`` is unset.

    ``key_parts`` lists everything that determines the fit: a checksum of the training data, the initial state and the
    hyperparameters. A checkpoint saved under a different key is never loaded.
    """

    def __init__(self, spark: SparkSession, folder: str | None, *key_parts: ArrayLike):
        self._spark = spark
        self._folder = f"{folder}/{_digest(key_parts)}" if folder else None
        self._own_file: str | None = None

    def load(self) -> dict[str, np.ndarray] | None:
        """Load the state from the latest checkpoint, or return None if none exists."""
        checkpoint_paths = (
            find_files(self._spark, self._folder, "step-*.npz") if self._folder else []
        )
        if not checkpoint_paths:
            return None
        with np.load(
            io.BytesIO(read_file(self._spark, checkpoint_paths[-1]))
        ) as arrays:
            return dict(arrays)

    def save(self, step: int, state: Mapping[str, ArrayLike]) -> None:
        """Save the state after ``step``, then delete the previous checkpoint written by this instance."""
        if not self._folder:
            return
        buffer = io.BytesIO()
        np.savez(buffer, **state)
        path = f"{self._folder}/step-{step:09d}.npz"
        create_file(self._spark, path, buffer.getvalue())
        if self._own_file:
            remove_file(self._spark, self._own_file)
        self._own_file = path


def _digest(key_parts: tuple[ArrayLike, ...]) -> str:
    digest = hashlib.sha256()
    for part in map(np.asarray, key_parts):
        digest.update(repr(part.shape).encode() + part.tobytes())
    return digest.hexdigest()[:16]
