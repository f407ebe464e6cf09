"""Save and load rating models as a Parquet table of named coefficients and a JSON metadata file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import join_path, read_text, write_table, write_text
from reelrank.sources.versions import VersionedOutput

_COEFFICIENTS = "coefficients"
_METADATA = "metadata.json"


@dataclass(frozen=True)
class SavedModel:
    """A persisted model: ``feature`` and ``coef`` rows in ``coefficients``, and the intercept in ``metadata``."""

    coefficients: DataFrame
    metadata: dict[str, Any]

    @property
    def intercept(self) -> float:
        """The model's intercept term."""
        return self.metadata["intercept"]


def save_model(
    coefficients: DataFrame,
    metadata: dict[str, Any],
    model_dir: str,
    version: int | None = None,
) -> None:
    """Save the model as the current version in ``model_dir``."""
    spark = coefficients.sparkSession
    with VersionedOutput(spark, model_dir).create(version) as path:
        write_table(coefficients.coalesce(1), join_path(path, _COEFFICIENTS))
        write_text(spark, join_path(path, _METADATA), json.dumps(metadata, indent=2))


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> SavedModel:
    """Load the latest model from ``model_dir``, or the given zero-based ``version``."""
    versions = VersionedOutput(spark, model_dir)
    path = versions.latest() if version is None else versions.committed()[version]
    metadata = json.loads(read_text(spark, join_path(path, _METADATA)))
    return SavedModel(spark.read.parquet(join_path(path, _COEFFICIENTS)), metadata)
