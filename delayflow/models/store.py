"""Versioned model storage that replaces the active model atomically."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Generic, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from delayflow.models.encoding import Encoder, FeatureSet
from delayflow.models.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from delayflow.sources import files


@dataclass(frozen=True)
class Model:
    """A feature encoder, its downstream MLlib stages and their training settings.

    ``version`` is set when the model is loaded from a store.
    """

    encoder: Encoder
    stages: PipelineModel
    settings: Mapping[str, object] = field(default_factory=dict)
    version: int | None = None


ModelType = TypeVar("ModelType", bound=Model)


@dataclass(frozen=True)
class ModelStore(Generic[ModelType]):
    """Stores models in ``version=N`` directories. The latest committed version is the active model.

    Committed versions are immutable, so a running stream can keep using the version it loaded.
    """

    spark: SparkSession
    path: str
    model_type: type[ModelType]

    def versions(self) -> list[int]:
        return files.list_committed_numbers(self.spark, self.path, "version")

    def save(self, model: ModelType) -> int:
        """Save the model as the new active version and return its version number."""
        version = files.next_partition_number(self.spark, self.path, "version")
        version_dir = f"{self.path}/version={version}"
        vocabulary = model.encoder.vocabulary
        metadata = {
            "features": asdict(model.encoder.features),
            "vocabulary": {"sizes": vocabulary.sizes},
            "settings": model.settings,
        }
        files.write_folder(vocabulary.table, f"{version_dir}/vocabulary")
        model.stages.write().overwrite().save(f"{version_dir}/stages")
        files.write_text(
            self.spark, f"{version_dir}/model.json", json.dumps(metadata, indent=2)
        )
        files.mark(self.spark, version_dir)
        return version

    def load(self, version: int | None = None) -> ModelType:
        """Load the given version, or the active one by default, using only its saved files."""
        versions = self.versions()
        if version is None and versions:
            version = versions[-1]
        if version not in versions:
            raise FileNotFoundError(
                f"No such saved model under {self.path}; its versions are {versions}"
            )
        version_dir = f"{self.path}/version={version}"
        metadata = json.loads(files.read_text(self.spark, f"{version_dir}/model.json"))
        if metadata["vocabulary"].get("by_effect"):
            raise ValueError(
                f"Version {version} encodes categories in a way that is no longer supported; retrain it"
            )
        vocabulary_df = self.spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{version_dir}/vocabulary"
        )
        encoder = Encoder(
            FeatureSet(**metadata["features"]),
            Vocabulary(vocabulary_df, metadata["vocabulary"]["sizes"]),
        )
        return self.model_type(
            encoder,
            PipelineModel.load(f"{version_dir}/stages"),
            metadata["settings"],
            version,
        )
