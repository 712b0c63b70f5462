"""Versioned model storage.

Each version bundles the layout, medians, moments, vocabulary and weights, and is committed only after all of them
are written, so an interrupted run never pairs new statistics with old weights. State is stored as JSON and
Parquet; nothing is unpickled on load.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.ml import regression
from pyspark.sql import SparkSession

from pricewright.errors import StateError
from pricewright.layout import Layout
from pricewright.models.model import LinearModel, MLlibModel, Model
from pricewright.models.preparation import Imputation, Preparation
from pricewright.operators.vocabulary import (
    InlineVocabulary,
    VocabularySpan,
    TableVocabulary,
    Vocabulary,
)
from pricewright.sources.stored import CommitLog

State = Model | Preparation | Imputation | Vocabulary


class ModelStore:
    """Stores numbered model versions in a folder and tracks which one is live. Earlier versions remain loadable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._versions = CommitLog(spark, f"{folder}/versions")
        self._live = CommitLog(spark, f"{folder}/live")

    def save(self, state: State, metadata: dict | None = None) -> int:
        """Save a model or preprocessing state as a new version without promoting it."""
        return self._versions.append(self._describe(state) | {"notes": metadata or {}})

    def promote(self, version: int) -> None:
        """Set the live version used for scoring. Promote an earlier version to roll back."""
        self._versions.read(version)
        self._live.append({"version": version})

    def publish(self, state: State, metadata: dict | None = None) -> int:
        """Save a version and make it live."""
        version = self.save(state, metadata)
        self.promote(version)
        return version

    def versions(self) -> range:
        """Return all saved version numbers."""
        return range(1, self._versions.last_number() + 1)

    def live_version(self) -> int | None:
        """Return the version used for scoring, or None if no version has been promoted."""
        last_commit = self._live.last_number()
        return self._live.read(last_commit)["version"] if last_commit else None

    def notes(self, version: int | None = None) -> dict:
        """Return the metadata saved with a version. Defaults to the live version."""
        with self._reading(version) as entry:
            return entry["notes"]

    def load(self, version: int | None = None) -> Model:
        """Load a saved model. Defaults to the live version."""
        with self._reading(version) as entry:
            if "mllib" not in entry:
                return LinearModel(self._preparation(entry), **entry["linear"])
            reader = vars(regression)[entry["mllib"]["kind"]].read().session(self.spark)
            return MLlibModel(
                self._preparation(entry),
                reader.load(f"{self.folder}/{entry['mllib']['name']}"),
            )

    def load_preparation(self, version: int | None = None) -> Preparation:
        """Load the preprocessing state (medians, moments and vocabulary). Defaults to the live version."""
        with self._reading(version) as entry:
            return self._preparation(entry)

    def load_imputation(self, version: int | None = None) -> Imputation:
        """Load the imputation medians. Defaults to the live version."""
        with self._reading(version) as entry:
            return Imputation(Layout.from_settings(entry["layout"]), entry["medians"])

    def load_vocabulary(self, version: int | None = None) -> Vocabulary:
        """Load the categorical vocabulary. Defaults to the live version."""
        with self._reading(version) as entry:
            return self._vocabulary(entry)

    @contextmanager
    def _reading(self, version: int | None) -> Iterator[dict]:
        version = self.live_version() if version is None else version
        if version is None:
            raise StateError(f"{self.folder} holds no live model; train one first")
        try:
            yield self._versions.read(version)
        except (KeyError, TypeError, AnalysisException) as error:
            raise StateError(
                f"version {version} in {self.folder} is incomplete: {error}"
            ) from error

    def _describe(self, state: State) -> dict:
        """Serialize the state to a JSON-compatible dict, writing large artifacts to separate folders."""
        artifact_name = f"data-{uuid.uuid4().hex}"
        match state:
            case LinearModel():
                linear = {
                    "intercept": state.intercept,
                    "weights": state.weights,
                    "log_link": state.log_link,
                }
                return self._describe(state.preparation) | {"linear": linear}
            case MLlibModel():
                state.fitted.write().session(self.spark).save(
                    f"{self.folder}/{artifact_name}"
                )
                mllib = {"kind": type(state.fitted).__name__, "name": artifact_name}
                return self._describe(state.preparation) | {"mllib": mllib}
            case Preparation():
                statistics = {
                    "medians": state.medians,
                    "means": state.means,
                    "scales": state.scales,
                }
                return self._describe(state.vocabulary) | {
                    "layout": asdict(state.layout),
                    **statistics,
                }
            case Imputation():
                return asdict(state)
            case TableVocabulary():
                state.frame.write.parquet(f"{self.folder}/{artifact_name}")
                spans = {column: asdict(span) for column, span in state.spans.items()}
                return {"vocabulary": {"name": artifact_name, "spans": spans}}
            case _:
                return {"vocabulary": asdict(state)}

    def _preparation(self, entry: dict) -> Preparation:
        layout = Layout.from_settings(entry["layout"])
        return Preparation(
            layout,
            entry["medians"],
            entry["means"],
            entry["scales"],
            self._vocabulary(entry),
        )

    def _vocabulary(self, entry: dict) -> Vocabulary:
        serialized = entry["vocabulary"]
        if "levels" in serialized:
            return InlineVocabulary(**serialized)
        spans = {
            column: VocabularySpan(**span)
            for column, span in serialized["spans"].items()
        }
        return TableVocabulary(
            self.spark.read.parquet(f"{self.folder}/{serialized['name']}"), spans
        )
