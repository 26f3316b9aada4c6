"""Save and load estimators and models. A model and all its members are serialised as one JSON document."""

import json
from abc import abstractmethod

from pyspark.ml import Model
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from firstday.sources.files import join_path
from firstday.sources.reports import create_report_table


class Stored(Params, MLWritable, MLReadable):
    """A stage that supports the standard `save` and `load`, on its own or as part of a pipeline."""

    _kinds: dict[str, type["Stored"]] = {}

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        Stored._kinds[cls.__name__] = cls

    @abstractmethod
    def _state(self, path: str) -> dict:
        """Return the JSON-serialisable state, excluding params. May write additional data under `path`."""

    @classmethod
    @abstractmethod
    def _from_state(cls, state: dict, path: str) -> "Stored":
        """Rebuild a stage from the output of `_state`."""

    def describe(self, path: str) -> dict:
        return {"kind": type(self).__name__, "state": self._state(path)}

    @staticmethod
    def restore(description: dict, path: str) -> "Stored":
        return Stored._kinds[description["kind"]]._from_state(
            description["state"], path
        )

    def write(self) -> MLWriter:
        return _StoredModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StoredModelReader()


class StoredModel(Model, Stored):
    """A fitted stage that can be saved."""


class _StoredModelWriter(MLWriter):
    def __init__(self, stage: Stored):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        """Write the metadata file that `pyspark.ml` expects, with the stage's state embedded in it."""
        stage, spark = self.stage, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {
                param.name: value for param, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
            "fitted": stage.describe(path),
        }
        create_report_table(spark, [[json.dumps(metadata)]], "value string").write.text(
            join_path(path, "metadata")
        )


class _StoredModelReader(MLReader):
    def load(self, path: str) -> Stored:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = Stored.restore(metadata["fitted"], path)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
