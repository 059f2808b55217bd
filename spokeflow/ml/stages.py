"""Shared utilities for fitted pipeline stages and model persistence."""

import logging
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import SparkSession

from spokeflow.sources.paths import fail_if_exists, superseding

log = logging.getLogger(__name__)


class FittedStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that stores all state in params, so a ``PipelineModel`` can persist it."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


def param(name: str, doc: str) -> Param:
    """Declare a param of a ``FittedStage``."""
    return Param(Params._dummy(), name, doc)


def build_null_model(encoder: Transformer) -> PipelineModel:
    """Build a fallback model that predicts null, so empty training data does not raise an error."""
    log.warning("there are no rows to learn from; every prediction will be null")
    statement = "SELECT *, CAST(NULL AS DOUBLE) AS prediction FROM __THIS__"
    return PipelineModel([encoder, SQLTransformer(statement=statement)])


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, overwrite: bool = False
) -> None:
    """Save a model and its preprocessing stages for loading with ``PipelineModel.load``.

    With ``overwrite``, an existing model is replaced and kept alongside as a backup.
    """
    if not overwrite:
        fail_if_exists(spark, path)
    with superseding(spark, path, own="{metadata,stages}") as output_path:
        model.save(output_path)
    log.info("saved a model to %s", path)
