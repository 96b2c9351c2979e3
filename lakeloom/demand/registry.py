"""Registry of named, versioned models."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakeloom.demand.features import FEATURES
from lakeloom.functions.times import utc_now
from lakeloom.operators.mutations import upsert
from lakeloom.sources.schema import (
    DOUBLE,
    STRING,
    TIMESTAMP,
    create_local_dataframe,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse, TableSpec

MODEL_LISTING = TableSpec(
    "models.listing",
    build_schema(
        name=STRING,
        version=STRING,
        folder=STRING,
        model_params=STRING,
        loss=STRING,
        features=ArrayType(STRING),
        cv_mae_mean=DOUBLE,
        cv_mae_std=DOUBLE,
        registered_at=TIMESTAMP,
    ),
)
