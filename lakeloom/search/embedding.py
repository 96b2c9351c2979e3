"""Compute text embeddings with a user-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType


@dataclass(frozen=True)
class EmbeddingModel:
    """A named, lazily loaded embedding model.

    ``load`` runs once per task and returns a function that encodes a list of texts as a matrix with one row per text.
    Embeddings are stored under the model's ``name``, so use a new name whenever the model changes.
    """

    name: str
    load: Callable[[], Callable[[list[str]], np.ndarray]]


def embed(text: Column | str, model: EmbeddingModel) -> Column:
    """Compute embeddings for a text column, which must not contain nulls."""

    @pandas_udf(ArrayType(FloatType()))
    def embedding(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = model.load()
        for texts in batches:
            yield pd.Series(list(np.asarray(encode(texts.tolist()), dtype=np.float32)))

    return embedding(text)
