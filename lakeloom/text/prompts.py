"""Batch LLM inference: build one chat request per distinct prompt and complete each once with a supplied model."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
)

from lakeloom.functions.words import fill_template
from lakeloom.operators.joins import join_skewed, anti_join
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.sizing import spread
from lakeloom.sources.schema import STRING, build_schema
from lakeloom.sources.tables import Lakehouse, TableSpec

log = logging.getLogger(__name__)

REQUESTS = TableSpec("prompts.requests")
REQUEST_LINKS = TableSpec("prompts.request_links")
# One row per request attempt, with either the completion or the error.
COMPLETIONS = TableSpec(
    "prompts.completions",
    build_schema(request_id=STRING, model=STRING, completion=STRING, error=STRING),
)

Chat = list[dict[str, str]]


@dataclass(frozen=True)
class LanguageModel:
    """A user-supplied model. ``load`` runs once per task and returns a function that generates one text per chat.

    Set ``echoes_prompt`` if the model returns the conversation followed by its completion. Completions are committed
    roughly every ``requests_per_commit`` requests, which bounds the inference cost repeated after an interruption.
    """

    name: str
    load: Callable[[], Callable[[list[Chat]], Sequence[str]]]
    batch_size: int = 32
    echoes_prompt: bool = False
    requests_per_commit: int = 10_000


def prepare_requests(
    lake: Lakehouse, df: DataFrame, key_col: str, template: str, *columns: str
) -> None:
    """Render ``template`` from ``columns``, then store the deduplicated requests and the row-to-request mapping.

    The request ID is a hash of the prompt, so it is stable across runs. Rows with a null input value get no prompt.
    """
    prompts_df = df.select(
        key_col, fill_template(template, *map(col, columns)).alias("prompt")
    )
    request_id = sha2("prompt", 256).alias("request_id")
    chat = array(struct(lit("user").alias("role"), col("prompt").alias("content")))
    distinct_prompts_df = (
        prompts_df.dropna(subset="prompt")
        .groupBy("prompt")
        .agg(count("*").alias("uses"), F.min(key_col).alias("first_key"))
    )
    run_concurrently(
        lake.spark,
        [
            partial(
                lake.table(REQUESTS).replace,
                distinct_prompts_df.select(
                    request_id, to_json(chat).alias("request_json"), "*"
                ),
            ),
            partial(
                lake.table(REQUEST_LINKS).replace,
                prompts_df.select(key_col, request_id),
            ),
        ],
    )


def _call_with_fallback(
    predict_fn: Callable[[list[Chat]], Sequence[str]], chats: list[Chat]
) -> list[tuple[str | None, str | None]]:
    """Return a (text, error) pair per chat. If the batch fails, retry each chat individually to isolate bad prompts."""
    try:
        return [(text, None) for _, text in zip(chats, predict_fn(chats), strict=True)]
    except Exception as error:
        if len(chats) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
    return [
        result for chat in chats for result in _call_with_fallback(predict_fn, [chat])
    ]


def _generate(
    model: LanguageModel, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    predict_fn = None
    for pdf in batches:
        predict_fn = predict_fn or model.load()
        completions, errors = [], []
        for start in range(0, len(pdf), model.batch_size):
            chats = [
                json.loads(request)
                for request in pdf.request_json.iloc[start : start + model.batch_size]
            ]
            for chat, (text, error) in zip(
                chats, _call_with_fallback(predict_fn, chats)
            ):
                prompt = chat[-1]["content"]
                is_echoed = model.echoes_prompt and prompt and text
                completions.append(
                    text.split(prompt, 1)[-1].lstrip() if is_echoed else text
                )
                errors.append(error)
        yield pdf[["request_id"]].assign(
            model=model.name, completion=completions, error=errors
        )


def complete_requests(lake: Lakehouse, model: LanguageModel) -> int:
    """Send the stored requests that ``model`` has not completed yet, and store only the generated text.

    Failed requests are recorded without failing the job and are retried on the next run. Completions are committed
    in chunks, so an interruption loses at most one chunk. Returns the number of requests sent.
    """
    completions_table = lake.table(COMPLETIONS)
    completions_table.create()
    pending_df = anti_join(
        lake.read(REQUESTS),
        _read_successful_completions(lake, model.name),
        ["request_id"],
    )
    pending_count = pending_df.count()
    if pending_count:
        partition_expr = f"pmod(xxhash64(request_id), {math.ceil(pending_count / model.requests_per_commit)})"
        staging_table = Lakehouse.scratch(lake.spark).table(
            TableSpec("pending", partition_by=partition_expr)
        )
        staging_table.replace(pending_df.select("request_id", "request_json"))
        for partition in sorted(staging_table.partitions):
            requests_df = spread(staging_table.read([partition]))
            completions_table.append(
                requests_df.mapInPandas(partial(_generate, model), COMPLETIONS.schema)
            )
        if failed_count := get_failed_requests(lake, model.name).count():
            log.warning(
                "%d requests to %s failed; their errors are in %s.",
                failed_count,
                model.name,
                COMPLETIONS.name,
            )
    return pending_count


def get_failed_requests(lake: Lakehouse, model_name: str) -> DataFrame:
    """Return the requests that were attempted but never succeeded, with one error message each."""
    failures_df = lake.read(COMPLETIONS).where(
        (col("model") == model_name) & isnotnull("error")
    )
    failures_df = failures_df.groupBy("request_id").agg(F.max("error").alias("error"))
    return anti_join(
        failures_df, _read_successful_completions(lake, model_name), ["request_id"]
    )


def _read_successful_completions(lake: Lakehouse, model_name: str) -> DataFrame:
    return (
        lake.read(COMPLETIONS)
        .where((col("model") == model_name) & isnull("error"))
        .drop("model", "error")
    )


def get_completions_by_row(lake: Lakehouse, model_name: str) -> DataFrame:
    """Return the model's ``completion`` for each input row, or null if the row has no prompt or no completion yet."""
    return join_skewed(
        lake.read(REQUEST_LINKS),
        _read_successful_completions(lake, model_name),
        ["request_id"],
        "left",
    )


def run_prompts(
    lake: Lakehouse,
    df: DataFrame,
    key_col: str,
    model: LanguageModel,
    template: str,
    *columns: str,
) -> DataFrame:
    """Prepare and complete one prompt per row, returning ``key_col``, request_id and completion."""
    prepare_requests(lake, df, key_col, template, *columns)
    complete_requests(lake, model)
    return get_completions_by_row(lake, model.name)
