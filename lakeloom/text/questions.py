"""Flagging, classification and extraction with a supplied LLM, for when no word lists or labels are available.

Each function returns ``key_col`` and typed answer columns. Answers that do not match the requested format are null.
Completions are cached by prompt, so duplicate texts and reruns incur no extra cost.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, from_json, lit, lower, regexp_extract

from lakeloom.functions.values import map_codes_to_labels
from lakeloom.sources.schema import STRING, build_schema
from lakeloom.sources.tables import Lakehouse
from lakeloom.text.prompts import LanguageModel, run_prompts


def flag_rows(
    lake: Lakehouse,
    df: DataFrame,
    key_col: str,
    model: LanguageModel,
    question: str,
    *columns: str,
) -> DataFrame:
    """Return a boolean ``answer`` per row for a yes/no ``question`` template populated from ``columns``."""
    completions = run_prompts(
        lake, df, key_col, model, f"Answer with yes or no.\n{question}", *columns
    )
    first_word = regexp_extract("completion", r"(?i)^\W*(yes|no)\b", 1)
    return completions.select(key_col, first_word.try_cast("boolean").alias("answer"))


def classify_rows(
    lake: Lakehouse,
    df: DataFrame,
    key_col: str,
    model: LanguageModel,
    text_col: str,
    categories: Sequence[str],
) -> DataFrame:
    """Assign each text a ``category``. For sentiment analysis, pass categories such as positive and negative."""
    instruction = f"Answer with the one category that fits the text best: {', '.join(categories)}."
    completions = _run_instruction(lake, df, key_col, model, instruction, text_col)
    normalized = lower(btrim("completion", lit(" \t\r\n.\"'")))
    return completions.select(
        key_col,
        map_codes_to_labels(
            normalized, {name.lower(): name for name in categories}, None
        ).alias("category"),
    )


def extract_answers(
    lake: Lakehouse,
    df: DataFrame,
    key_col: str,
    model: LanguageModel,
    text_col: str,
    questions: Mapping[str, str],
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one answer column per entry in ``questions``, typed as string unless set in ``column_types``."""
    instruction = f"Answer with a JSON object that has these keys and answers their questions: {json.dumps(questions)}"
    completions = _run_instruction(lake, df, key_col, model, instruction, text_col)
    json_text = regexp_extract("completion", r"(?s)\{.*\}", 0)
    fields = from_json(json_text, build_schema(**dict.fromkeys(questions, STRING)))
    typed_cols = (
        col("fields")[name]
        .try_cast((column_types or {}).get(name, "string"))
        .alias(name)
        for name in questions
    )
    return completions.select(key_col, fields.alias("fields")).select(
        key_col, *typed_cols
    )


def _run_instruction(
    lake: Lakehouse,
    df: DataFrame,
    key_col: str,
    model: LanguageModel,
    instruction: str,
    text_col: str,
) -> DataFrame:
    """Run ``instruction`` on each text, passing it as a column so its braces are not parsed as placeholders."""
    with_instruction = df.withColumn("__instruction", lit(instruction))
    return run_prompts(
        lake,
        with_instruction,
        key_col,
        model,
        "{0}\nText: {1}",
        "__instruction",
        text_col,
    )
