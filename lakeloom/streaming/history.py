"""Job run history, stored as one row per run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from lakeloom.functions.times import utc_now, timestamp_ntz_literal
from lakeloom.sources.schema import (
    STRING,
    TIMESTAMP,
    create_local_dataframe,
    build_schema,
)
from lakeloom.sources.tables import Table

# Base columns of every history table. Job-specific metric columns follow these.
RUN_SCHEMA = build_schema(
    name=STRING,
    state=STRING,
    scheduled_time=TIMESTAMP,
    completed_time=TIMESTAMP,
    error=STRING,
)


@contextmanager
def recorded_run(history_table: Table, job_name: str) -> Iterator[dict[str, object]]:
    """Record the enclosed block as a SUCCEEDED or FAILED run, including any metrics added to the yielded dict."""
    run: dict[str, object] = {
        "name": job_name,
        "state": "FAILED",
        "scheduled_time": utc_now(),
    }
    try:
        yield run
        run["state"] = "SUCCEEDED"
    except Exception as error:
        run["error"] = f"{type(error).__name__}: {error}"
        raise
    finally:
        run["completed_time"] = utc_now()
        schema = history_table.spec.schema
        history_table.append(
            create_local_dataframe(
                history_table.spark,
                [[run.get(column) for column in schema.names]],
                schema,
            )
        )


def get_recent_runs(
    history: DataFrame,
    job_name: str,
    now: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return a job's runs that started at or after ``now - lookback``, ranked by ``recency`` (1 is the latest)."""
    cutoff = timestamp_ntz_literal((now or utc_now()) - lookback)
    runs = history.filter((col("name") == job_name) & (col("scheduled_time") >= cutoff))
    return runs.withColumn(
        "recency",
        row_number().over(Window.partitionBy("name").orderBy(desc("scheduled_time"))),
    )
