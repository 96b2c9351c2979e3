"""Incremental table maintenance with Structured Streaming.

These jobs use the target table as their only state. They set no watermark, so late data is never dropped, and they
use no state store, so no streaming state accumulates outside the table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeloom.plans.staging import create_scratch_dir
from lakeloom.sources.tables import ProgressMarker, Table


def start_maintenance_stream(
    table: Table,
    job_name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, ProgressMarker], None],
    *,
    every: timedelta = timedelta(0),
    once: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply_batch`` on each micro-batch of ``stream``.

    If ``once`` is set, process all available data and block until done; otherwise run until stopped, using ``every``
    as the trigger interval. Offsets are checkpointed under the table path and committed only after a batch succeeds.
    An interrupted batch is replayed with the same progress marker, so tables that already committed it skip it.

    Apply projections and filters to ``stream``: those applied to a micro-batch are not pushed down to the scan.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{table.path}/offsets/{job_name}"
    ).foreachBatch(
        lambda batch_df, batch_id: apply_batch(
            batch_df, ProgressMarker(job_name, batch_id + 1)
        )
    )
    if not once:
        return writer.trigger(processingTime=_format_interval(every)).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def repeat(
    spark: SparkSession, job: Callable[[], object], every: timedelta
) -> StreamingQuery:
    """Run ``job`` immediately, then at the interval ``every`` until stopped. The job must track its own progress."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.option(
        "checkpointLocation", create_scratch_dir(spark)
    ).foreachBatch(lambda *_: job())
    return writer.trigger(processingTime=_format_interval(every)).start()


def _format_interval(every: timedelta) -> str:
    return f"{every // timedelta(milliseconds=1)} milliseconds"
