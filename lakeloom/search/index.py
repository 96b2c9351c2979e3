"""Inverted index over document chunks, maintained by a full build, an incremental sync or a stream of uploads.

Index tables are bucketed by file rather than by term. This avoids partition skew from common terms, and a changed
file only requires reading and rewriting one bucket. The data files in each postings bucket are sorted by term,
so a query with a few terms reads only a few pages per file.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.words import terms
from lakeloom.operators.joins import join_skewed, with_keys, anti_join
from lakeloom.operators.mutations import replace_keys
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.sizing import spread
from lakeloom.plans.staging import cached, stage_to_parquet
from lakeloom.search.chunking import split_markdown, with_context
from lakeloom.search.documents import (
    TEXT_SUFFIXES,
    Extractors,
    extract_latest_text,
    extract_text,
    has_suffix,
    get_latest_uploads,
)
from lakeloom.search.embedding import EmbeddingModel, embed
from lakeloom.search.inputs import DOCUMENT_FILES
from lakeloom.sources.landing import list_folder, scan_folder, with_file_bytes
from lakeloom.sources.schema import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    create_local_dataframe,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec
from lakeloom.streaming.maintenance import start_maintenance_stream

_VERSION_SCHEMA = build_schema(
    relative_path=STRING, last_modified=TIMESTAMP, size_bytes=BIGINT
)
_TEXT_SCHEMA = build_schema(
    *_VERSION_SCHEMA, status=STRING, extracted_layout=STRING, n_chars=BIGINT
)

RAW_TEXT = TableSpec("search.raw_text", _TEXT_SCHEMA, bucket_by="relative_path")
UNREADABLE_FILES = TableSpec("quarantine.documents", _TEXT_SCHEMA)
CHUNKS = TableSpec(
    "search.chunks",
    build_schema(
        relative_path=STRING,
        chunk_no=INT,
        file_url=STRING,
        chunk=STRING,
        language=STRING,
    ),
    bucket_by="relative_path",
)
POSTINGS = TableSpec(
    "search.postings",
    build_schema(
        term=STRING,
        relative_path=STRING,
        chunk_no=INT,
        term_count=BIGINT,
        chunk_length=BIGINT,
        language=STRING,
        file_url=STRING,
    ),
    bucket_by="relative_path",
    sort_by="term",
)
# Per-bucket totals used for ranking. The revision identifies buckets whose stored embeddings are stale.
BUCKET_TOTALS = TableSpec(
    "search.bucket_totals",
    build_schema(bucket=BIGINT, chunks=BIGINT, words=BIGINT, revision=BIGINT),
)
# Deleted files are kept as tombstones (null size) so that a late-arriving older version cannot restore them.
INDEXED_VERSIONS = TableSpec(
    "search.indexed_versions", _VERSION_SCHEMA, bucket_by="relative_path"
)
# Files that a sync has started to replace. After an interruption they are reprocessed even if they look unchanged.
PENDING_FILES = TableSpec("search.pending_files", build_schema(relative_path=STRING))

_FILE_KEY = ("relative_path",)
_IS_UNREADABLE = "status != 'ok'"
_REVISION = "revision"


def build_postings(chunks: DataFrame) -> DataFrame:
    """Build one posting per distinct term in each chunk, run-length encoding the sorted terms to avoid a shuffle."""
    chunk_cols = ("relative_path", "chunk_no", "language", "file_url")
    run_ends = "array_compact(transform(terms, (term, i) -> if(term <=> get(terms, i + 1), NULL, i + 1)))"
    runs = "transform(ends, (end, i) -> struct(terms[end - 1] AS term, end - nvl(get(ends, i - 1), 0) AS term_count))"
    tokenized = chunks.select(*chunk_cols, sort_array(terms("chunk")).alias("terms"))
    with_run_ends = tokenized.selectExpr(
        "*", "size(terms) AS chunk_length", f"{run_ends} AS ends"
    )
    return with_run_ends.selectExpr(*chunk_cols, "chunk_length", f"inline({runs})")


def with_chunk_frequency(postings: DataFrame) -> DataFrame:
    """Add ``chunk_frequency``, the number of chunks that contain each posting's term."""
    frequencies = postings.groupBy("term").agg(count("*").alias("chunk_frequency"))
    return join_skewed(postings, frequencies, ["term"], "left")


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute the chunk count, file count and total occurrences of each term."""
    return postings.groupBy("term").agg(
        count("*").alias("chunks"),
        count_distinct("relative_path").alias("files"),
        F.sum("term_count").alias("occurrences"),
    )


def get_index_stats(lake: Lakehouse) -> tuple[int, float | None]:
    """Return the number of chunks and their mean length in words."""
    totals = lake.read(BUCKET_TOTALS)
    return totals.selectExpr(
        "coalesce(sum(chunks), 0)", "try_divide(sum(words), sum(chunks))"
    ).first()


def with_index_counts(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Add the number of indexed ``chunks``, ``postings`` and term ``occurrences`` for each file."""
    chunk_counts = lake.read(CHUNKS).groupBy(*_FILE_KEY).agg(count("*").alias("chunks"))
    term_counts = lake.read(POSTINGS).groupBy(*_FILE_KEY)
    term_counts = term_counts.agg(
        count("*").alias("postings"), F.sum("term_count").alias("occurrences")
    )
    joined = files.join(chunk_counts, list(_FILE_KEY), "left").join(
        term_counts, list(_FILE_KEY), "left"
    )
    return joined.fillna(0, ["chunks", "postings", "occurrences"])


def chunk_vectors(lake: Lakehouse, model: EmbeddingModel) -> DataFrame:
    """Incrementally refresh the stored chunk embeddings and return them.

    The refresh reads only changed buckets and embeds only new or changed chunks.
    """
    chunks = lake.table(CHUNKS)
    totals = lake.table(BUCKET_TOTALS)
    vectors = lake.table(
        TableSpec(f"search.vectors.{model.name}", partition_by=chunks.partition_sql)
    )
    if vectors.exists() and vectors.partition_sql != chunks.partition_sql:
        vectors.drop()
    current_revision = ProgressMarker(_REVISION, totals.position(_REVISION))
    if not vectors.exists() or not vectors.reached(current_revision):
        stale_buckets = [
            row.bucket
            for row in totals.read()
            .filter(col("revision") > vectors.position(_REVISION))
            .collect()
        ]
        join_keys = ["relative_path", "chunk_no", "language", "digest"]
        hashed_chunks = chunks.read(stale_buckets).withColumn(
            "digest", xxhash64("chunk")
        )
        new_chunks = (
            anti_join(hashed_chunks, vectors.read(stale_buckets), join_keys)
            if vectors.exists()
            else hashed_chunks
        )
        embeddings = spread(new_chunks).select(
            *join_keys, embed("chunk", model).alias("vector")
        )
        if vectors.exists():
            embeddings = embeddings.unionByName(
                with_keys(vectors.read(stale_buckets), hashed_chunks, join_keys)
            )
        vectors.append(embeddings, replacing=stale_buckets, mark=current_revision)
    return vectors.read()


def _refresh_bucket_totals(lake: Lakehouse, buckets: Collection[int]) -> None:
    """Recompute and store the totals for ``buckets``, including any that are now empty."""
    chunks, postings, totals = (
        lake.table(spec) for spec in (CHUNKS, POSTINGS, BUCKET_TOTALS)
    )
    totals.create()
    revision = totals.next_mark(_REVISION)
    bucket_col = chunks.partition_of_row()
    partial_counts = (
        create_local_dataframe(
            lake.spark,
            [(bucket, 0, 0) for bucket in buckets],
            build_schema(*BUCKET_TOTALS.schema[:3]),
        )
        .union(chunks.read(buckets).select(bucket_col, lit(1), lit(0)))
        .union(postings.read(buckets).select(bucket_col, lit(0), "term_count"))
    )
    new_totals = partial_counts.groupBy("bucket").agg(
        F.sum("chunks"), F.sum("words"), lit(revision.position)
    )
    totals.replace(
        totals.read().filter(~col("bucket").isin(set(buckets))).union(new_totals),
        mark=revision,
    )


def build_search_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extractors: Extractors | None = None,
    base_url: str | None = None,
) -> None:
    """Rebuild the raw text, chunk and index tables from scratch, and quarantine unreadable files.

    ``input_dir`` contains either the documents themselves or a ``document_files`` table of uploads. Text and Markdown
    files are always indexed; other formats require an extractor. File URLs are prefixed with ``base_url``.
    """
    lake = Lakehouse(spark, output_dir)
    is_table = DOCUMENT_FILES.exists(spark, input_dir)
    uploads = (
        DOCUMENT_FILES.read(spark, input_dir)
        if is_table
        else scan_folder(spark, input_dir)
    )
    chunks = lake.table(CHUNKS)
    versions = lake.table(INDEXED_VERSIONS)
    # Drop the versions table first so that a sync after an interrupted build starts from scratch.
    versions.drop()
    raw_text = lake.save(RAW_TEXT, extract_latest_text(uploads, extractors))
    previous_buckets = chunks.partitions

    def write_index() -> None:
        chunks.replace(
            with_context(
                split_markdown(spread(raw_text, *_FILE_KEY)), base_url or input_dir
            )
        )
        lake.table(POSTINGS).replace(build_postings(chunks.read()), clustered=True)
        _refresh_bucket_totals(lake, previous_buckets | chunks.partitions)

    run_concurrently(
        spark,
        [
            write_index,
            partial(
                lake.table(UNREADABLE_FILES).replace, raw_text.filter(_IS_UNREADABLE)
            ),
        ],
    )
    versions.replace(raw_text, clustered=True)


def sync_search_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extractors: Extractors | None = None,
    base_url: str | None = None,
) -> DataFrame:
    """Incrementally update the index to match ``build_search_index``, reading only added or replaced files.

    Changes are detected by comparing the source listing with the indexed versions. If there are none, nothing is
    written. Returns each file's ``outcome``: added, replaced, removed or unchanged.
    """
    lake = Lakehouse(spark, output_dir)
    suffixes = [*TEXT_SUFFIXES, *(extractors or ())]
    _prepare_tables(lake)
    pending = lake.table(PENDING_FILES)
    is_table = DOCUMENT_FILES.exists(spark, input_dir)
    pending.create()
    if is_table:
        files = _with_size(
            get_latest_uploads(DOCUMENT_FILES.read(spark, input_dir), suffixes)
        )
    else:
        files = list_folder(spark, input_dir).filter(has_suffix(suffixes))

    def select_active(df: DataFrame, alias: str) -> DataFrame:
        return df.dropna(subset="size_bytes").select(
            *_FILE_KEY, struct("last_modified", "size_bytes").alias(alias)
        )

    outcome = """CASE WHEN indexed IS NULL THEN 'added' WHEN listed IS NULL THEN 'removed'
                      WHEN listed != indexed THEN 'replaced' ELSE 'unchanged' END AS outcome"""
    joined = select_active(files, "listed").join(
        select_active(lake.read(INDEXED_VERSIONS), "indexed"), list(_FILE_KEY), "full"
    )
    outcomes = stage_to_parquet(joined.selectExpr(*_FILE_KEY, outcome))
    paths_to_sync = (
        outcomes.filter("outcome != 'unchanged'")
        .select(*_FILE_KEY)
        .union(pending.read())
    )
    if not paths_to_sync.isEmpty():
        pending.replace(paths_to_sync.distinct())
        updates = with_keys(files, pending.read(), _FILE_KEY)
        updates = updates if is_table else with_file_bytes(spread(updates))
        _replace_files(
            lake,
            pending.read().join(updates, list(_FILE_KEY), "left"),
            base_url or input_dir,
            extractors,
        )
        pending.truncate()
    return outcomes


def maintain_search_index(
    lake: Lakehouse,
    uploads: DataFrame,
    base_url: str,
    trigger_interval: timedelta = timedelta(hours=1),
    *,
    extractors: Extractors | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Start a stream that applies file upserts and deletes, keeping chunks and index consistent with a full build."""
    _prepare_tables(lake)
    versions = lake.table(INDEXED_VERSIONS)
    suffixes = [*TEXT_SUFFIXES, *(extractors or ())]

    def process_batch(batch: DataFrame, mark: ProgressMarker) -> None:
        if versions.reached(mark):
            return
        latest = get_latest_uploads(batch, suffixes)
        if versions.partitions:
            indexed = versions.read(versions.partitions_of(batch)).selectExpr(
                *_FILE_KEY, "last_modified AS indexed"
            )
            latest = latest.join(indexed, list(_FILE_KEY), "left").filter(
                "indexed IS NULL OR last_modified > indexed"
            )
        _replace_files(lake, _with_size(latest), base_url, extractors, mark)

    return start_maintenance_stream(
        versions, "uploads", uploads, process_batch, every=trigger_interval, once=once
    )


def _with_size(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("size_bytes", length("file_bytes").cast("bigint"))


def _prepare_tables(lake: Lakehouse) -> None:
    """Reset the index tables if the versions table is missing, as an interrupted build may have left partial data."""
    versions = lake.table(INDEXED_VERSIONS)
    if not versions.exists():
        buckets = lake.table(CHUNKS).partitions | lake.table(POSTINGS).partitions
        for table in map(lake.table, (RAW_TEXT, UNREADABLE_FILES, CHUNKS, POSTINGS)):
            table.drop()
            table.create()
        _refresh_bucket_totals(lake, buckets)
        versions.create()


def _replace_files(
    lake: Lakehouse,
    changes: DataFrame,
    base_url: str,
    extractors: Extractors | None,
    mark: ProgressMarker | None = None,
) -> None:
    """Replace all stored rows for the files in ``changes``. A null ``file_bytes`` marks a deleted file."""
    with cached(spread(changes, *_FILE_KEY)) as changes, cached(
        extract_text(changes, extractors)
    ) as raw_text:
        paths = stage_to_parquet(changes.select(*_FILE_KEY))
        buckets = set(lake.table(CHUNKS).count_by_partition(paths))

        def replace_rows(spec: TableSpec, df: DataFrame) -> None:
            replace_keys(
                lake.table(spec),
                paths,
                _FILE_KEY,
                df,
                mark,
                stale=buckets if spec.bucket_by else None,
            )

        with cached(with_context(split_markdown(raw_text), base_url)) as chunks:
            run_concurrently(
                lake.spark,
                [
                    partial(replace_rows, RAW_TEXT, raw_text),
                    partial(
                        replace_rows, UNREADABLE_FILES, raw_text.filter(_IS_UNREADABLE)
                    ),
                    partial(replace_rows, CHUNKS, chunks),
                    partial(replace_rows, POSTINGS, build_postings(chunks)),
                ],
            )
        _refresh_bucket_totals(lake, buckets)
        # Write the versions last, because a retry uses them to detect which files have changed.
        replace_rows(INDEXED_VERSIONS, changes)
