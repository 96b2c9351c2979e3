"""Corpus-wide exact and near-duplicate line removal, using only built-in DataFrame functions.

1. Find exact duplicates by 128-bit hash and exclude them, so boilerplate enters the similarity search only once.
2. Compute a MinHash signature over the character shingles of each remaining line and split it into LSH bands.
3. Verify candidate pairs that share a bucket by the exact Jaccard similarity of their 64-bit shingle hashes.
4. Group similar lines into connected components with union-find and keep the first line of each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_union,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lakeloom.llm.components import SKETCH_WORDS, link_buckets
from lakeloom.llm.corpus import (
    ROW_KEY,
    join_results_by_row_key,
    select_keyed_texts,
    bind_once,
    text_or_empty,
)
from lakeloom.llm.steps import Materializer, configured, stored, workspace
from lakeloom.plans.sizing import can_broadcast, get_shuffle_partitions

_LINE_KEY = (*ROW_KEY, "line_no")

# Lines are shingled as UTF-16, which allows random access by offset without scanning from the start.
_ENCODING, _CHAR_BYTES = "UTF-16BE", 2

_WHITESPACE = " \t\r"
_DRAWS_PER_VALUE = 4.5
_RANK_BITS = 40

# MinHash aggregates one group per line and band, and each task's fast hash map has limited capacity.
_MINHASH_TASKS_PER_PARTITION = 3

# Intermediate results are mostly hashes, so Parquet would build a dictionary only to fall back to plain encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    Lines are near duplicates if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at
    least ``percent``; a shorter line is a single shingle. A pair with similarity s shares a bucket with probability
    about 1 - (1 - s^band_values)^bands. With the defaults that is over 99% at the threshold, and over 99.99% at 0.9.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 10
    band_values: int = 4

    def shingle_starts(self, encoded: Column, kind: str) -> Column:
        last_start = greatest(
            length(encoded) - self.shingle_chars * _CHAR_BYTES + 1, lit(1)
        )
        return sequence(lit(1), last_start.cast(kind), lit(_CHAR_BYTES))

    def shingle_hash(self, encoded: Column, start: Column) -> Column:
        return xxhash64(
            substring(encoded, start, lit(self.shingle_chars * _CHAR_BYTES))
        )

    def shingle_hashes(self, line: str) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self.shingle_starts(encoded, "int"),
                lambda start: self.shingle_hash(encoded, start),
            )

        return bind_once(encode(line, _ENCODING), hash_shingles)

    def band_buckets(
        self,
        lines: DataFrame,
        materialize: Materializer = stored,
        lookup_lines: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return each line's key and one LSH bucket column per band.

        The first attempt estimates the shingle count from the number of positions, which avoids building a shingle
        array. If a signature is incomplete, by chance or because the line is repetitive, it is recomputed from the
        distinct shingles, doubling the draws on each retry. ``lookup_lines`` can supply a cheaper way to fetch lines
        by key than joining against all of ``lines``.
        """
        lookup_lines = lookup_lines or (
            lambda line_keys: lines.join(line_keys, list(_LINE_KEY), "left_semi")
        )
        num_draws = _DRAWS_PER_VALUE * self.bands * self.band_values
        attempts = [
            materialize(
                _compute_lsh_buckets(_sample_by_position(lines, self, num_draws), self)
            )
        ]
        while not (
            incomplete_keys := materialize(_find_incomplete_signatures(attempts[-1]))
        ).isEmpty():
            num_draws *= 2
            attempts.append(
                materialize(
                    _compute_lsh_buckets(
                        _sample_by_shingle(
                            lookup_lines(incomplete_keys), self, num_draws
                        ),
                        self,
                    )
                )
            )
        return reduce(DataFrame.unionByName, attempts).dropna()

    def with_sketches(self, lines: DataFrame) -> DataFrame:
        """Add the shingle set's ``size`` and ``sketch`` to each (``node``, ``line``) row."""
        lines = lines.repartition("node")
        shingles = lines.select(
            "node", array_distinct(self.shingle_hashes("line")).alias("shingles")
        )
        shingles = shingles.select("node", explode_outer("shingles").alias("shingle"))
        # Group by 64-bit sketch word so each shingle updates one word instead of the whole sketch.
        by_word = shingles.groupBy(
            "node", expr(f"shingle >> 6 & {SKETCH_WORDS - 1} AS word")
        )
        words = by_word.agg(
            count("*").alias("size"), expr("bit_xor(1L << int(shingle & 63)) AS bits")
        )
        sketch = array(
            *(
                expr(f"bit_or(if(word = {word}, bits, 0))")
                for word in range(SKETCH_WORDS)
            )
        )
        return lines.join(
            words.groupBy("node").agg(
                F.sum("size").alias("size"), sketch.alias("sketch")
            ),
            "node",
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add ``linked``: whether ``text_a`` and ``text_b`` meet the Jaccard threshold, using precomputed set sizes."""
        union_size = size(
            array_union(self.shingle_hashes("text_a"), self.shingle_hashes("text_b"))
        ).cast("long")
        return pairs.withColumn(
            "linked",
            (100 + self.percent) * union_size <= 100 * expr("set_a.size + set_b.size"),
        )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate identical and similar lines, keeping the first of each component by ``doc_id`` and line number.

    Replaces ``text`` with the remaining lines, and adds ``n_lines`` (input line count) and ``removed_lines`` (sorted,
    zero-based line numbers). Lines are split on line feeds, trimmed and compared case-sensitively. Blank lines are
    always kept. A null or empty text has no lines and is returned unchanged; a text with all of its lines removed
    becomes empty. Null ids sort last. Rows with the same id and text count as one document. Other columns pass
    through, and empty input produces an empty result.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as materialize, configured(
        docs.sparkSession, _NO_DICTIONARY_ENCODING
    ):
        exact_duplicates = materialize(_find_exact_duplicate_lines(texts, materialize))
        bands = similarity.band_buckets(
            _get_lines_excluding_keys(texts, exact_duplicates),
            materialize,
            partial(_get_lines_by_sparse_keys, texts),
        )
        buckets = bands.unpivot(list(_LINE_KEY), None, "band", "bucket").drop("band")
        shared_buckets = materialize(
            buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        candidates = materialize(buckets.join(shared_buckets, "bucket", "left_semi"))
        lines_to_remove = stored(
            _group_line_numbers(
                exact_duplicates.unionByName(
                    _find_near_duplicate_lines(
                        texts, candidates, similarity, materialize
                    )
                )
            )
        )
    return _remove_lines(docs, lines_to_remove)


def _group_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )


def _exclude_line_numbers(lines: Column, line_numbers: Column) -> Column:
    return array_except(
        sequence(lit(0), size(lines) - 1), coalesce(line_numbers, array())
    )


def _extract_lines(
    texts: DataFrame, get_line_numbers: Callable[[Column], Column]
) -> DataFrame:
    """Return the key and trimmed ``line`` of each non-blank line selected by ``get_line_numbers``."""

    def select_lines(lines: Column) -> Column:
        return transform(
            get_line_numbers(lines),
            lambda i: struct(i.alias("line_no"), lines[i].alias("line")),
        )

    lines = texts.select(*ROW_KEY, inline(bind_once(split("text", "\n"), select_lines)))
    # Trimming characters other than spaces scans the whole line, so only trim lines that need it.
    line = col("line")
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return lines.withColumn(
        "line", when(needs_trim, btrim(line, lit(_WHITESPACE))).otherwise(line)
    ).filter(line != "")


def _get_lines_excluding_keys(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    # Partition by document so a line's shingles can be aggregated without another shuffle.
    num_partitions = _MINHASH_TASKS_PER_PARTITION * get_shuffle_partitions(texts)
    excluded_lines = _group_line_numbers(
        line_keys.repartition(num_partitions, *ROW_KEY)
    )
    texts = texts.repartition(num_partitions, *ROW_KEY).join(
        excluded_lines, list(ROW_KEY), "left"
    )
    return _extract_lines(
        texts, lambda lines: _exclude_line_numbers(lines, col("numbers"))
    )


def _get_lines_by_keys(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    return _extract_lines(
        texts.join(_group_line_numbers(line_keys), list(ROW_KEY)),
        lambda _: col("numbers"),
    ).distinct()


def _get_lines_by_sparse_keys(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Like ``_get_lines_by_keys``, for keys in few documents. Filters the scan by broadcast semi join if possible."""
    doc_ids = line_keys.select("doc")
    return _get_lines_by_keys(
        (
            texts.join(broadcast(doc_ids), "doc", "left_semi")
            if can_broadcast(doc_ids)
            else texts
        ),
        line_keys,
    )


def _find_exact_duplicate_lines(
    texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the keys of lines that exactly duplicate an earlier line."""
    lines = _extract_lines(texts, lambda lines: sequence(lit(0), size(lines) - 1))
    digest_cols = {
        "high": xxhash64("line"),
        "low": xxhash64(octet_length("line"), "line"),
    }
    digests = materialize(
        lines.withColumns(digest_cols).select(
            *digest_cols, struct(*_LINE_KEY).alias("place")
        )
    )
    groups = digests.groupBy(*digest_cols).agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    return (
        digests.join(materialize(groups.filter("size > 1")), list(digest_cols))
        .filter("place != first")
        .select("place.*")
    )


def _find_near_duplicate_lines(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    materialize: Materializer,
) -> DataFrame:
    """Return the keys of LSH ``candidates`` that are in the same connected component as an earlier line."""
    # Surrogate ids assigned in key order are cheaper to join and compare than the composite line keys.
    nodes = materialize(
        candidates.select(*_LINE_KEY)
        .distinct()
        .sort(*_LINE_KEY)
        .withColumn("node", monotonically_increasing_id())
    )
    lines = materialize(
        _get_lines_by_keys(texts, nodes)
        .join(nodes, list(_LINE_KEY))
        .select("node", "line")
    )
    lines = materialize(
        similarity.with_sketches(lines).withColumnRenamed("line", "text")
    )
    candidates = materialize(
        candidates.join(nodes, list(_LINE_KEY)).select("bucket", "node")
    )
    candidates = candidates.selectExpr("*", "true AS seeks", "true AS listed")
    forest = link_buckets(
        candidates, lines, similarity.percent, similarity.verify, materialize
    )
    return nodes.join(forest, "node", "left_semi").drop("node")


def _with_sampling_bounds(
    lines: DataFrame, num_shingles: Column, num_draws: float
) -> DataFrame:
    """Add ``reach``, the rank cutoff that yields about ``num_draws`` draws, and the hash ``passes`` that cover it."""
    lines = lines.withColumn(
        "reach", (num_draws * 2.0**_RANK_BITS / num_shingles).cast("long")
    )
    return lines.withColumn("passes", sequence(lit(0), shiftright("reach", _RANK_BITS)))


def _sample_by_position(
    lines: DataFrame, similarity: LineSimilarity, num_draws: float
) -> DataFrame:
    encoded, start = col("encoded"), col("start")
    lines = lines.select(*_LINE_KEY, encode("line", _ENCODING).alias("encoded"))
    num_positions = greatest(
        length(encoded) / _CHAR_BYTES - similarity.shingle_chars + 1, lit(1)
    )
    starts = explode(similarity.shingle_starts(encoded, "long"))
    lines = _with_sampling_bounds(lines, num_positions, num_draws).withColumn(
        "start", starts
    )
    return lines.withColumns(
        {"shingle": similarity.shingle_hash(encoded, start), "is_first": start == 1}
    )


def _sample_by_shingle(
    lines: DataFrame, similarity: LineSimilarity, num_draws: float
) -> DataFrame:
    lines = lines.select(
        *_LINE_KEY, array_distinct(similarity.shingle_hashes("line")).alias("shingles")
    )
    lines = _with_sampling_bounds(lines, size("shingles"), num_draws)
    return lines.selectExpr(
        "*", "posexplode_outer(shingles) AS (at, shingle)"
    ).withColumn("is_first", col("at") == 0)


def _compute_lsh_buckets(shingles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one row per line with a bucket per band, null where draws below the rank cutoff fill too few slots.

    As in the fast MinHash of Dahlgaard, Knudsen and Thorup (2017), one hash determines both a shingle's slot and its
    rank, and each pass produces higher ranks than the previous one. A band has twice as many slots as values, and its
    values are the smallest slot minima. Once enough slots are filled, higher ranks cannot change them. High ranks can
    therefore be filtered before aggregating, and a bucket depends only on the shingle set, regardless of the cutoff.
    """
    band_size = similarity.band_values
    low_bits = 64 - _RANK_BITS
    num_slots = 2 * band_size
    low_mask = 2**low_bits - 1
    empty_sentinel = 2**63 - 1
    entries = (
        # A shingle that misses the rank cutoff in the first pass misses it in every pass.
        shingles.filter(f"shingle >>> {low_bits} < reach OR is_first")
        # With a plain explode, the optimizer infers an empty-array filter that would extract every line again.
        .withColumn("pass", explode_outer("passes"))
        .withColumn("hash", expr("if(pass = 0, shingle, xxhash64(shingle ^ pass))"))
        .withColumn("rank", expr(f"pass << {_RANK_BITS} | hash >>> {low_bits}"))
        # A line with no draws below the cutoff must still produce a row, with all buckets null.
        .filter("rank < reach OR is_first")
        .withColumn("spot", expr(f"(hash & {low_mask}) * {similarity.bands}"))
        .withColumn("band", expr(f"coalesce(spot >> {low_bits}, 0)"))
        .withColumn(
            "slot",
            expr(f"coalesce((spot & {low_mask}) * {num_slots} >> {low_bits}, 0)"),
        )
        .withColumn(
            "entry", expr(f"if(rank < reach, coalesce(rank, 0), {empty_sentinel})")
        )
    )
    minima = array(
        *(
            expr(f"coalesce(min(entry) FILTER (WHERE slot = {slot}), {empty_sentinel})")
            for slot in range(num_slots)
        )
    )
    bands = entries.groupBy(*_LINE_KEY, "band").agg(sort_array(minima).alias("minima"))
    values = [col("minima")[i] for i in range(band_size)]
    bands = bands.select(
        *_LINE_KEY,
        "band",
        when(values[-1] < empty_sentinel, xxhash64(*values)).alias("bucket"),
    )
    buckets = (
        expr(f"max(bucket) FILTER (WHERE band = {band}) AS band_{band}")
        for band in range(similarity.bands)
    )
    return bands.groupBy(*_LINE_KEY).agg(*buckets)


def _find_incomplete_signatures(signatures: DataFrame) -> DataFrame:
    return signatures.filter(reduce(or_, map(isnull, signatures.columns))).select(
        *_LINE_KEY
    )


def _remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    joined, result_col = join_results_by_row_key(docs, lines_to_remove)
    line_numbers = col(result_col)["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(_exclude_line_numbers(lines, line_numbers), lambda i: lines[i]),
            "\n",
        )

    text = text_or_empty()
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return joined.withColumns(
        {
            "text": when(line_numbers.isNull(), col("text")).otherwise(
                bind_once(split(text, "\n"), join_remaining_lines)
            ),
            "n_lines": when(text == "", 0).otherwise(num_newlines + 1).cast("long"),
            "removed_lines": coalesce(line_numbers, array()),
        }
    ).drop(result_col)
