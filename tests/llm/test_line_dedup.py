import re
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq

from lakeloom.llm import line_dedup, steps
from lakeloom.llm.corpus import select_keyed_texts
from lakeloom.llm.line_dedup import LineSimilarity, dedup_lines
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    apply_random_edits,
    is_similar,
    random_text,
    brute_force_components,
)
from tests.support import assert_rows, make_df, get_physical_plan, settings


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def test_keeps_first_line_per_component_without_python_udfs(spark):
    base_lines = [random_text(seed, 6 + 4 * seed) for seed in range(20)] + [
        "echo " * 300 + random_text("end", 9),
        "雨が降っている。" * 3,
    ]
    lines_by_doc = [
        [
            apply_random_edits(base, (doc_id, base), min(doc_id % 4, base.count(" ")))
            for base in base_lines[doc_id % 2 :: 2]
        ]
        for doc_id in range(16)
    ]
    texts = ["\n".join(lines) for lines in lines_by_doc]
    shingle_sets = {
        (doc_id, line_no): shingles(line)
        for doc_id, lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(lines)
    }
    roots = brute_force_components(
        shingle_sets, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if roots[doc_id, line_no] == (doc_id, line_no)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    plans, original_store = [], steps._store
    with mock.patch.object(
        steps,
        "_store",
        lambda df, directory: plans.append(get_physical_plan(df))
        or original_store(df, directory),
    ):
        result = dedup_lines(make_documents(spark, enumerate(texts)))
    assert_rows(result.select("doc_id", "text"), *expected)
    disallowed_nodes = set(
        re.findall(
            "Python|Arrow|Pandas|Cartesian|NestedLoop",
            "".join([*plans, get_physical_plan(result)]),
        )
    )
    assert disallowed_nodes == set()


def test_high_recall_for_pairs_just_above_threshold(spark):
    pairs = [
        (line, line[: len(line) * 5 // 6])
        for line in (random_text(seed, 8 + seed % 90) for seed in range(1500))
    ]
    pairs = [
        pair for pair in pairs if is_similar(*(shingles(line.strip()) for line in pair))
    ]
    result = dedup_lines(make_documents(spark, enumerate(map("\n".join, pairs))))
    assert len(pairs) > 1000 and result.where(
        "removed_lines = array(1)"
    ).count() >= 0.99 * len(pairs)


def test_high_recall_for_repetitive_lines_with_unique_suffix(spark):
    def make_pair(seed):
        phrase = random_text((seed, "refrain"), 2) + " "
        suffix = random_text(seed, 20 + seed % 40)
        prefix = phrase * (3 * len(suffix) // len(phrase))
        return (
            prefix + suffix,
            prefix[: len(prefix) // (1 + seed % 3)]
            + suffix[: len(suffix) * 7 // 8].strip(),
        )

    pairs = [
        pair for pair in map(make_pair, range(1500)) if is_similar(*map(shingles, pair))
    ]
    result = dedup_lines(make_documents(spark, enumerate(map("\n".join, pairs))))
    num_detected = result.where("removed_lines = array(1)").count()
    assert len(pairs) > 1000 and num_detected >= 0.99 * len(pairs)


def test_every_line_has_a_bucket_per_band(spark):
    rows = [
        (seed, 0, 0, "echo " * (seed % 100) + random_text(seed, 1 + seed % 30))
        for seed in range(300)
    ]
    bands = LineSimilarity().band_buckets(
        make_df(spark, "doc bigint, text_hash int, line_no int, line string", *rows)
    )
    assert sum(
        bucket is not None for row in bands.collect() for bucket in row[3:]
    ) == 10 * len(rows)


def get_buckets(spark, lines):
    rows = [(doc_id, 0, 0, line) for doc_id, line in enumerate(lines)]
    bands = LineSimilarity().band_buckets(
        make_df(spark, "doc bigint, text_hash int, line_no int, line string", *rows)
    )
    return [row[3:] for row in sorted(bands.collect())]


def test_buckets_depend_on_shingle_set_not_initial_sample_count(spark):
    def make_lines(num_repeats):
        return [
            phrase * num_repeats + random_text(num_words, num_words)
            for phrase in ("=", "雨が", "echo ")
            for num_words in (0, 3, 200)
        ]

    expected = get_buckets(spark, make_lines(9))
    assert get_buckets(spark, make_lines(20_000)) == expected
    with mock.patch.object(line_dedup, "_DRAWS_PER_VALUE", 1):
        assert get_buckets(spark, make_lines(9)) == expected
    assert len(set(expected)) == 9


def test_signatures_of_non_repetitive_lines_do_not_build_shingle_arrays(spark):
    with mock.patch.object(
        LineSimilarity, "shingle_hashes", side_effect=AssertionError
    ):
        assert (
            len(
                get_buckets(
                    spark,
                    [
                        random_text(num_words, num_words)
                        for num_words in (1, 10, 100, 1000)
                    ],
                )
            )
            == 4
        )


def test_sparse_line_lookup_does_not_shuffle_unmatched_texts(spark):
    texts = steps.stored(
        select_keyed_texts(
            make_documents(
                spark, [(doc_id, f"title\nbody {doc_id}") for doc_id in range(50)]
            )
        )
    )
    line_keys = steps.stored(
        texts.where("doc = 7").selectExpr("doc", "text_hash", "1 AS line_no")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = line_dedup._get_lines_by_sparse_keys(texts, line_keys).select(
            "doc", "line"
        )
        assert re.search(
            r"Exchange hashpartitioning.*\n.*BroadcastHashJoin.*LeftSemi",
            get_physical_plan(lines),
        )
        assert_rows(lines, (7, "body 7"))
        with settings(spark, {"spark.lakeloom.broadcastLimitBytes": "0"}):
            lines = line_dedup._get_lines_by_sparse_keys(texts, line_keys).select(
                "doc", "line"
            )
            assert "Broadcast" not in get_physical_plan(lines)
            assert_rows(lines, (7, "body 7"))


def test_signatures_are_computed_in_small_tasks_and_written_without_dictionary_encoding(
    spark,
):
    footers, original_store = [], steps._store

    def store_spy(df, directory):
        table = original_store(df, directory)
        if "band_0" in table.columns and not footers:
            footers.extend(
                pq.read_metadata(urlparse(file).path) for file in table.inputFiles()
            )
        return table

    with mock.patch.object(steps, "_store", store_spy):
        dedup_lines(
            make_documents(
                spark, [(doc_id, random_text(doc_id, 10)) for doc_id in range(800)]
            )
        )
    assert (
        sum(footer.num_rows for footer in footers) == 800
        and max(footer.num_rows for footer in footers) < 60
    )
    assert not any(
        footer.row_group(0).column(i).has_dictionary_page
        for footer in footers
        for i in range(13)
    )
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 40_000)
    duplicate_text = random_text("twice", 12)
    rows = [
        (1, None),
        (2, ""),
        (3, "same\n\n \nsame\r\n\tsame \nSame\n"),
        (4, long_text),
        (5, apply_random_edits(long_text, 5, 20)),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, "an id used again"),
        (None, f"{duplicate_text}\nwithout an id"),
    ]
    result = dedup_lines(
        make_documents(spark, rows).selectExpr("*", "'replaced' AS n_lines")
    )
    assert_rows(
        result.select("doc_id", "text", "n_lines", result.removed_lines.cast("string")),
        (1, None, 0, "[]"),
        (2, "", 0, "[]"),
        (3, "same\n\n \nSame\n", 7, "[3, 4]"),
        (4, long_text, 1, "[]"),
        (5, "", 1, "[0]"),
        (6, duplicate_text, 1, "[]"),
        (6, duplicate_text, 1, "[]"),
        (6, "an id used again", 1, "[]"),
        (None, "without an id", 2, "[0]"),
    )
    assert_passed_through(result)


def test_runtime_is_not_quadratic_in_line_count(spark):
    docs = make_documents(
        spark, [(1, "first\n" + "a line that comes again and again\n" * 200_000)]
    )
    deduplicated = dedup_lines(docs).where("text LIKE 'first%'").select("text")
    assert_rows(deduplicated, ("first\na line that comes again and again\n",))


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
