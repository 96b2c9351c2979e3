import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from lakeloom.llm.queries import repeated_passages
from lakeloom.llm.repeats import (
    find_maximal_repeats,
    iter_lcp_intervals,
    remove_repeats,
    find_repeat_groups,
)
from tests.llm.support import assert_passed_through, make_documents, random_text
from tests.support import assert_rows, run_sql

# A small alphabet produces many overlapping repeats, both within and across texts.
REPETITIVE_TEXTS = [
    "".join(random.Random(seed).choices("ab", k=3 * seed)) for seed in range(40)
] + ["a" * 90, "abc" * 30]


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[start : start + min_length])
        for text in encoded_texts
        for start in range(len(text) - min_length + 1)
    )
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[hash(text[start : start + min_length])] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = b"".join(
            text[slice(*gap.span())] for gap in re.finditer(b"\0+", removal_mask)
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def assert_equals_brute_force(result, rows, min_length):
    actual = Counter(
        (row.doc_id, str(list(map(tuple, row.removed_spans))), bytes(row.kept_bytes))
        for row in result.collect()
    )
    expected = zip(
        rows, brute_force_remove_repeats([text for _, text in rows], min_length)
    )
    assert actual == Counter(
        (doc_id, str(spans), kept_bytes)
        for (doc_id, _), (spans, kept_bytes) in expected
    )


def test_lcp_intervals_are_yielded_in_post_order():
    suffixes = [b"a", b"ana", b"anana", b"banana", b"na", b"nana"]
    assert list(iter_lcp_intervals(suffixes)) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
        (0, 0, 6),
    ]


def test_reports_only_left_and_right_maximal_repeats():
    left_contexts = [b"xab", b"yab", b"zb"]
    suffixes = [b"cd1", b"cd2", b"ce"]
    actual = {
        (left, right, frozenset(members))
        for left, right, members in find_maximal_repeats(left_contexts, suffixes, 2)
    }
    assert actual == {(2, 2, frozenset({0, 1})), (1, 1, frozenset({0, 1, 2}))}


@pytest.mark.parametrize("max_bucket", [20_000, 40, 0])
def test_removal_matches_brute_force_regardless_of_bucket_splitting(spark, max_bucket):
    rows = list(enumerate(REPETITIVE_TEXTS))
    assert_equals_brute_force(
        remove_repeats(make_documents(spark, rows), 14, max_bucket), rows, 14
    )


def test_repeated_passages_query_matches_brute_force(spark, small_data_dir):
    ids, texts = (
        run_sql(small_data_dir, "SELECT doc_id, text FROM documents")
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    assert_rows(repeated_passages(spark, small_data_dir), *expected)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 40_000)
    shared_passage = "é" + random_text("shared", 60)[:198]
    duplicate_text = random_text("twice", 60)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{shared_passage}>"),
        (4, f"({shared_passage})"),
        (5, f"[{shared_passage[1:]}]"),
    ]
    rows += [(6, long_text), (6, long_text[999:1500])]
    rows += [
        (7, duplicate_text),
        (7, duplicate_text),
        (None, "z" * 200),
        (None, "y" * 201),
        (8, long_text[5000:5100]),
        (9, long_text[5100:5200]),
    ]
    result = remove_repeats(
        make_documents(spark, rows).selectExpr("*", "'replaced' AS n_bytes")
    )
    assert_equals_brute_force(result, rows, 200)
    assert_passed_through(result)


def get_groups(spark, texts, min_length):
    groups = defaultdict(set)
    for row in find_repeat_groups(
        make_documents(spark, enumerate(texts)), min_length
    ).collect():
        groups[row.group_id].add((row.doc_id, row.start, row.end))
    return list(groups.values())


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = random_text("passage", 400)[:1500]
    texts = [f"A{passage}B", f"CC{passage}D{passage}", random_text("clean", 100)]
    assert get_groups(spark, texts, 200) == [
        {(0, 1, 1501), (1, 2, 1502), (1, 1503, 3003)}
    ]


def test_groups_list_all_occurrences_and_cover_removed_spans(spark):
    covered_positions = set()
    for group in get_groups(spark, REPETITIVE_TEXTS, 14):
        [substring] = {
            REPETITIVE_TEXTS[doc_id][start:end] for doc_id, start, end in group
        }
        lookahead = re.compile(f"(?={substring})")
        occurrences = {
            (doc_id, match.start())
            for doc_id, text in enumerate(REPETITIVE_TEXTS)
            for match in lookahead.finditer(text)
        }
        assert (
            len(substring) >= 14
            and len(occurrences) > 1
            and occurrences == {(doc_id, start) for doc_id, start, _ in group}
        )
        covered_positions |= {
            (doc_id, offset)
            for doc_id, start, end in group
            for offset in range(start, end)
        }
    expected = enumerate(brute_force_remove_repeats(REPETITIVE_TEXTS, 14))
    assert covered_positions == {
        (doc_id, offset)
        for doc_id, (spans, _) in expected
        for span in spans
        for offset in range(*span)
    }


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
