from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from lakeloom.llm import quality, steps
from lakeloom.llm.corpus import sample_labelled_examples
from lakeloom.llm.quality import (
    fit_network,
    fit_temperature,
    learn_word_vectors,
    score_quality,
    train_quality_model,
)
from tests.llm.support import assert_passed_through, make_documents, random_text
from tests.support import assert_rows, make_df, get_physical_plan


def make_text(seed):
    """Generate a text. Odd seeds give low-quality text: uppercase with exclamation marks, or one repeated word."""
    words = random_text(seed, 80, "abc").split()
    return " ".join(
        [words, [f"{word.upper()}!!" for word in words], words, words[:1] * 80][
            seed % 4
        ]
    )


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", *rows)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, ((doc_id, make_text(doc_id)) for doc_id in range(500)))


@pytest.fixture(scope="module")
def model(spark, docs):
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(400)]
    return train_quality_model(
        docs,
        labels(spark, [*label_rows, label_rows[0], (400, None), (None, 1), (9999, 0)]),
    )


def test_classifies_unlabelled_documents(docs, model):
    rows = score_quality(docs.filter("doc_id >= 400"), model).collect()
    assert np.mean([(row.score > 0.5) == (row.doc_id % 2 == 0) for row in rows]) >= 0.97


def test_word_vectors_are_independent_of_partitioning(docs):
    single_partition = learn_word_vectors(docs.coalesce(1))
    multi_partition = learn_word_vectors(docs.repartition(5))
    np.testing.assert_array_equal(single_partition.vectors, multi_partition.vectors)
    assert sorted(single_partition.table.collect()) == sorted(
        multi_partition.table.collect()
    )


def test_large_vocabulary_has_one_row_per_word(spark):
    docs = spark.range(0, 210_000, 1, 3).selectExpr(
        "concat('word', id % 70000, ' end') AS text"
    )
    counts = (
        learn_word_vectors(docs)
        .table.selectExpr("count AS uses")
        .groupBy("uses")
        .count()
    )
    assert_rows(counts, (3, 70_000), (210_000, 1))


def test_joined_and_in_memory_vectors_give_same_scores(docs, model):
    join_model = replace(model, word_vectors=learn_word_vectors(docs, words_at_hand=5))
    in_memory_scores, join_scores = (
        dict(score_quality(docs, m).select("doc_id", "score").collect())
        for m in (model, join_model)
    )
    assert join_scores == pytest.approx(in_memory_scores)


def test_multi_pass_scoring_matches_single_pass_without_materializing_document_vectors(
    docs, model
):
    single_pass_scores = dict(
        score_quality(docs, model).select("doc_id", "score").collect()
    )
    with mock.patch.object(steps, "_PASS_BYTES", 1):
        join_model = replace(
            model, word_vectors=learn_word_vectors(docs, words_at_hand=5)
        )
        with mock.patch.object(steps, "_store", wraps=steps._store) as store_spy:
            scored_rows = (
                score_quality(docs.union(docs), join_model)
                .select("doc_id", "score")
                .collect()
            )
    assert sorted(join_model.word_vectors.table.collect()) == sorted(
        model.word_vectors.table.collect()
    )
    assert len(scored_rows) == 2 * len(single_pass_scores) and dict(
        scored_rows
    ) == pytest.approx(single_pass_scores)
    stored_types = [
        [dtype for _, dtype in call.args[0].dtypes] for call in store_spy.call_args_list
    ]
    assert stored_types == 5 * [["bigint", "bigint", "double"]]


def test_scoring_pass_scans_text_column_once(spark, docs, model, tmp_path):
    docs.write.parquet(str(tmp_path / "texts"))
    join_model = replace(model, word_vectors=learn_word_vectors(docs, words_at_hand=5))
    with mock.patch.object(steps, "_store", wraps=steps._store) as store_spy:
        score_quality(spark.read.parquet(str(tmp_path / "texts")), join_model)
    results = store_spy.call_args.args[0]
    assert len(results.collect()) == docs.select("text").distinct().count()
    assert get_physical_plan(results).count("FileScan parquet [text") == 1


def test_training_does_not_materialize_text(spark, docs):
    with mock.patch.object(steps, "_store", wraps=steps._store) as store_spy:
        train_quality_model(docs, labels(spark, [(0, 1), (1, 0)]))
    assert "string" not in {
        dtype for call in store_spy.call_args_list for _, dtype in call.args[0].dtypes
    }


def test_vector_sum_packing_round_trips_and_is_compact_for_rare_words():
    sums = np.zeros((7, 48), np.int64)
    sums[1, [0, 5, 47]], sums[2, 1:], sums[3], sums[4, 7] = (-2, 1, 2), -1, 2, -3
    sums[5, 0], sums[6] = 128, -(2**40)
    batches = list(quality._pack_word_vectors(np.arange(7), np.ones(7, np.int64), sums))
    assert [len(value) for batch in batches for value in batch["sums"].to_pylist()] == [
        0,
        3,
        47,
        48,
        48,
        384,
        384,
    ]
    for batch in batches:
        np.testing.assert_array_equal(
            quality._unpack_sums(batch["sums"]), sums[batch["word"].to_numpy()]
        )


def test_out_of_vocabulary_words_do_not_map_to_known_vectors(spark, model):
    oov_docs = make_documents(
        spark, ((doc_id, f"unknown{doc_id}") for doc_id in range(500))
    )
    assert (
        np.ptp([row.score for row in score_quality(oov_docs, model).collect()]) < 1e-9
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:1500], targets[:1500])
    assert (
        np.mean((network.probabilities(features[1500:]) > 0.5) == targets[1500:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes.astype(int)) == pytest.approx(
        3, rel=0.1
    )


def test_labelled_sample_respects_size_limit(spark, docs):
    assert (
        30
        <= sample_labelled_examples(
            docs, labels(spark, ((doc_id, 1) for doc_id in range(500))), 50
        ).count()
        <= 50
    )


def test_handles_edge_case_rows(spark, model):
    mostly_low_quality_text = " ".join([make_text(0)] * 20 + [make_text(1)] * 2000)
    rows = [
        (1, None),
        (2, ""),
        (3, mostly_low_quality_text),
        (None, make_text(2)),
        (4, make_text(2)),
        (4, make_text(2)),
    ]
    result = score_quality(
        make_documents(spark, rows).selectExpr("*", "'replaced' AS score"), model
    )
    scores = dict(result.select("doc_id", "score").collect())
    assert (
        result.count() == 6
        and 0 <= scores[1] == pytest.approx(scores[2])
        and scores[2] <= 1
    )
    assert scores[3] < 0.5 < scores[None] == pytest.approx(scores[4])
    assert_passed_through(result)


def test_handles_empty_input(spark):
    untrained_model = train_quality_model(make_documents(spark, []), labels(spark, []))
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []
    assert_rows(
        score_quality(make_documents(spark, [(1, "a b")]), untrained_model).select(
            "score"
        ),
        (0.5,),
    )
