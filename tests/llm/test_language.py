import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import language, queries
from playlake.llm.frames import sample_training_texts
from playlake.llm.lattice import Lattice, Vocabulary
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents, random_text

VOCABULARY = Vocabulary(
    [b"ab", b"ba", b"aba", b"bab", b"abab", b" a", b"xy", b" x", "é".encode()]
)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_marginals_match_exhaustive_segmentation():
    words = ["ababab", "", "q", " abaqbabé", "bababa"]
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    )
    lattice = Lattice(VOCABULARY, pa.array(words))
    expected_counts = np.zeros(len(log_probs))
    for word, log_likelihoods in zip(words, lattice.log_likelihoods(log_probs)):
        segmentations = list(enumerate_segmentations(word.encode()))
        probs = np.exp(
            [log_probs[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        assert log_likelihoods == pytest.approx(np.log(probs.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum()
        ):
            np.add.at(expected_counts, np.array(segmentation, int), posterior)
    probs = lattice.edge_probabilities(log_probs[lattice.pieces, 0])
    assert np.bincount(lattice.pieces, probs, len(log_probs)) == pytest.approx(
        expected_counts
    )


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "'extra' AS label"
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    rng = random.Random(1)
    training_rows = [
        ("aa", random_text(rng, 300, "ab")),
        ("xx", random_text(rng, 300, "xy")),
        (None, "ab"),
        ("no", None),
        ("no", "12 ?"),
    ]
    model = language.train(make_examples_df(spark, training_rows), VOCABULARY)
    assert model.languages == ["aa", "xx"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1, abs=1e-4)

    mixed_language_text = (
        f"{random_text(rng, 10_000, 'ab')} {random_text(rng, 20_000, 'xy')}"
    )
    rows = [
        (1, "ABBA abab"),
        (2, "xyx"),
        (2, "xyx"),
        (6, mixed_language_text),
        (7, "ab" * 5000),
    ]
    rows += [(3, None), (4, ""), (5, "1 + 2 😀")]
    predictions = language.identify(
        documents(spark, [*rows, (None, "ab")]), model
    ).collect()
    expected = [(1, "aa", 1), (2, "xx", 1), (2, "xx", 1), (6, "xx", 1), (7, "aa", 1)]
    expected += [(doc_id, "und", 0) for doc_id in (3, 4, 5)]
    assert_rows_equal(
        [(row.doc_id, row.lang_pred, round(row.score)) for row in predictions], expected
    )
    assert language.identify(documents(spark, []), model).collect() == []
    assert_rows_equal(
        language.identify(documents(spark, [(1, None)]), model), [(1, "und", 0.0)]
    )


def test_tie_resolves_to_first_language(spark):
    uniform_log_probs = np.full(
        (len(VOCABULARY.pieces), 2), -math.log(len(VOCABULARY.pieces))
    )
    model = language.LanguageModel(VOCABULARY, ["aa", "xx"], uniform_log_probs)
    assert_rows_equal(
        language.identify(documents(spark, [(1, "日本")]), model), [(1, "aa", 0.5)]
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train(make_examples_df(spark, []), VOCABULARY)
    assert_rows_equal(
        language.identify(documents(spark, [(1, "some words")]), model),
        [(1, "und", 0.0)],
    )


def test_training_sample_is_bounded_and_covers_all_labels(spark):
    rows = (
        [("many", f"{i:010}") for i in range(2000)]
        + [("many", "a copy....")] * 1000
        + [("huge", "x" * 50_000)]
    )
    input_df = spark.createDataFrame(rows, "label string, text string")
    assert_rows_equal(
        sample_training_texts(input_df, 1000, max_labels=2).groupBy("label").count(),
        [("many", 100), ("huge", 1)],
    )
    with pytest.raises(ValueError, match="more than 1"):
        sample_training_texts(input_df, 1000, max_labels=1)


def test_job_meets_accuracy_threshold_on_held_out_documents(spark, odd_dir):
    true_labels = dict(
        fetch_rows(
            odd_dir, "SELECT doc_id, if(text IS NULL, 'und', lang) FROM documents"
        )
    )
    predictions = queries.document_languages(spark, odd_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in predictions
        if row.held_out and true_labels[row.doc_id]
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.97
