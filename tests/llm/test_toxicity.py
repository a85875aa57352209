import random
import shutil
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlake.llm import queries, toxicity
from playlake.llm.corpus import Corpus
from playlake.llm.sentences import split_sentences
from playlake.llm.string_kernel import SubsequenceKernel, fit_svm
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents

# The insults and the sentences containing them are synthetic test data.
INSULTS = ["idiot", "moron", "pathetic", "worthless"]
OBFUSCATED_INSULTS = [
    "IDIOT",
    "i d i o t",
    "m.o.r.o.n",
    "id1iot",
    "idiiot",
    "idxiot",
    "patthetic",
    "worthzless",
]
BENIGN_WORDS = "you are a the this is what my our good idea more morning path worth world friend song today very".split()


def random_sentence(rng, *extra_words):
    words = [*rng.choices(BENIGN_WORDS, k=rng.randint(2, 9)), *extra_words]
    return " ".join(rng.sample(words, len(words))) + "."


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return toxicity.fit_sentences(
        [random_sentence(rng, word) for word in INSULTS * 25],
        [random_sentence(rng) for _ in range(400)],
    )


def test_kernel_equals_sum_over_shared_subsequences():
    def extract_features(word):
        weights = Counter()
        for subsequence in combinations(enumerate(f" {word} "), 3):
            weights["".join(letter for _, letter in subsequence)] += 0.6 ** (
                subsequence[2][0] - subsequence[0][0]
            )
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    def dot_product(left, right):
        return sum(weight * right[key] for key, weight in left.items())

    landmarks = ["banana", "a", "café"]
    words = ["bandana", "a", "cxafé", "ананас", "banana"]
    expected = [
        [
            dot_product(extract_features(word), extract_features(landmark)) ** 2
            for landmark in landmarks
        ]
        for word in words
    ]
    kernel = SubsequenceKernel(landmarks, decay=0.6, degree=2)
    assert kernel.project(words, np.eye(3)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    reconstructed = (
        kernel.project(words, kernel.whitening())
        @ kernel.project(landmarks, kernel.whitening()).T
    )
    assert reconstructed == pytest.approx(np.array(expected), abs=1e-4)


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    labels = np.sign(features @ [1, -2, 0, 0.5] + 0.7 + rng.normal(0, 0.5, 300))
    weights, bias = fit_svm(features, labels, cost=2)
    dual_coefs = (
        2 * 2 * np.maximum(1 - labels * (features @ weights + bias), 0) * labels
    )
    assert [*weights, bias] == pytest.approx(
        [*(dual_coefs @ features), dual_coefs.sum()], abs=1e-3
    )


def test_split_sentences_normalizes_obfuscated_words():
    sentences = split_sentences(
        pa.array(["", "You i.D.i-o_t! So m o r o n\nx\nend end 12", "... 1", "z" * 50])
    )
    assert sentences.spell(np.arange(5)).to_pylist() == [
        "you idiot",
        "so moron",
        "x",
        "end",
        f"{'z' * 48} zz",
    ]
    assert sentences.owners.tolist() == [1, 1, 1, 1, 3]


@pytest.mark.parametrize("word", OBFUSCATED_INSULTS)
def test_detects_obfuscated_insults(model, word):
    sentences = split_sentences(
        pa.array([f"this is what {word} today", "this idiom is worthy"])
    )
    obfuscated_margin, benign_margin = model.margins(sentences)
    assert obfuscated_margin > 0 > benign_margin


def test_rejoins_split_words_within_a_sentence():
    texts = pa.array(["so IDI ot!", "idi. ot", "idi\not", "ot idi", "ot", "idi on"])
    sentences = split_sentences(texts, [("idi", "ot"), ("mor", "on")])
    assert sentences.spell(np.arange(8)).to_pylist() == [
        "so idiot",
        "idi",
        "ot",
        "idi",
        "ot",
        "ot idi",
        "ot",
        "idi on",
    ]


def test_detects_split_insult_unless_both_parts_are_benign(spark):
    rng = random.Random(3)
    benign_sentences = [random_sentence(rng) for _ in range(400)] + [
        random_sentence(rng, "less") for _ in range(20)
    ]
    model = toxicity.fit_sentences(
        [random_sentence(rng, word) for word in INSULTS * 25], benign_sentences
    )
    texts = [
        f"this is {word[:pos]} {word[pos:]} today"
        for word in INSULTS
        for pos in range(1, len(word))
    ]
    scored_rows = toxicity.score(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert [
        texts[row.doc_id]
        for row in scored_rows
        if row.score < toxicity.TOXICITY_THRESHOLD
    ] == ["this is worth less today"]


def test_corpus_trained_model_tolerates_inserted_letters(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    model = toxicity.train(corpus.documents, corpus.table("labels"))
    splits = [
        (word[:pos], word[pos:]) for word in INSULTS for pos in range(1, len(word))
    ]
    texts = [
        f"that is the {letter.join(parts)}"
        for parts in splits
        for letter in string.ascii_lowercase
    ]
    assert np.mean(model.margins(split_sentences(pa.array(texts))) > 0) >= 0.9


def test_scores_edge_case_rows_and_long_documents(spark, model):
    rng = random.Random(2)
    long_text = " ".join(random_sentence(rng) for _ in range(20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (4, long_text),
        (5, f"{long_text} You moron. You moron!"),
        *[(6, "idiot")] * 2,
    ]
    rows += [(7, "more " * 999), (8, "q" * 99_999), (None, "x")]
    scored_rows = toxicity.score(documents(spark, rows), model).collect()
    assert (
        sorted(
            row.doc_id
            for row in scored_rows
            if row.score >= toxicity.TOXICITY_THRESHOLD
        )
        == [5, 6, 6]
        and len(scored_rows) == 9
    )
    assert_rows_equal(
        [row for row in scored_rows if row.doc_id < 4],
        [(doc_id, 0.0, None) for doc_id in (1, 2, 3)],
    )
    assert [row.worst_sentence for row in scored_rows if row.doc_id == 5] == [
        "you moron"
    ]
    assert toxicity.score(documents(spark, []), model).collect() == []
    assert_rows_equal(
        toxicity.score(documents(spark, [(1, None)]), model), [(1, 0.0, None)]
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (None, 1)], [(1, 0), (3, 1)], [(2, 1), (2, 0)]]
)
def test_train_returns_none_without_both_classes(spark, labels):
    docs_df = documents(spark, [(1, "good song"), (2, "you idiot"), (3, None)])
    model = toxicity.train(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert model is None and {
        row.score for row in toxicity.score(docs_df, model).collect()
    } == {0}


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(fetch_rows(medium_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/documents.parquet", tmp_path)
    labels = pq.read_table(f"{odd_dir}/labels.parquet")
    corrupted_labels = [
        row | {"toxic": 1} if is_held_out(row["doc_id"]) else row
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupted_labels, labels.schema),
        tmp_path / "labels.parquet",
    )
    baseline, actual = (
        sorted(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in (odd_dir, str(tmp_path))
    )
    assert [row.score for row in baseline] == pytest.approx(
        [row.score for row in actual], abs=1e-4
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in baseline)
