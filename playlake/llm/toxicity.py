"""Score toxicity with a sentence-level support vector machine and a subsequence string kernel.

The kernel of two sentences is the sum of `SubsequenceKernel` over their word pairs, so "idiiot", "i.d.i.o.t" and
"i d i o t" are all similar to the unobfuscated word. With Nyström landmarks, a sentence's margin is a sum of per-word
terms, which each task computes once per distinct word. A document's score is that of its most toxic sentence.

Similarity alone does not put an obfuscated word on the toxic side of the decision boundary, so the training data is
augmented with copies of the toxic sentences with a letter inserted; see DeCoste and Schölkopf, "Training Invariant
Support Vector Machines" (2002).
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import (
    WordCache,
    run_start_mask,
    positions_in_runs,
    offsets_to_row_indices,
    sum_rows,
)
from playlake.llm.frames import map_batches, store, select_texts, sample_training_texts
from playlake.llm.sentences import Sentences, split_sentences
from playlake.llm.string_kernel import SubsequenceKernel, fit_svm
from playlake.operators.joins import union_all

# A sigmoid maps margins to scores: -1 gives 0.01, the decision boundary gives `TOXICITY_THRESHOLD`, and 1 gives 0.96.
TOXICITY_THRESHOLD = 0.3
_SLOPE = 4.0
_FRAGMENT_LENGTH = 5
_SENTENCES_PER_DOCUMENT = 3
_CLEAN_SENTENCE_SAMPLE_SIZE = 3000
_SENTENCES_PER_BATCH = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier whose margin is `bias` plus the sum of each word's landmark similarities times `weights`.

    `broken_words` lists the pairs of adjacent words, such as "idi ot", that are merged into one word.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    broken_words: list[tuple[str, str]]

    def margins(self, sentences: Sentences) -> np.ndarray:
        return (
            sum_rows(
                self._memo(sentences.vocabulary).to_numpy()[sentences.words],
                sentences.offsets,
            )
            + self.bias
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_margins)

    def _word_margins(self, words: pa.Array) -> pa.Array:
        return pa.array(
            self.kernel.project(words.to_numpy(zero_copy_only=False), self.weights)
        )


def fit_sentences(
    toxic: Sequence[str],
    clean: Sequence[str],
    n_landmarks: int = 384,
    cost: float = 3.0,
    n_augmentations: int = 1,
) -> ToxicityModel | None:
    """Train on labelled sentences, plus `n_augmentations` obfuscated copies of each toxic sentence.

    Each copy has a letter inserted into its most toxic word. Returns None if either class has no words.
    """
    sentences = split_sentences(pa.array([*toxic, *clean], pa.string()))
    is_toxic = sentences.owners < len(toxic)
    if is_toxic.all() or not is_toxic.any():
        return None

    vocabulary = sentences.vocabulary.to_numpy(zero_copy_only=False)
    sentence_ids = offsets_to_row_indices(sentences.offsets)
    toxic_ids = sentences.words[
        _argmax_by_group(
            _score_word_toxicity(sentences, is_toxic)[sentences.words], sentence_ids
        )[is_toxic]
    ]
    clean_ids = sentences.words[~is_toxic[sentence_ids]]
    toxic_landmarks, clean_landmarks = _choose_landmarks(
        vocabulary, toxic_ids, clean_ids, n_landmarks
    )

    kernel = SubsequenceKernel(toxic_landmarks + clean_landmarks)
    whitening = kernel.whitening()
    word_vectors = kernel.project(vocabulary, whitening)
    features = []
    for start in range(0, len(is_toxic), _SENTENCES_PER_BATCH):
        offsets = sentences.offsets[start : start + _SENTENCES_PER_BATCH + 1]
        features.append(
            sum_rows(
                word_vectors[sentences.words[offsets[0] : offsets[-1]]],
                offsets - offsets[0],
            )
        )
    context_features = np.concatenate(features)[is_toxic] - word_vectors[toxic_ids]
    for seed in range(n_augmentations):
        features.append(
            context_features
            + kernel.project(
                _insert_random_letters(vocabulary[toxic_ids], seed), whitening
            )
        )

    labels = np.append(
        np.where(is_toxic, 1.0, -1.0), np.ones(n_augmentations * len(toxic_ids))
    )
    weights, bias = fit_svm(np.concatenate(features, dtype=np.float32), labels, cost)
    return ToxicityModel(
        kernel,
        whitening @ weights,
        bias,
        _split_toxic_words(toxic_landmarks, set(vocabulary[clean_ids])),
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 4_000_000,
    mining_rounds: int = 1,
    **options,
) -> ToxicityModel | None:
    """Train a sentence classifier from document-level `labels` (`doc_id`, `toxic` 0 or 1).

    Samples at most `sample_rows` documents per label, then keeps whole texts up to `sample_bytes`. A toxic document
    contributes the sentences whose words are most associated with toxic documents. All sentences of a clean document
    count as clean; each of the `mining_rounds` adds those that the current model scores highest as hard negatives.

    Null labels are ignored, and a document with both labels is toxic. Returns None if either class has no words.
    `options` are passed to `fit_sentences`.
    """
    doc_labels_df = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("label"))
    )
    sampled_labels_df = union_all(
        doc_labels_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (False, True)
    )
    sample_df = sample_training_texts(
        store(select_texts(documents).join(F.broadcast(sampled_labels_df), "doc_id")),
        sample_bytes,
        max_labels=2,
    )
    toxic, clean = _label_sentences(
        sample_df.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    )

    model = fit_sentences(toxic, clean, **options)
    clean_df = sample_df.filter(~F.col("label")).withColumn("doc_id", F.lit(0))
    for _ in range(mining_rounds if model else 0):
        hard_negatives = (
            score(clean_df, model).select("worst_sentence").dropna().collect()
        )
        clean = sorted({*clean, *(row.worst_sentence for row in hard_negatives)})
        model = fit_sentences(toxic, clean, **options)
    return model


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1 for its full `text`, and the `worst_sentence` that produced it.

    Ties go to the first sentence. If the text is null or has no letters, or `model` is None, the score is 0 and
    `worst_sentence` is null. Duplicate rows are each scored, rows without a `doc_id` are dropped, and other
    columns are ignored.
    """
    texts_df = select_texts(documents)
    if model is None:
        return texts_df.select(
            "doc_id",
            F.lit(0.0).alias("score"),
            F.lit(None).cast("string").alias("worst_sentence"),
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        sentences = split_sentences(batch["text"], broadcast_model.value.broken_words)
        margins = broadcast_model.value.margins(sentences)
        worst_indices = _argmax_by_group(margins, sentences.owners)
        log_odds = _SLOPE * margins[worst_indices] + np.log(
            TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD)
        )
        scores = np.zeros(len(batch))
        worst_by_doc = np.full(len(batch), -1)
        scores[sentences.owners[worst_indices]] = (1 + np.tanh(log_odds / 2)) / 2
        worst_by_doc[sentences.owners[worst_indices]] = worst_indices
        worst_sentences = sentences.spell(pa.array(worst_by_doc, mask=worst_by_doc < 0))
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "worst_sentence": worst_sentences,
        }

    return map_batches(
        texts_df, score_batch, "doc_id long, score double, worst_sentence string"
    )


def _label_sentences(sample: pa.Table) -> tuple[list[str], list[str]]:
    """Return (toxic, clean) sentences: the highest-scoring of each labelled document, plus a sample of clean ones."""
    sentences = split_sentences(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy()[sentences.owners]
    scores = np.maximum.reduceat(
        _score_word_toxicity(sentences, is_toxic)[sentences.words],
        sentences.offsets[:-1],
    )
    doc_max_scores = np.zeros(len(sample))
    np.maximum.at(doc_max_scores, sentences.owners, scores)
    candidates = np.flatnonzero(scores >= 0.9 * doc_max_scores[sentences.owners])
    candidates = candidates[
        positions_in_runs(run_start_mask(sentences.owners[candidates]))
        < _SENTENCES_PER_DOCUMENT
    ]

    toxic = candidates[is_toxic[candidates]]
    # Drop candidates below half the mean score: a toxic document with no high-scoring sentence is likely mislabelled.
    toxic = toxic[scores[toxic] * len(toxic) >= scores[toxic].sum() / 2]
    all_clean = np.flatnonzero(~is_toxic)
    clean = np.union1d(
        candidates[~is_toxic[candidates]],
        all_clean[:: len(all_clean) // _CLEAN_SENTENCE_SAMPLE_SIZE + 1],
    )
    return tuple(
        sentences.spell(indices).unique().to_pylist() for indices in (toxic, clean)
    )


def _score_word_toxicity(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word from 0 to 1 by its character n-gram most strongly associated with toxic texts."""
    vocab_size = len(sentences.vocabulary)
    lengths = np.diff(sentences.offsets)
    doc_word_keys = np.repeat(sentences.owners, lengths) * vocab_size + sentences.words
    in_toxic = np.repeat(is_toxic, lengths)
    toxic_counts, clean_counts = (
        np.bincount(np.unique(doc_word_keys[mask]) % vocab_size, minlength=vocab_size)
        for mask in (in_toxic, ~in_toxic)
    )

    padded = pc.binary_join_element_wise(" ", sentences.vocabulary, " ", "")
    ngrams_per_word = np.maximum(
        pc.utf8_length(padded).to_numpy() - _FRAGMENT_LENGTH + 1, 1
    )
    word_ids = [
        np.flatnonzero(ngrams_per_word > pos)
        for pos in range(ngrams_per_word.max(initial=1))
    ]
    ngrams = [
        pc.utf8_slice_codeunits(padded.take(ids), pos, pos + _FRAGMENT_LENGTH)
        for pos, ids in enumerate(word_ids)
    ]
    word_ids, ngrams = (
        np.concatenate(word_ids),
        pa.concat_arrays(ngrams).dictionary_encode().indices.to_numpy(),
    )

    # Clean occurrences get double weight, and a pseudocount of 5 keeps rare n-grams from scoring high by chance.
    clean_weight = (
        2
        * max(toxic_counts.sum() / max(clean_counts.sum(), 1), 1)
        * np.bincount(ngrams, clean_counts[word_ids])
        + 5
    )
    toxic_weight = np.bincount(ngrams, toxic_counts[word_ids])
    scores = np.zeros(vocab_size)
    np.maximum.at(
        scores, word_ids, (toxic_weight / (toxic_weight + clean_weight))[ngrams]
    )
    return scores


def _choose_landmarks(
    vocabulary: np.ndarray,
    toxic_ids: np.ndarray,
    clean_ids: np.ndarray,
    n_landmarks: int,
) -> tuple[list[str], list[str]]:
    """Return the most frequent toxic words, and the common clean words most similar to them."""
    toxic_ids, toxic_counts = np.unique(toxic_ids, return_counts=True)
    toxic_ids = toxic_ids[
        np.argsort(-toxic_counts, kind="stable")[: (n_landmarks + 1) // 2]
    ]

    clean_ids, clean_counts = np.unique(
        clean_ids[~np.isin(clean_ids, toxic_ids)], return_counts=True
    )
    kernel = SubsequenceKernel(vocabulary[toxic_ids])
    similarity = kernel.project(
        vocabulary[clean_ids], np.eye(len(toxic_ids), dtype=np.float32)
    ).max(axis=1)
    similar_ids = clean_ids[
        np.argsort(-similarity * np.log1p(clean_counts), kind="stable")[
            : n_landmarks - len(toxic_ids)
        ]
    ]
    return vocabulary[toxic_ids].tolist(), vocabulary[similar_ids].tolist()


def _insert_random_letters(words: Sequence[str], seed: int) -> list[str]:
    """Insert one random letter, drawn from those in `words`, into each word somewhere after its first character."""
    rng = random.Random(seed)
    alphabet = sorted(set("".join(words)))
    positions = [rng.randint(1, max(len(word) - 1, 1)) for word in words]
    return [
        word[:pos] + rng.choice(alphabet) + word[pos:]
        for word, pos in zip(words, positions)
    ]


def _split_toxic_words(
    toxic_words: list[str], clean_words: set[str]
) -> list[tuple[str, str]]:
    """Return all two-part splits of the toxic words, except pairs of clean words, which may be adjacent by chance."""
    pairs = [
        (word[:pos], word[pos:]) for word in toxic_words for pos in range(1, len(word))
    ]
    return [pair for pair in pairs if not clean_words.issuperset(pair)]


def _argmax_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum value in each run of equal `groups`."""
    is_start = run_start_mask(groups)
    max_indices = np.flatnonzero(
        values
        == np.maximum.reduceat(values, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
    )
    return max_indices[run_start_mask(groups[max_indices])]
