"""Language identification using unigram models over a fixed public vocabulary, marginalised over segmentations.

Each language has its own probabilities for the same subword pieces. A text's likelihood is summed over all possible
segmentations, which avoids bias towards the language a tokenizer was designed for. The probabilities are fitted by
expectation-maximisation, following Kudo, "Subword Regularization" (2018).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import WordCache, offsets_to_row_indices, split_words, sum_rows
from playlake.llm.frames import (
    map_batches,
    to_valid_utf8,
    store,
    select_texts,
    sample_training_texts,
)
from playlake.llm.lattice import Lattice, Vocabulary, slice_by_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Smoothing weights for interpolating each language with the cross-language mean and the uniform distribution.
_BORROWED, _UNIFORM = 0.02, 0.001
# Per-task budgets, in array cells, for a lattice edge table, a summation chunk and the word cache.
_LATTICE_CELLS = 200_000
_SUM_CELLS = 2_000_000
_MEMO_CELLS = 3_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each vocabulary piece (rows) in each language (columns)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language matrix of log-likelihoods. Texts with no letters get all zeros."""
        words, offsets = _words(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        chunk_size = _SUM_CELLS // len(self.languages)
        for start in range(0, len(words), chunk_size):
            scores = (
                self._memo(words.slice(start, chunk_size))
                .flatten()
                .to_numpy()
                .reshape(-1, len(self.languages))
            )
            sums += sum_rows(scores, np.clip(offsets - start, 0, len(scores)))
        return sums

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words, _MEMO_CELLS // max(len(self.languages), 4))

    def _score_words(self, words: pa.Array) -> pa.Array:
        prefixed = _add_word_prefix(words)
        chunks = slice_by_bytes(prefixed, _LATTICE_CELLS // len(self.languages))
        scores = [
            Lattice(self.vocabulary, prefixed[chunk]).log_likelihoods(
                self.log_probabilities
            )
            for chunk in chunks
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(scores, dtype=np.float32).ravel(), len(self.languages)
        )


def train(
    examples: DataFrame,
    vocabulary: Vocabulary,
    sample_bytes: int = 2_000_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model to `text` and `lang`, sampling about `sample_bytes` of distinct, untruncated texts per language.

    Rows with a null language or no letters are ignored; if none remain, the model has no languages.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    spark = examples.sparkSession
    examples = examples.select(
        F.col("lang").cast("string").alias("label"), to_valid_utf8("text").alias("text")
    )
    valid_examples = examples.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = sample_training_texts(valid_examples, sample_bytes, MAX_LANGUAGES)
    words = map_batches(sample, _extract_labelled_words, "label string, word string")
    words = store(
        words.groupBy("label", "word")
        .count()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    languages = sorted(row.label for row in words.select("label").distinct().collect())

    uniform_prob = 1 / len(vocabulary.pieces)
    probabilities = np.full((len(vocabulary.pieces), len(languages)), uniform_prob)
    for _ in range(iterations if languages else 0):
        model = spark.sparkContext.broadcast(
            LanguageModel(vocabulary, languages, np.log(probabilities))
        )
        counts = _expected_counts(words, model)
        language_probs = counts / np.maximum(counts.sum(axis=0), 1)
        mean_probs = language_probs.mean(axis=1, keepdims=True)
        probabilities = (
            (1 - _BORROWED - _UNIFORM) * language_probs
            + _BORROWED * mean_probs
            + _UNIFORM * uniform_prob
        )
    return LanguageModel(
        vocabulary, languages, np.log(probabilities).astype(np.float32)
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the most likely language of its `text` (`lang_pred`) and the posterior (`score`).

    Uses a uniform prior and breaks ties alphabetically. A text that is null or has no letters is labelled `und` with
    score 0, as is every text if the model has no languages. Duplicate rows are preserved, rows with a null id are
    dropped, and other columns are ignored.
    """
    texts = select_texts(documents)
    if not model.languages:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        scores = broadcast_model.value.log_likelihoods(batch["text"])
        max_scores = scores.max(axis=1)
        labels = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(
                np.where(max_scores < 0, scores.argmax(axis=1) + 1, 0)
            ),
            "score": np.where(
                max_scores < 0, 1 / np.exp(scores - max_scores[:, None]).sum(axis=1), 0
            ),
        }

    return map_batches(texts, predict, "doc_id long, lang_pred string, score double")


def _expected_counts(words: DataFrame, model: Broadcast) -> np.ndarray:
    """Compute expected piece counts per language, weighting each segmentation by its probability under `model`."""

    def run_e_step(batch: pa.RecordBatch) -> dict:
        log_probs = model.value.log_probabilities
        prefixed = _add_word_prefix(batch["word"])
        counts = batch["count"].to_numpy()
        language_indices = pc.index_in(
            batch["label"], pa.array(model.value.languages)
        ).to_numpy()
        expected = np.zeros(log_probs.size)
        for chunk in slice_by_bytes(prefixed, _LATTICE_CELLS // 4):
            lattice = Lattice(model.value.vocabulary, prefixed[chunk])
            cells = (
                lattice.pieces * log_probs.shape[1]
                + language_indices[chunk][lattice.words]
            )
            np.add.at(
                expected,
                cells,
                lattice.edge_probabilities(log_probs.ravel()[cells])
                * counts[chunk][lattice.words],
            )
        return {"cell": np.flatnonzero(expected), "expected": expected[expected > 0]}

    # Collects at most one row per (piece, language) pair to the driver.
    sums = (
        map_batches(words, run_e_step, "cell long, expected double")
        .groupBy("cell")
        .sum("expected")
        .toArrow()
    )
    counts = np.zeros(model.value.log_probabilities.shape)
    counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts))


def _extract_labelled_words(batch: pa.RecordBatch) -> dict:
    words, offsets = _words(batch["text"])
    return {
        "label": batch["label"].take(offsets_to_row_indices(offsets)),
        "word": words,
    }


def _add_word_prefix(words: pa.Array) -> pa.Array:
    """Prefix each word with a space, the word-start marker. Words with no letters carry no signal and become empty."""
    return pc.if_else(
        pc.match_substring_regex(words, r"\pL"),
        pc.binary_join_element_wise(" ", words, ""),
        "",
    )
