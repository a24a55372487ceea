"""A quality classifier based on averaged subword embeddings (Joulin et al., "Bag of Tricks").

Every word, character n-gram and word bigram of a text is hashed to a row of an embedding table. The rows
are averaged, and a softmax layer maps the average to the probabilities of labels 0 and 1.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from fleetwright.llm.frames import (
    column,
    extend,
    release_unused_memory,
    split_by_bytes,
    stage,
    make_text_udf,
    text_of,
)
from fleetwright.llm.words import (
    CharacterNgrams,
    Words,
    hash_strings,
    counts_to_offsets,
    run_indices_and_positions,
    hash_complete_windows,
)

# Averaging does not capture repetition, so each repeat of a word trigram within a text maps to a
# dedicated embedding row, weighted about as much as one word plus its character n-grams.
_REPEAT_ROW = 0
_REPEAT_WEIGHT = 8

# Each embedding receives only a small fraction of a text's gradient, so it uses a higher learning rate than the output layer.
_EMBEDDING_RATE = 20.0
_OUTPUT_RATE = 0.02

# Features use about 50x the memory of their text, so they are extracted in batches of this many text bytes.
_FEATURE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents and ``max_example_bytes`` of text in total.
    Documents are sampled by a hash of their ids and are never truncated.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    learning_rate: float = 0.5
    max_examples: int = 4_000
    max_example_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A classifier trained on ``examples`` documents. Model size depends only on the settings."""

    settings: QualitySettings
    examples: int
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # The output layer is linear, so it can be applied before averaging instead of after.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        means = [
            _Features(texts[batch], self.settings).means(margins)
            for batch in split_by_bytes(texts, _FEATURE_BYTES)
        ]
        margin = np.concatenate(means) + (self.bias[1] - self.bias[0])
        return 0.5 + 0.5 * np.tanh(margin / 2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier by stochastic gradient descent on a bounded sample of the labelled documents.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. Documents are deduplicated
    by id, keeping the lexicographically greatest text. With no training examples, the model scores every text 0.5.
    Training is deterministic and independent of input partitioning.
    """
    sample = _sample_training_data(
        docs.select(column(id_col).alias("id"), text_of(text_col).alias("text")),
        labels.select(column(id_col).alias("id"), column(label_col).alias("label")),
        settings,
    )
    model = _fit(sample, settings)
    del sample
    release_unused_memory()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Existing columns with those names are overwritten. The full text is the only model input; null and empty texts
    are scored from the bias alone. Rows are scored independently, so duplicates are preserved and there is no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.probabilities(texts)
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
        )

    return extend(
        docs,
        make_text_udf(docs.sparkSession, score_batch, "score double, predicted int")(
            text_of(text_col)
        ),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> pa.Table:
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs, "id", "left_semi")
        .select("id", "label", xxhash64("id", lit(settings.seed)).alias("draw"))
    )
    sampled_labels = broadcast(
        valid_labels.orderBy("draw", "id").limit(settings.max_examples)
    )
    examples = stage(
        docs.join(sampled_labels, "id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes = settings.max_example_bytes
    skipped_hashes = []
    for id_hash, n_bytes in sorted(
        examples.select("draw", octet_length("text")).collect()
    ):
        if n_bytes > remaining_bytes:
            skipped_hashes.append(id_hash)
        else:
            remaining_bytes -= n_bytes
    return examples.filter(~col("draw").isin(skipped_hashes)).toArrow().sort_by("draw")


def _fit(sample: pa.Table, settings: QualitySettings) -> QualityModel:
    texts = sample["text"].combine_chunks()
    bags = [
        bag
        for batch in split_by_bytes(texts, _FEATURE_BYTES)
        for bag in _Features(texts[batch], settings).bags()
    ]
    return _run_sgd(bags, sample["label"].to_pylist(), settings)


def _run_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    settings: QualitySettings,
) -> QualityModel:
    """Run SGD on the softmax loss, one step per example per epoch, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output = rng.normal(size=(settings.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    order = [
        example_idx
        for _ in range(settings.epochs)
        for example_idx in rng.permutation(len(bags))
    ]
    for step, example_idx in enumerate(order):
        rows, counts = bags[example_idx]
        weights = counts.astype(np.float32) / max(int(counts.sum()), 1)
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        embeddings[rows] = vectors - np.outer(
            weights, _EMBEDDING_RATE * (output @ error)
        )
        output -= _OUTPUT_RATE * np.outer(hidden, error)
        bias -= _OUTPUT_RATE * error
    return QualityModel(settings, len(bags), embeddings, output, bias)


class _Features:
    """Hashed features (embedding row indices) for a batch of texts. Subwords are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: QualitySettings):
        def hash_to_row(hashes: np.ndarray) -> np.ndarray:
            return (hashes % np.uint64(settings.buckets - 1)).astype(np.int32) + 1

        self._words = words = Words.split(texts)
        word_hashes = hash_strings(words.vocabulary)
        ngrams = CharacterNgrams(words.vocabulary)
        subwords = [
            (np.arange(len(word_hashes)), word_hashes),
            *map(ngrams.of_length, settings.ngram_lengths),
        ]
        self._subword_owners = np.concatenate([word_ids for word_ids, _ in subwords])
        self._subword_rows = np.concatenate(
            [hash_to_row(hashes) for _, hashes in subwords]
        )

        hashes = word_hashes[words.ids]
        self._pair_owners, _, bigrams = hash_complete_windows(hashes, words.counts, 2)
        self._pair_rows = hash_to_row(bigrams)
        _, _, trigrams = hash_complete_windows(hashes, words.counts, 3)
        trigrams_by_text = np.split(
            trigrams, counts_to_offsets(np.maximum(words.counts - 2, 0))[1:]
        )[:-1]
        self._repeats = _REPEAT_WEIGHT * np.array(
            [
                np.count_nonzero(np.diff(np.sort(group)) == 0)
                for group in trigrams_by_text
            ]
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` over each text's embedding rows, or zero for a text with no features."""
        return self._sums(values) / np.maximum(self._sums(np.ones_like(values)), 1)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features: its distinct embedding rows and their counts."""
        words = self._words
        rows_by_word = self._subword_rows[
            np.argsort(self._subword_owners, kind="stable")
        ]
        subword_counts = np.bincount(self._subword_owners)
        starts = counts_to_offsets(subword_counts)
        bigram_offsets = counts_to_offsets(np.maximum(words.counts - 1, 0))
        bags = []
        for text_idx, repeats in enumerate(self._repeats):
            ids = words.ids[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            word_indices, positions = run_indices_and_positions(subword_counts[ids])
            bigram_rows = self._pair_rows[
                bigram_offsets[text_idx] : bigram_offsets[text_idx + 1]
            ]
            features = [
                rows_by_word[starts[ids][word_indices] + positions],
                bigram_rows,
                np.full(repeats, _REPEAT_ROW, np.int32),
            ]
            rows, counts = np.unique(np.concatenate(features), return_counts=True)
            bags.append(
                (rows, counts.astype(np.min_scalar_type(counts.max(initial=0))))
            )
        return bags

    def _sums(self, values: np.ndarray) -> np.ndarray:
        words, n_texts = self._words, len(self._repeats)
        word_sums = np.bincount(
            self._subword_owners, values[self._subword_rows], len(words.vocabulary)
        )
        return (
            np.bincount(
                np.repeat(np.arange(n_texts), words.counts),
                word_sums[words.ids],
                n_texts,
            )
            + np.bincount(self._pair_owners, values[self._pair_rows], n_texts)
            + self._repeats * float(values[_REPEAT_ROW])
        )
