import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from fleetwright.llm import quality
from fleetwright.llm.quality import (
    QualitySettings,
    _run_sgd,
    _Features,
    score_quality,
    train_quality_model,
)
from fleetwright.llm.queries import quality_scores, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_SETTINGS = QualitySettings(buckets=1 << 14)


def to_uppercase_spam(words):
    return " ".join(f"{word.upper()}!!" for word in words)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(4)
    return [
        (
            n,
            (
                " ".join(random_words(rng, 60))
                if n % 2
                else to_uppercase_spam(random_words(rng, 60))
            ),
        )
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)


def test_held_out_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    true_labels = {row.doc_id: row.quality for row in labels.collect()}
    scores = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9

    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, 1 - col("quality")
    ).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(scores)


def test_handles_edge_case_rows_and_column_name_collisions(spark, examples, labels):
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), examples[0]]
    edge_case_labels = [
        (1000, 1),
        (1003, None),
        (1004, 7),
        (1005, 0),
        (1005, 1),
        (None, 1),
        (0, 0),
        (5000, 1),
    ]
    model = train_quality_model(
        documents(spark, examples + edge_case_rows),
        labels.union(spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)),
        SMALL_SETTINGS,
    )
    assert model.examples == 201

    rng = random.Random(5)
    spam_with_clean_prefix = (
        " ".join(random_words(rng, 3000))
        + " "
        + to_uppercase_spam(random_words(rng, 200_000))
    )
    rows = [
        *edge_case_rows,
        (2000, " ".join(random_words(rng, 80))),
        (2001, spam_with_clean_prefix),
    ]
    scored_rows = score_quality(
        documents(spark, rows).withColumn("Score", lit("old")), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert by_id[1000].score == by_id[1001].score
    assert (by_id[2000].predicted, by_id[2001].predicted) == (1, 0)


def test_scores_match_softmax_of_mean_embeddings(spark, examples, labels):
    model = train_quality_model(documents(spark, examples), labels, SMALL_SETTINGS)
    texts = pa.array(["abc de abc de abc de FG!!", "é", examples[1][1]])
    for (indices, counts), score in zip(
        _Features(texts, SMALL_SETTINGS).bags(), model.probabilities(texts)
    ):
        logits = (
            np.average(model.embeddings[indices], axis=0, weights=counts) @ model.output
            + model.bias
        )
        assert score == pytest.approx(
            np.exp(logits[1]) / np.exp(logits).sum(), abs=1e-5
        )


def test_training_sample_respects_row_and_byte_limits(spark, examples, labels):
    docs = documents(spark, examples)
    assert (
        train_quality_model(
            docs, labels, replace(SMALL_SETTINGS, max_examples=30)
        ).examples
        == 30
    )
    assert (
        3
        <= train_quality_model(
            docs, labels, replace(SMALL_SETTINGS, max_example_bytes=2000)
        ).examples
        <= 7
    )


def test_empty_tables(spark, labels):
    model = train_quality_model(documents(spark, []), labels, SMALL_SETTINGS)
    assert tuple(score_quality(documents(spark, [(1, "words")]), model).first()) == (
        1,
        "words",
        0.5,
        0,
    )
    assert score_quality(documents(spark, []), model).count() == 0


def test_feature_hashing_preserves_pairwise_dot_products():
    def extract_unhashed_features(text):
        words = text.split()
        trigrams = list(zip(words, words[1:], words[2:]))
        features = Counter([*zip(words), *zip(words, words[1:])])
        for n in (2, 3, 4):
            features.update(
                f" {word} "[start : start + n]
                for word in words
                for start in range(len(word) + 3 - n)
            )
        features[None] = quality._REPEAT_WEIGHT * (len(trigrams) - len(set(trigrams)))
        return features

    def compute_dot_products(bags):
        return [
            [sum(count * right[key] for key, count in left.items()) for right in bags]
            for left in bags
        ]

    rng = random.Random(6)
    texts = [
        " ".join(rng.choices(["a", "ab", "bab", "é😀", "Abba"], k=rng.randint(0, 25)))
        for _ in range(20)
    ]
    hashed_bags = _Features(pa.array(texts), QualitySettings(buckets=2**31 - 1)).bags()
    hashed_counts = [
        Counter(dict(zip(indices.tolist(), counts.tolist())))
        for indices, counts in hashed_bags
    ]
    assert compute_dot_products(hashed_counts) == compute_dot_products(
        list(map(extract_unhashed_features, texts))
    )


def test_sgd_updates_match_numerical_gradient_of_softmax_loss():
    settings = QualitySettings(buckets=3, dimensions=2, epochs=3, learning_rate=0.002)
    rates = [quality._EMBEDDING_RATE, quality._OUTPUT_RATE, quality._OUTPUT_RATE]
    weights = [
        np.zeros((3, 2)),
        _run_sgd([], [], settings).output.astype(float),
        np.zeros(2),
    ]

    def compute_loss():
        embeddings, output, bias = weights
        logits = embeddings[[0, 2, 2, 2]].mean(axis=0) @ output + bias
        return np.log(np.exp(logits).sum()) - logits[1]

    def estimate_gradient(param):
        gradient = np.zeros_like(param)
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            gradient[index] = (compute_loss() - base_loss) / 1e-7
            param[index] -= 1e-7
        return gradient

    for step in range(3):
        weights = [
            param - 0.002 * (1 - step / 3) * rate * estimate_gradient(param)
            for param, rate in zip(weights, rates)
        ]
    model = _run_sgd([(np.array([0, 2]), np.array([1, 3]))], [1], settings)
    for actual, expected in zip((model.embeddings, model.output, model.bias), weights):
        assert actual == pytest.approx(expected, rel=1e-3, abs=1e-9)
