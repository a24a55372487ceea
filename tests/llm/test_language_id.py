import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from fleetwright.llm.language_id import identify_language, train_language_model
from fleetwright.llm.queries import document_languages, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words

LABELLED_SCHEMA = "lang string, text string"


def features(word, order):
    return (
        [f" {word} "[start : start + order] for start in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def brute_force(training_rows, text, max_ngram):
    counts = defaultdict(Counter)
    for lang, training_text in training_rows:
        for order in range(max_ngram + 1):
            counts[lang, order].update(
                feature
                for word in training_text.split()
                for feature in features(word, order)
            )
    scores = dict.fromkeys(sorted({lang for lang, _ in training_rows}), 0.0)
    for word in text.split():
        for order in (0, *range(max_ngram, 0, -1)):
            tables = {lang: counts[lang, order] for lang in scores}
            if known := [
                feature
                for feature in features(word, order)
                if any(feature in table for table in tables.values())
            ]:
                unseen_prob = (
                    min(
                        min(table.values()) / table.total() for table in tables.values()
                    )
                    / 2
                )
                for lang, table in tables.items():
                    scores[lang] += sum(
                        math.log(table[feature] / table.total() or unseen_prob)
                        for feature in known
                    ) / len(known)
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )


def test_matches_brute_force(spark):
    rng = random.Random(11)
    alphabets = {"aa": "aabcde", "bb": "abbcéf", "cc": "cdeffg"}
    training_rows = [
        (lang, " ".join(random_words(rng, 40, letters)))
        for lang, letters in alphabets.items()
        for _ in range(3)
    ]
    model = train_language_model(
        spark.createDataFrame(training_rows, LABELLED_SCHEMA), max_ngram=4
    )
    texts = [
        " ".join(random_words(rng, rng.randint(1, 3), "abcdeéfgxyz"))
        for _ in range(100)
    ]
    for row in identify_language(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        assert (row.lang_pred, row.score) == pytest.approx(
            brute_force(training_rows, row.text, 4), abs=1e-4
        )


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    training_rows = [
        ("xx", "Same one"),
        ("yy", "same two"),
        (None, "same same"),
        ("zz", None),
        ("zz", "123"),
    ] * 2
    model = train_language_model(spark.createDataFrame(training_rows, LABELLED_SCHEMA))
    assert model.languages == ["xx", "yy"]
    texts = [
        *EDGE_CASE_TEXTS,
        "12 \u0301\u0301 ½",
        "SAME!",
        "(Two)",
        "one " * 1000 + "two " * 300_000,
    ]
    docs = documents(
        spark, [*enumerate(texts), (None, "two"), (11, "(Two)")]
    ).withColumn("score", lit("old"))
    rows = identify_language(docs, model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == len(texts) + 2
    assert {
        doc_id for doc_id, result in predictions.items() if result == ("und", 0.0)
    } == {0, 1, 2, 4, 9}
    assert predictions[10] == ("xx", 0.5)
    assert [predictions[doc_id][0] for doc_id in (11, 12, None)] == ["yy"] * 3


def test_retains_all_features_and_broadcast_limit_does_not_affect_results(spark):
    rng = random.Random(12)
    training_rows = [
        ("xx", " ".join(random_words(rng, 2000, "abcdef"))),
        ("yy", " ".join(random_words(rng, 200, "uvwxyz")) + " fadedcab"),
    ]
    model = train_language_model(spark.createDataFrame(training_rows, LABELLED_SCHEMA))
    vocabulary = {word for _, text in training_rows for word in text.split()}
    expected_features = {
        (order, feature)
        for word in vocabulary
        for order in range(6)
        for feature in features(word, order)
    }
    assert model.features.count() == len(expected_features)
    texts = [
        "fadedcab",
        "fadedcabb",
        *(" ".join(random_words(rng, 2, "abcxyz")) for _ in range(40)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    no_broadcast, partial_broadcast, full_broadcast = (
        sorted(identify_language(docs, model, broadcast_gains=n).collect())
        for n in (0, 200, 10**6)
    )
    assert no_broadcast == partial_broadcast == full_broadcast
    # The character n-grams suggest xx, but the whole word appears once in the yy training data.
    assert full_broadcast[0].lang_pred == "yy"


def test_rejects_label_column_with_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1000 languages"):
        train_language_model(
            spark.range(1001).select(col("id").alias("lang"), lit("word").alias("text"))
        )


def test_empty_tables(spark):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert tuple(
        identify_language(documents(spark, [(1, "words")]), model).first()
    ) == (1, "words", "und", 0.0)
    assert identify_language(documents(spark, []), model).count() == 0


def test_held_out_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    masked_lang = when(crc32(col("doc_id").cast("string")) % 4 == 2, "leak").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.lang_pred != "leak" and 0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
