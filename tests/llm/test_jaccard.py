import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fleetwright.llm import jaccard, signature_tree
from fleetwright.llm.components import connected_components
from fleetwright.llm.jaccard import drop_near_duplicates, near_duplicate_components
from fleetwright.llm.signature_tree import (
    cluster_signatures,
    cluster_similar_sets,
    compute_signature,
    signature_width,
)
from fleetwright.llm.words import mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    with_words_changed,
)


def label_connected_components(sets, threshold):
    labels = {key: key for key in sets}
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        if (
            left
            and labels[left_id] != labels[right_id]
            and len(left & right) >= threshold * len(left | right)
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels


def brute_force(rows, width, threshold):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    shingle_sets = {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }
        for doc_id, words in words_by_doc.items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in label_connected_components(shingle_sets, threshold).items()
    ]


def hashed(tokens):
    return np.sort(mix(np.array(sorted(tokens), np.uint64)))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_signature_tree_has_no_false_negatives(threshold):
    rng = random.Random(7)
    for _ in range(40):
        base_sets = [
            set(rng.sample(range(400), rng.choice([1, 3, 10, 40, 120])))
            for _ in range(6)
        ]
        n_sets = rng.randint(1, 70)
        sets = [
            rng.choice(base_sets) ^ set(rng.sample(range(400, 410), rng.randint(0, 5)))
            for _ in range(n_sets)
        ]
        labels = cluster_similar_sets(
            list(map(hashed, sets)), range(len(sets)), threshold
        )
        assert labels.tolist() == list(
            label_connected_components(dict(enumerate(sets)), threshold).values()
        )
        signatures = [
            compute_signature(hashed(tokens), signature_width(len(tokens), 2))
            for tokens in sets
        ]
        candidate_labels = cluster_signatures(
            signatures, list(map(len, sets)), range(len(sets)), threshold
        )
        assert (candidate_labels[labels] == candidate_labels).all()


def test_signature_tree_skips_dissimilar_and_already_connected_pairs(monkeypatch):
    comparisons = []
    original_intersect = np.intersect1d
    monkeypatch.setattr(
        signature_tree.np,
        "intersect1d",
        lambda *args, **kwargs: comparisons.append(1)
        or original_intersect(*args, **kwargs),
    )
    similar_sets = [hashed([*range(100), 1000 + n]) for n in range(500)]
    disjoint_sets = [hashed(range(n * 1000, n * 1000 + 101)) for n in range(10, 510)]
    labels = cluster_similar_sets(
        similar_sets + disjoint_sets, range(1000), Fraction(9, 10)
    )
    assert labels.tolist() == [0] * 500 + list(range(500, 1000))
    assert len(comparisons) == 499


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(8).sample(range(-50, 500), 90)
    path, star = nodes[:60], nodes[60:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        (path[1], path[0]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sort_rows(actual.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "width, threshold, tree_shingles",
    [(3, 0.9, 2_000_000), (5, 0.8, 4000), (1, 0.3, 9000)],
)
def test_matches_brute_force_including_split_candidate_groups(
    spark, width, threshold, tree_shingles
):
    rng = random.Random(width)
    word_lists = [random_words(rng, n) for n in (2, 4, 12, 31, 33, 64, 130, 500)]
    template = random_words(rng, 100)
    footer = random_words(rng, 30)
    for _ in range(120):
        word_lists.append(
            with_words_changed(rng, rng.choice(word_lists) + ["end"], rng.randint(0, 2))
        )
    word_lists += [
        with_words_changed(rng, template, rng.randint(0, 4)) for _ in range(90)
    ]
    word_lists += [random_words(rng, rng.randint(0, 9)) + footer for _ in range(40)]
    long_text = random_words(rng, 50_000)
    texts = (
        [" ".join(words) for words in [*word_lists, long_text, long_text[:-900]]]
        + EDGE_CASE_TEXTS * 2
        + ["X", "É", "é"]
    )
    rows = list(zip(rng.sample(range(-100, 10_000), len(texts)), texts))
    actual = near_duplicate_components(
        documents(spark, rows), width, threshold, tree_shingles=tree_shingles
    )
    assert sort_rows(actual.collect()) == sort_rows(
        brute_force(rows, width, Fraction(str(threshold)))
    )


def test_inclusive_threshold_with_null_and_duplicate_ids(spark):
    words = list("abcdefghij")
    rows = [
        (5, " ".join(words)),
        (6, " ".join(words[:9])),
        (7, " ".join(words[2:])),
        (None, " ".join(words)),
    ]
    rows += [
        (8, "same row"),
        (8, "same row"),
        (9, "SAME\nrow"),
        (9, "other text"),
        (10, "other text"),
        (11, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"component_id": lit("mine"), "id": lit(0), "place": lit(3)}
    )
    assert sort_rows(near_duplicate_components(docs, 1, 0.9).collect()) == sort_rows(
        [
            (5, 10, 5),
            (6, 9, 5),
            (7, 8, 7),
            (None, 10, None),
            *[(8, 2, 8), (9, 2, 8)] * 2,
            (10, 2, 8),
            (11, 0, 11),
        ]
    )
    deduplicated = drop_near_duplicates(docs, shingle_words=1, threshold=0.9)
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*rows[n], "mine", 0, 3) for n in (0, 2, 3, 4, 9)
    )


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0


def test_matches_on_other_texts_and_excludes_self_matches(spark, monkeypatch):
    rng = random.Random(9)
    shingled_ids = []
    original_shingle_table = jaccard._shingle_table

    def spy_shingle_table(texts, width):
        shingled_ids.extend(row.id for row in texts.collect())
        return original_shingle_table(texts, width)

    monkeypatch.setattr(jaccard, "_shingle_table", spy_shingle_table)
    shared_text, unique_text = (" ".join(random_words(rng, 200)) for _ in range(2))
    docs = documents(spark, [(1, shared_text), (2, "a scrap"), (3, unique_text)])
    previous_versions = documents(
        spark, [(2, f"{shared_text} a scrap"), (3, f"{unique_text} and a footer")]
    )
    assert sorted(
        row.doc_id
        for row in drop_near_duplicates(docs, other_texts=previous_versions).collect()
    ) == [1, 3]
    assert set(shingled_ids) == {1, 2}
