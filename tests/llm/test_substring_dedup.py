import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fleetwright.llm.passage_routes import MAX_FAN_OUT, Butterfly
from fleetwright.llm.substring_dedup import remove_repeated_passages
from fleetwright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    with_words_changed,
)


def brute_force(rows, width):
    seen_windows = set()
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_indices = {
            start + n
            for start, window in enumerate(windows)
            if window in seen_windows
            for n in range(width)
        }
        seen_windows.update(windows)
        yield doc_id, len(words), len(removed_indices), [
            word for n, word in enumerate(words) if n not in removed_indices
        ]


def test_matching_statistics_only_match_lower_doc_ids():
    rng = random.Random(9)
    for _ in range(300):
        passages = sorted(
            (rng.randint(-2, 4), "".join(rng.choices("abc", k=rng.randint(0, 14))))
            for _ in range(5)
        )
        text, query_doc_id = "".join(
            rng.choices("abcd", [5, 5, 5, 1], k=25)
        ), rng.randint(-2, 5)
        prior_passages = [words for doc_id, words in passages if doc_id < query_doc_id]
        expected = [
            max(
                (
                    n
                    for n in range(1, end + 1)
                    if any(text[end - n : end] in words for words in prior_passages)
                ),
                default=0,
            )
            for end in range(1, len(text) + 1)
        ]
        assert (
            list(SuffixAutomaton(passages).matching_statistics(text, query_doc_id))
            == expected
        )


def test_removes_duplicate_passages_and_reports_spans(spark):
    rows = [
        (1, "one two three four. a b c a b c"),
        (2, "  Intro:\none  two three four.\nOne two three\tthe end"),
        (3, "one two three"),
        (3, "one two three"),
        (4, "p q r s"),
        (4, "x p q r two three four."),
        (None, "one two three"),
        (5, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"n_words": lit("old"), "spans": lit(1), "id": lit(2)}
    )
    deduped_rows = remove_repeated_passages(docs, min_words=3).collect()
    assert all((row.spans, row.id) == (1, 2) for row in deduped_rows)
    actual = [
        (
            row.doc_id,
            row.text,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
        )
        for row in deduped_rows
    ]
    assert sort_rows(actual) == sort_rows(
        [
            (1, rows[0][1], 10, 0, []),
            (2, "  Intro:\nOne two three\tthe end", 10, 4, [(1, 5)]),
            *[(3, "", 3, 3, [(0, 3)])] * 2,
            (4, "p q r s", 4, 0, []),
            (4, "x p q r ", 7, 3, [(4, 7)]),
            (None, "one two three", 3, 0, []),
            (5, None, 0, 0, []),
        ]
    )


@pytest.mark.parametrize(
    "text_bytes, hops", [(30 * 10**9, 1), (10**12, 2), (10**14, 2), (10**15, 3)]
)
def test_fan_out_is_bounded_at_any_corpus_size_and_equal_keys_are_colocated(
    text_bytes, hops
):
    network = Butterfly.over(text_bytes >> 22, MAX_FAN_OUT)
    assert network.hops == hops and network.buckets >= text_bytes >> 22
    keys = np.random.default_rng(0).integers(2**63, size=600_000, dtype=np.uint64)
    for hop in range(hops):
        batches = [batch for _, batch in network.deal(keys, network.buckets // 3, hop)]
        assert len(batches) <= MAX_FAN_OUT and sum(map(len, batches)) == len(keys)
    for bucket in (0, 1234, network.buckets - 1):
        for hop in range(hops):
            ((bucket, _),) = network.deal(keys[:1], bucket, hop)
        assert bucket == int(keys[0]) % network.buckets


@pytest.mark.parametrize(
    "width, shard_words, max_fan_out",
    [(13, 100_000, MAX_FAN_OUT), (4, 250, MAX_FAN_OUT), (5, 250, 4)],
)
def test_matches_brute_force_with_single_and_multiple_shards(
    spark, width, shard_words, max_fan_out
):
    rng = random.Random(width)
    corpus, boilerplate, long_text = (
        [random_words(rng, 80)],
        random_words(rng, 20),
        random_words(rng, 60_000),
    )
    for _ in range(150):
        source = rng.choice(corpus)
        start = rng.randrange(40)
        copied_words = with_words_changed(
            rng, source[start : start + rng.randint(5, 70)] + ["and"], rng.randint(0, 2)
        )
        corpus.append(
            random_words(rng, rng.randint(0, 40))
            + copied_words
            + boilerplate * rng.randint(0, 2)
        )
    corpus += (
        [rng.choices("ab", k=60) for _ in range(60)]
        + [corpus[0]] * 100
        + [long_text, long_text[30_000:]]
    )
    corpus += [boilerplate * 60, (boilerplate + random_words(rng, 97)) * 9]
    texts = [" ".join(words) for words in corpus] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs = documents(spark, rows, 6)
    deduped_rows = remove_repeated_passages(
        docs, width, shard_words=shard_words, max_fan_out=max_fan_out
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in deduped_rows
    ]
    assert sorted(actual) == list(brute_force(rows, width))


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_empty_table_and_short_documents_are_unchanged(spark, rows):
    assert [
        tuple(row)[:2]
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    ] == rows
