import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fleetwright.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    read_table,
    token_counts,
)
from fleetwright.llm.token_counts import count_bpe_tokens, count_tokens
from fleetwright.llm.tokenizer_files import ChunkCache, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_fuzz_texts


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, len((text or "").encode()), len(tokens.ids))
        for (doc_id, text), tokens in zip(rows, encodings)
    ]


@pytest.mark.parametrize(
    "word, merges, left",
    [
        ("", [], 0),
        ("abc", ["b c", "a b"], 2),
        ("abc", ["b c", "a b", "ab c"], 2),
        ("abc", ["a b", "b c", "ab c"], 1),
        ("aaa", ["a a", "a aa"], 2),
        ("aaaaa", ["a a", "aa aa", "aaaa a"], 1),
    ],
)
def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost(word, merges, left):
    assert (
        count_bpe_tokens(
            word, {tuple(pair.split()): rank for rank, pair in enumerate(merges)}
        )
        == left
    )


def test_edge_case_rows_match_reference_tokenizer(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(random.Random(2), 3000),
        "ab" * 100_000,
        "many short words. " * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER))
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sort_rows(reference_token_counts(rows))


def test_handles_empty_table_and_column_name_collisions(spark):
    docs = documents(spark, [(1, "Hello world")]).withColumn("n_tokens", lit("old"))
    path = tokenizer_path(COUNTING_TOKENIZER)
    assert sort_rows(count_tokens(docs, path).collect()) == [(1, "Hello world", 11, 2)]
    assert count_tokens(docs.limit(0), path).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path(PACKING_TOKENIZER))


def test_full_cache_returns_correct_values():
    cache = ChunkCache(
        lambda chunks: list(map(len, chunks)), max_entries=4, max_length=5
    )
    for start in range(12):
        assert cache.values(["x" * n for n in range(start % 5, 9)]) == list(
            range(start % 5, 9)
        )


def test_query_matches_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = reference_token_counts(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    actual = token_counts(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows((*row, row[2] > 512) for row in expected)
