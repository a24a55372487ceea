import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fleetwright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fleetwright.llm.packing_plan import best_fit_decreasing, plan_sequences
from fleetwright.llm.queries import PACKING_TOKENIZER, packed_pieces, read_table
from fleetwright.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_fuzz_texts


def reference_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


def naive_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [] if any(space >= length for space in free_space) else [capacity]
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def exhaustive_optimum(lengths, capacity):
    """Return the minimum number of sequences, using dynamic programming over subsets.

    For each subset, minimise the sequence count, then the space used in the last sequence.
    """
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << n], length)
            for n, length in enumerate(lengths)
            if subset >> n & 1
        ]
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_plan_uses_no_more_sequences_than_naive_best_fit():
    rng = random.Random(8)
    for _ in range(300):
        lengths = [rng.randint(500, 2600) for _ in range(rng.randint(20, 60))]
        plan = plan_sequences(Counter(lengths), 4096)
        assert count_sequences(plan) <= naive_best_fit(lengths, 4096)
        assert sorted(
            length for pieces, n in plan for length in [*pieces.elements()] * n
        ) == sorted(lengths)


def test_plan_is_near_optimal():
    rng = random.Random(9)
    cases = [[rng.randint(5, 60) for _ in range(10)] for _ in range(200)]
    gap_counts = Counter(
        count_sequences(plan_sequences(Counter(lengths), 100))
        - exhaustive_optimum(lengths, 100)
        for lengths in cases
    )
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 195


def test_exact_fit_combinations_outperform_best_fit_decreasing():
    counts = {5: 2000, 4: 2000, 3: 2000, 2: 6000}
    assert count_sequences(plan_sequences(counts, 12)) == 3000
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(plan_sequences(counts, 100)),
        count_sequences(best_fit_decreasing(counts, 100)),
    ) == (900, 1100)


def test_patterns_respect_available_piece_counts():
    assert plan_sequences({6: 1, 2: 2}, 10) == [({6: 1, 2: 2}, 1)]
    assert plan_sequences({6: 1, 2: 1}, 10) == [({6: 1, 2: 1}, 1)]
    assert count_sequences(plan_sequences({1: 10**12}, 4096)) == -(-(10**12) // 4096)


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 3, 4, 9, 10**9])))
def test_plan_uses_each_piece_exactly_once(counts):
    used_counts = Counter()
    for pieces, n_sequences in plan_sequences(counts, 40):
        assert (
            n_sequences > 0
            and 0 < sum(length * n for length, n in pieces.items()) <= 40
        )
        used_counts.update({length: n * n_sequences for length, n in pieces.items()})
    assert used_counts == counts


def test_edge_case_rows_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(random.Random(6), 2000),
        "one two " * 20_000,
        "a " * 63,
        "a " * 64,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, "one of many copies")] * 1000]
    docs = documents(spark, rows).withColumns(
        {"length": lit("old"), "ids": lit(0), "id": lit(0)}
    )
    packed_df = pack_pieces(
        tokenize_and_split(
            docs, tokenizer_path(PACKING_TOKENIZER), end_id=1, capacity=64
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert sort_rows(
        (*piece[:4], bytes(piece.ids)) for piece in packed_rows
    ) == sort_rows(reference_token_chunks(rows, 64))
    expected = {
        sequence_id: (
            b"".join(piece.ids for piece in pieces),
            [piece.offset for piece in pieces],
        )
        for sequence_id, pieces in collect_sequences(packed_rows, 64).items()
    }
    assert {
        row[0]: (row.ids, row.boundaries)
        for row in assemble_sequences(packed_df).collect()
    } == expected


def test_handles_empty_table_invalid_lengths_and_column_name_collisions(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 1
            )
        ).count()
        == 0
    )
    rows = [
        (1, 0, 7, "r", "o"),
        (2, 0, 3, "r", "o"),
        (3, 0, None, "r", "o"),
        (4, 0, 11, "r", "o"),
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id int, piece int, length int, rank string, offset string"
    )
    assert sort_rows(pack_pieces(pieces, 10).collect()) == [
        (1, 0, 7, "r", 0, 0),
        (2, 0, 3, "r", 0, 7),
        (3, 0, None, "r", None, None),
        (4, 0, 11, "r", None, None),
    ]


def test_query_matches_reference_tokenizer_with_near_minimal_padding(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_token_chunks(rows, 4096)
    ]
    packed_rows = packed_pieces(spark, data_dir).collect()
    assert sort_rows(piece[:5] for piece in packed_rows) == sort_rows(expected)
    assert (
        len(collect_sequences(packed_rows, 4096))
        <= sum(piece.length for piece in packed_rows) // 4096 + 2
    )
