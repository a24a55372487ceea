import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fleetwright.llm import periodic_runs
from fleetwright.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs,
    find_candidate_segments,
)
from fleetwright.llm.queries import periodic_run_report
from fleetwright.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, random_words


def to_words(*texts):
    return Words.split(pa.array([" ".join(text) for text in texts], pa.string()))


def generate_repetitive_words(rng, depth=2):
    """Generate a word list with nested, adjacent and overlapping periodic runs."""
    if not depth:
        return rng.choices(
            "abc"[: rng.randint(1, 3)], k=rng.randint(0, 4)
        ) + random_words(rng, rng.random() < 0.2)
    words = []
    for _ in range(rng.randint(1, 3)):
        pattern = generate_repetitive_words(rng, depth - 1)[:70]
        words += (pattern * 30)[: rng.randint(0, max(len(pattern) * 4, 30))]
    return words


@pytest.mark.parametrize("min_words, min_turns", [(24, 3), (1, 2), (7, 2), (10, 5)])
def test_find_runs_matches_brute_force(min_words, min_turns):
    rng = random.Random(min_words)
    fibonacci, previous = "a", "b"
    while len(fibonacci) < 600:
        fibonacci, previous = fibonacci + previous, fibonacci
    # Blocks of this sequence collide under every polynomial hash that wraps around at 64 bits.
    thue_morse = [str(i.bit_count() % 2) for i in range(4096)]
    texts = [
        *(generate_repetitive_words(rng, rng.randint(1, 3)) for _ in range(600)),
        list(fibonacci),
        thue_morse,
        [],
    ]
    expected = [brute_force.runs(text, min_words, min_turns) for text in texts]
    assert sum(map(len, expected)) > 500
    assert find_runs(to_words(*texts), min_words, min_turns) == expected


def test_splits_segments_until_all_words_are_frequent(monkeypatch):
    # Splits cascade: removing "rare" makes "x" infrequent, and removing "x" makes "y" infrequent.
    words = to_words(
        ["x", "x", "rare", "y", "y", "x", "y", *"ab" * 12],
        random_words(random.Random(1), 500),
    )
    assert list(find_candidate_segments(words, 24, 3)) == [(7, 31)]
    monkeypatch.setattr(periodic_runs, "_MAX_PASSES", 1)
    assert find_runs(words, 24, 3) == [[(7, 24, 2)], []]


def test_detects_very_long_runs_without_truncation():
    pattern = [f"w{i}" for i in range(50_000)]
    actual = find_runs(to_words(["x"] * 500_000, ["start", *pattern * 4, "end"]), 24, 3)
    assert actual == [[(0, 500_000, 1)], [(1, 200_000, 50_000)]]


def test_handles_thresholds_whitespace_duplicate_rows_and_column_name_collisions(spark):
    nine_words = list("abcdefghi")
    rows = [
        (1, "Well:\n" + "ha  ho\t" * 12 + "\nDone. "),
        (2, "ha " * 23),
        (3, " ".join(nine_words * 3)),
        (4, " ".join((nine_words * 3)[:-1])),
        (5, None),
        (5, None),
        (None, ""),
    ]
    collapsed_df = collapse_periodic_runs(
        documents(spark, rows).withColumns({"runs": lit("old"), "collapsed": lit(7)})
    )
    collapsed_df = collapsed_df.select(
        "doc_id", "text", "n_words", "n_dropped", "runs.period", "collapsed"
    )
    assert sort_rows(collapsed_df.collect()) == [
        (1, "Well:\nha  ho\t\nDone. ", 26, 22, [2], 7),
        (2, rows[1][1], 23, 0, [], 7),
        (3, " ".join(nine_words), 27, 18, [9], 7),
        (4, rows[3][1], 26, 0, [], 7),
        (5, None, 0, 0, [], 7),
        (5, None, 0, 0, [], 7),
        (None, "", 0, 0, [], 7),
    ]
    assert collapse_periodic_runs(documents(spark, [])).collect() == []


def test_report_matches_brute_force_and_breaks_ties_by_first_run(spark):
    rng = random.Random(5)
    tied_runs_text = " ".join([*"ab" * 24, *"c" * 24])
    rows = list(
        enumerate(
            [
                tied_runs_text,
                *EDGE_CASE_TEXTS,
                *(" ".join(generate_repetitive_words(rng, 3)) for _ in range(100)),
            ]
        )
    )
    expected = [
        (
            doc_id,
            *brute_force.run_report(re.findall(brute_force.WORD_PATTERN, text or "")),
        )
        for doc_id, text in rows
    ]
    assert expected[0][1:6] == (2, 0, 48, 2, 24_000)
    assert sort_rows(
        periodic_run_report(documents(spark, rows)).collect()
    ) == sort_rows(expected)
