import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, levenshtein, lit, when

from fleetwright.llm import edit_join, frames, line_dedup
from fleetwright.llm.edit_distance import banded_edit_distance
from fleetwright.llm.line_dedup import deduplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    with_typos,
)


def is_within_edit_distance(left, right, edits):
    if abs(len(left) - len(right)) > edits:
        return False
    first_mismatch = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return True
    left, right = left[first_mismatch:], right[first_mismatch:]
    return edits > 0 and any(
        is_within_edit_distance(left[a:], right[b:], edits - 1)
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force(rows, edits, min_length):
    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        retained_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            if line.strip(" \t\r\v\f") and line in seen_lines:
                n_exact += 1
            elif line.strip(" \t\r\v\f") and any(
                min(len(line), len(other)) >= min_length
                and is_within_edit_distance(line, other, edits)
                for other in seen_lines
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            if line.strip(" \t\r\v\f"):
                seen_lines.add(line)
        yield doc_id, text and "\n".join(retained_lines), len(lines), n_exact, n_near


def results(deduped_df):
    return sort_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_exact", "n_near").collect()
    )


def test_bit_parallel_distance_matches_builtin_levenshtein(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 2, 5, 9, 30, 150])))
        for _ in range(3000)
    ]
    pairs = [(text, with_typos(rng, text, rng.randint(0, 7))) for text in texts] + [
        (None, "a"),
        ("", ""),
    ]
    pairs = spark.createDataFrame(pairs, "a string, b string")
    for limit in (0, 1, 2, 5):
        expected = when(levenshtein("a", "b") > limit, limit + 1).otherwise(
            levenshtein("a", "b")
        )
        assert (
            pairs.where(
                ~banded_edit_distance(col("a"), col("b"), limit).eqNullSafe(expected)
            ).take(3)
            == []
        )


def test_removes_exact_and_near_duplicate_lines(spark):
    boilerplate = "Subscribe to our weekly newsletter"
    rows = [
        (2, f"Yes\n{boilerplate}!!\n\n{boilerplate}!!!!\nNo\n{boilerplate}??????"),
        (1, f"{boilerplate}\n\nNo\n{boilerplate}"),
        (3, "Yet"),
        (3, "Yet"),
        (4, "No"),
        (4, "No\nsame id, other text"),
        (None, boilerplate),
    ]
    docs = documents(spark, rows).withColumns(
        {"n_near": lit("old"), "line": lit(1), "version": lit(2)}
    )
    deduped_df = deduplicate_lines(docs)
    assert results(deduped_df) == sort_rows(
        [
            (1, f"{boilerplate}\n\nNo", 4, 1, 0),
            (2, f"Yes\n\n{boilerplate}??????", 6, 1, 2),
            (3, "Yet", 1, 0, 0),
            (3, "Yet", 1, 0, 0),
            (4, "", 1, 1, 0),
            (4, "same id, other text", 2, 1, 0),
            (None, boilerplate, 1, 0, 0),
        ]
    )
    assert tuple(
        deduped_df.where("doc_id = 2")
        .select("line", "version", "dropped_lines")
        .first()
    ) == (1, 2, [1, 3, 4])


@pytest.mark.parametrize(
    "edits, min_length, bucket_size", [(1, 1, 256), (2, 4, 40), (2, 1, 4), (3, 1, 256)]
)
def test_matches_brute_force_with_and_without_bucket_splitting(
    spark, edits, min_length, bucket_size
):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abcdef", k=length)) for length in [*range(1, 40), 90, 200]
    ]
    lines = [
        with_typos(rng, rng.choice(base_lines), rng.randint(0, edits + 2))
        for _ in range(350)
    ]
    lines += [
        f"the same opening {with_typos(rng, 'of a form letter', rng.randint(2, 6))}"
        for _ in range(250)
    ]
    rng.shuffle(lines)
    long_line = "".join(rng.choices("abcdef", k=60_000))
    texts = ["\n".join(lines[n : n + 6]) for n in range(0, len(lines), 6)]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, long_line, f"x{long_line[1:-1]}y"])
    )
    expected = list(brute_force(rows, edits, min_length))
    assert sum(row[4] for row in expected) > 50
    deduped_df = deduplicate_lines(
        documents(spark, rows), edits, min_length, bucket_size=bucket_size
    )
    assert results(deduped_df) == sort_rows(expected)


def numbered_footers(rng, count):
    return "This page was served by cache node number ", [
        f"{n:04d}" for n in rng.sample(range(10_000), count)
    ]


def far_apart_after_one_prefix(rng, count):
    return "Your request was logged under the reference ", [
        f"{rng.getrandbits(56):014x}" for _ in range(count)
    ]


def one_word_changed_anywhere(rng, count):
    template = random_words(rng, 8)
    replacements = [
        (rng.randrange(8), "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)))
        for _ in range(count)
    ]
    return "", [
        " ".join([*template[:position], word, *template[position + 1 :]])
        for position, word in replacements
    ]


@pytest.mark.parametrize(
    "crowd, count, entries_per_line, join_rows_per_line",
    [
        (numbered_footers, 300, 4, 250),
        (numbered_footers, 1000, 4, 250),
        (numbered_footers, 4000, 4, 250),
        (far_apart_after_one_prefix, 4000, 4, 2),
        (one_word_changed_anywhere, 2000, 30, 400),
    ],
)
def test_deduplicates_templated_lines_exactly_without_all_pairs_join(
    spark, monkeypatch, crowd, count, entries_per_line, join_rows_per_line
):
    row_counts = Counter()
    original_candidates = edit_join._candidates
    original_deal = edit_join._deal

    def candidate_join_spy(probes, index, edits):
        row_counts["join_rows"] += probes.join(index, ["key", "block"]).count()
        return original_candidates(probes, index, edits)

    def bucket_assignment_spy(*args):
        members = original_deal(*args)
        row_counts["entries"] += members.count()
        return members

    monkeypatch.setattr(edit_join, "_candidates", candidate_join_spy)
    monkeypatch.setattr(edit_join, "_deal", bucket_assignment_spy)
    prefix, suffixes = crowd(random.Random(count), count)
    expected = duckdb.from_arrow(
        pa.table({"id": range(count), "ending": suffixes})
    ).query(
        "lines",
        """SELECT DISTINCT b.id FROM lines a JOIN lines b ON a.id < b.id
           WHERE CASE WHEN abs(length(a.ending) - length(b.ending)) <= 2
                      THEN levenshtein(a.ending, b.ending) <= 2 END""",
    )
    deduped_df = deduplicate_lines(
        documents(spark, [(n, prefix + suffix) for n, suffix in enumerate(suffixes)])
    )
    assert sort_rows(
        deduped_df.where("text = ''").select("doc_id").collect()
    ) == sort_rows(expected.fetchall())
    assert (
        row_counts["entries"] < entries_per_line * count
        and row_counts["join_rows"] < join_rows_per_line * count
    )


def test_empty_table_and_no_python_udfs_in_query_plans(spark, monkeypatch):
    plans = []

    def stage_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return frames.stage(df)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    monkeypatch.setattr(edit_join, "stage", stage_spy)
    assert stage_spy(deduplicate_lines(frames.stage(documents(spark, [])))).count() == 0
    assert len(plans) > 5
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "LogicalRDD")
    )
