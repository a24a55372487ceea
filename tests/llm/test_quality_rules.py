import math
import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from fleetwright.llm import frames, quality_rules, robust_covariance
from fleetwright.llm.queries import quality_verdicts, read_table
from fleetwright.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    text_statistics,
)
from fleetwright.llm.robust_covariance import chi_square_quantile, fit_robust_estimates
from fleetwright.sql import load_sql
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, random_words


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "#é😀\t", "\n", " \n", "<|>\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    long_text = " ".join(random_words(rng, 100_000, "ab"))
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_text, "x " * 5, "x " * 6]),
        (0, texts[0]),
        (None, "no id"),
    ]
    stats_df = text_statistics(
        documents(spark, rows).withColumns({"n_words": lit("old"), "words": lit(1)})
    )
    expected = [(doc_id, 1, *brute_force.statistics(text)) for doc_id, text in rows]
    assert sort_rows(
        stats_df.select("doc_id", "words", *STATISTICS).collect()
    ) == sort_rows(expected)


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.975, 2), (0.5, 1), (0.999, 5)]
    ]
    assert quantiles == pytest.approx([7.378, 0.455, 20.515], abs=5e-4)


def exhaustive_estimate(points, regularization_std):
    """Return the reweighted minimum covariance determinant estimate over all 75% subsets of 2D points."""

    def estimate(subset, support_fraction):
        quantile = -2 * math.log(1 - support_fraction)
        consistency_factor = support_fraction / (
            1 - math.exp(-quantile / 2) * (1 + quantile / 2)
        )
        return (
            subset.mean(axis=0),
            np.cov(subset.T, bias=True) * consistency_factor
            + np.eye(2) * regularization_std**2,
        )

    candidates = (
        estimate(points[list(indices)], 0.75)
        for indices in combinations(range(len(points)), len(points) * 3 // 4)
    )
    centre, covariance = min(
        candidates, key=lambda candidate: np.linalg.det(candidate[1])
    )
    squared_distances = np.einsum(
        "ni,ij,nj->n", points - centre, np.linalg.inv(covariance), points - centre
    )
    return estimate(points[squared_distances <= -2 * math.log(0.025)], 0.975)


def test_estimates_match_exhaustive_search_and_resist_outlier_masking(spark):
    rng = np.random.default_rng(3)
    true_covariance = np.array([[1.0, 0.9], [0.9, 1.0]])

    def sample_points(n_inliers, n_outliers):
        points = [
            rng.multivariate_normal([5, 5], true_covariance, n_inliers),
            rng.normal([9, 1], 0.7, (n_outliers, 2)),
        ]
        return np.round(np.concatenate(points) * 256) / 256

    groups = {
        "large": sample_points(8000, 2000),
        **{f"small{n}": sample_points(12, 4) for n in range(4)},
    }
    rows = [
        (group, point.tolist(), 1)
        for group, points in groups.items()
        for point in points
    ]
    vectors = frames.stage(
        spark.createDataFrame(rows, "group string, x array<double>, weight long")
    )
    estimates = {
        row.group: row for row in fit_robust_estimates(vectors, (0.01, 0.01)).collect()
    }
    for group, points in groups.items():
        centre, covariance = (
            ([5, 5], true_covariance)
            if group == "large"
            else exhaustive_estimate(points, 0.01)
        )
        tolerance = 0.12 if group == "large" else 1e-9
        assert estimates[group].centre == pytest.approx(centre, abs=tolerance)
        assert np.linalg.inv(
            np.reshape(estimates[group].precision, (2, 2))
        ) == pytest.approx(covariance, abs=tolerance)


def test_detects_outliers_per_source(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    rng = random.Random(4)

    def make_text(suffix=""):
        return " ".join(
            word + suffix for word in random_words(rng, rng.randint(80, 400))
        )

    spam_text = make_text("###")
    # The last field of each synthetic row is the expected value of `kept`.
    rows = [("en", "news", make_text(), True) for _ in range(500)] + [
        ("en", "code", make_text("###"), True) for _ in range(80)
    ]
    rows += [(None, None, make_text("enheitlich"), True) for _ in range(60)] + [
        ("en", "news", spam_text, False)
    ] * 1000
    rows += [("en", "news", make_text("###"), False) for _ in range(30)] + [
        ("en", "code", make_text(), False)
    ]
    rows += [
        (None, None, make_text(), False),
        ("en", "tiny", make_text(), True),
        ("en", "tiny", spam_text, False),
    ]
    rows += [
        ("en", "news", None, False),
        ("en", "news", "a b c d e f g h i", False),
        ("xx", "void", "", False),
    ]
    docs = spark.createDataFrame(
        rows, "lang string, source string, text string, x boolean"
    )
    stats_df = text_statistics(
        docs.withColumns({"kept": lit("old"), "group": lit(1), "row": lit(2)})
    )
    results = apply_quality_rules(frames.stage(stats_df)).drop("text").collect()
    assert (
        len(results) == len(rows)
        and [row for row in results if row.kept != row.x] == []
    )
    assert {
        (row.base_failed, row.distance is None, row.group, row.row) for row in results
    } == {
        (True, True, 1, 2),
        (False, False, 1, 2),
    }


def test_small_table_uses_only_base_rules_and_empty_table_returns_no_rows(spark):
    def make_text_with_repeated_5gram(n_words):
        return " ".join([*"abcde", *map(str, range(n_words - 10)), *"abcde"])

    rows = [
        (1, make_text_with_repeated_5gram(50)),
        (2, make_text_with_repeated_5gram(49)),
        (3, "a b c d e f g h i j"),
    ]
    result_df = apply_quality_rules(
        text_statistics(documents(spark, rows)), group_cols=()
    )
    assert sort_rows(result_df.select("doc_id", "kept", "distance").collect()) == [
        (1, True, None),
        (2, False, None),
        (3, True, None),
    ]
    assert (
        apply_quality_rules(
            text_statistics(documents(spark, [])), group_cols=()
        ).collect()
        == []
    )


def test_query_matches_reference_sql_and_labels_without_python_udfs(
    spark, data_root, monkeypatch
):
    plans = []

    def stage_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return frames.stage(df)

    for module in (quality_rules, robust_covariance):
        monkeypatch.setattr(module, "stage", stage_spy)
    data_dir = str(data_root / "sf0.01")
    result_df = stage_spy(quality_verdicts(spark, data_dir))
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "LogicalRDD")
    )

    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", load_sql("text_statistics")
    )
    assert sort_rows(result_df.select(*expected.columns).collect()) == sort_rows(
        expected.fetchall()
    )
    labelled_df = result_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1
