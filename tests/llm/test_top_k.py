import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count_if, lit

from fleetwright.llm.cover_tree import CoverTree, DualTreeSearch
from fleetwright.llm.top_k import quantize, top_inner_products
from fleetwright.llm.vector_regions import TILE_KEY, partition_into_tiles


def brute_force(query_ids, queries, ids, vectors, k):
    for query_id, scores in zip(
        query_ids.tolist(), (queries.astype(object) @ vectors.astype(object).T).tolist()
    ):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids.tolist(), scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def create_vector_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<long>"
    )


def collect_tile_dimensions(tiles_df):
    counts_df = tiles_df.groupBy(TILE_KEY).agg(
        count_if("is_query"), count_if(~col("is_query"))
    )
    return np.array(counts_df.drop(*TILE_KEY).collect())


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(np.random.default_rng(0).integers(-50, 50, (600, 3)), leaf_size=4)
    for node, children in enumerate(tree.children):
        if len(children):
            scale = tree.radii[node] / 1.3
            distances = np.linalg.norm(
                tree.centres[children, None] - tree.centres[children], axis=2
            )
            assert sorted(
                np.concatenate([tree.members[child] for child in children])
            ) == sorted(tree.members[node])
            assert (
                tree.radii[children].max()
                <= scale + 1e-9
                < distances[np.triu_indices(len(children), 1)].min() + 2e-9
            )
            assert (tree.centres[children[0]] == tree.centres[node]).all()


@pytest.mark.parametrize(
    "spread, dimensions", [(1, 2), (3, 3), (100, 2), (100, 24), (10**9, 4)]
)
def test_dual_tree_search_matches_brute_force(spread, dimensions):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(700) - 50
    vectors = rng.integers(-spread, spread + 1, (700, dimensions))
    vectors[::3] = vectors[0]
    actual = DualTreeSearch(
        ids[:90], vectors[:90], ids, vectors, k=4, leaf_size=5
    ).results()
    ranked = brute_force(ids[:90], vectors[:90], ids, vectors, 4)
    expected = [(query_id, vec_id, score) for query_id, _, vec_id, score in ranked]
    assert list(zip(*(values.tolist() for values in actual))) == expected


def test_search_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (40, 16))
    vectors = centres[rng.integers(40, size=8000)] + rng.integers(-9, 9, (8000, 16))
    search = DualTreeSearch(
        np.arange(400), vectors[:400], np.arange(8000), vectors, k=5, leaf_size=8
    )
    assert search.pairs_scored < 0.2 * 400 * 8000


def test_top_k_across_multiple_blocks_matches_brute_force(spark):
    ids = np.arange(-20, 380)
    vectors = np.random.default_rng(2).integers(-4, 5, (400, 5))
    df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist())), "vec_id long, embedding array<int>"
    )
    result_df = top_inner_products(
        df.filter("vec_id % 4 = 0"), df, k=3, block_values=200
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force(ids[::4], vectors[::4], ids, vectors, 3)
    )


def test_tile_pruning_on_clustered_vectors_preserves_exact_results(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, (20, 16))
    ids = np.arange(4000)
    vectors = centres[rng.integers(20, size=4000)] + rng.integers(-9, 9, (4000, 16))
    # This outlier is unlikely to be sampled, but it is the top match for queries in many other clusters.
    vectors[7] *= 30
    df = create_vector_df(spark, vectors)
    queries_df = df.filter("id % 20 = 0")
    assert (
        collect_tile_dimensions(partition_into_tiles(queries_df, df, 5, 2000))
        .prod(axis=1)
        .sum()
        < 0.2 * 200 * 4000
    )
    result_df = top_inner_products(queries_df, df, 5, "id", "vector", block_values=2000)
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force(ids[::20], vectors[::20], ids, vectors, 5)
    )


def test_duplicate_vectors_are_split_across_tiles_and_ties_break_by_smallest_id(spark):
    ids = np.arange(1800)
    vectors = np.random.default_rng(4).integers(-50, 50, (1800, 3))
    vectors[::3] = 60
    df = create_vector_df(spark, vectors)
    queries_df = df.filter("id % 2 = 0")
    assert (
        collect_tile_dimensions(partition_into_tiles(queries_df, df, 3, 400)).max()
        <= 200
    )
    result_df = top_inner_products(queries_df, df, 3, "id", "vector", block_values=400)
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force(ids[::2], vectors[::2], ids, vectors, 3)
    )


def test_handles_malformed_vectors_empty_inputs_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (50, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.withColumns(
        {"embedding": quantize(col("embedding")), "score": lit("old"), "id": lit(1)}
    )
    result_df = top_inner_products(df.filter("vec_id % 50 = 0"), df)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, 0),
    ]
    assert (
        top_inner_products(df.limit(0), df).count()
        == top_inner_products(df, df.limit(0)).count()
        == 0
    )


def test_large_magnitude_vectors_rank_exactly_and_overflow_raises_only_for_returned_scores(
    spark,
):
    rows = [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [9.0, -9.0]), (2, [3.0, 4.0])]
    rows += [(3, [0.5, 2.0**100]), (4, [-1e30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.withColumn("embedding", quantize(col("embedding")))
    result_rows = (
        top_inner_products(df.filter("vec_id < 2"), df, k=4)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.vec_id, row.score / 256**2) for row in result_rows] == [
        *[(1, 2e7), (2, 9), (2, 3), (3, 0.5)],
        *[(2, 18e7), (2, 6e7), (0, 2e7), (3, 1e7)],
    ]
    with pytest.raises(Exception, match="the score of 4 for query 0 does not fit"):
        top_inner_products(df.filter("vec_id = 0"), df, k=5).collect()


def test_uniform_vectors_produce_large_leaves_and_rank_exactly():
    ids = np.arange(6000)
    vectors = np.random.default_rng(5).integers(-60, 61, (6000, 64))
    tree = CoverTree(vectors)
    assert tree.is_leaf.sum() < len(vectors) / 50
    scores = vectors[:700] @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    _, top_ids, _ = DualTreeSearch(
        ids[:700], vectors[:700], ids, vectors, k=5
    ).results()
    assert (
        top_ids.reshape(700, 5) == np.argsort(-scores, axis=1, kind="stable")[:, :5]
    ).all()


@pytest.mark.parametrize(
    "extent, kind",
    [(127, "tinyint"), (128, "smallint"), (2**15, "int"), (2**31, "bigint")],
)
def test_vectors_are_downcast_to_narrowest_lossless_integer_type(spark, extent, kind):
    df = create_vector_df(spark, np.array([[extent, 1], [-1, -2]]))
    tiles_df = partition_into_tiles(df, df, 1, 1000)
    assert dict(tiles_df.dtypes)["vector"] == f"array<{kind}>"
    assert tiles_df.agg(F.max(array_max("vector"))).first()[0] == extent
