"""Minimum covariance determinant (MCD) estimation for many groups of vectors at once, using DataFrame aggregations.

The estimate is the mean and covariance of the fixed-size subset of a group with the smallest covariance determinant.
The search uses concentration steps (Rousseeuw and Van Driessen): select the vectors nearest to the current estimate
and refit, which never increases the determinant. Each step is one pass over all vectors, in which each task
aggregates moments by distance bin, so no group is sorted or collected regardless of its size.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    percentile,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from fleetwright.llm.frames import let, skew_join, stage

# Vectors in the bin containing the support cutoff are treated as ties and all get the same fractional weight.
_BINS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 1e-3
_REWEIGHTING_QUANTILE = 0.975

_ESTIMATE_COLUMNS = ["centre", "precision", "log_det"]


def fit_robust_estimates(
    vectors: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    max_steps: int = 30,
) -> DataFrame:
    """Return ``size``, ``centre`` and ``precision`` (the inverse covariance, row-major) for each ``group``.

    ``vectors`` is a staged table with ``group``, ``x`` and an integer ``weight``. Each component must have
    bounded cardinality, since exact medians are computed. ``min_stddevs`` are squared and added to the covariance
    diagonal, so that the matrix stays invertible when a component is constant in most of a group.

    The search uses two initializations, the classical estimate and a median-centred diagonal estimate, and each
    group iterates until its own determinant converges. The better result is scaled for consistency with normal
    data, then refitted on all the vectors that it classifies as inliers (the reweighting step).
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least a half and less than one")
    dim, weight = len(min_stddevs), col("weight")
    unconverged = stage(_initial_estimates(vectors, min_stddevs))
    steps = []
    for _ in range(max_steps):
        steps.append(
            stage(_run_concentration_step(vectors, unconverged, min_stddevs, support))
        )
        unconverged = (
            steps[-1]
            .filter(col("log_det") < col("before") - _CONVERGENCE_TOLERANCE)
            .drop("before")
        )
        if unconverged.isEmpty():
            break
    best = F.min(struct("log_det", "start", "size", "centre", "precision")).alias(
        "best"
    )
    raw_estimates = stage(
        reduce(DataFrame.union, steps)
        .groupBy("group")
        .agg(best)
        .select("group", "best.*")
    )
    threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, dim)
    inliers = skew_join(vectors, raw_estimates, ["group"], "size").filter(
        squared_mahalanobis_distance(col("x"), dim) <= threshold
    )
    moments = inliers.groupBy("group", "size").agg(*_moment_aggregates(dim, weight))
    return _estimate_from_moments(
        moments, min_stddevs, _consistency_factor(_REWEIGHTING_QUANTILE, dim)
    ).drop("log_det")


def squared_mahalanobis_distance(x: Column, dim: int) -> Column:
    """Return the squared Mahalanobis distance of ``x``, using the row's ``centre`` and ``precision`` columns."""
    deltas = [x[i] - col("centre")[i] for i in range(dim)]
    terms = [
        deltas[i] * deltas[j] * col("precision")[i * dim + j] * (2 - (i == j))
        for i, j in _upper_triangle_indices(dim)
    ]
    return F.abs(sum(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = [dof / 2 + n for n in range(1000)]
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(fraction: float, dim: int) -> float:
    """Return the factor that scales the covariance of the central ``fraction`` of normal data to the full covariance."""
    return fraction / _chi_square_cdf(chi_square_quantile(fraction, dim), dim + 2)


def _upper_triangle_indices(dim: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dim), 2))


def _moment_aggregates(dim: int, weight: Column) -> list[Column]:
    x = col("x")
    return [
        F.sum(weight).alias("sum"),
        *[F.sum(weight * x[i]).alias(f"sum_{i}") for i in range(dim)],
        *[
            F.sum(weight * x[i] * x[j]).alias(f"sum_{i}_{j}")
            for i, j in _upper_triangle_indices(dim)
        ],
    ]


def _estimate_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], scale: float
) -> DataFrame:
    """Compute ``centre``, ``precision`` and ``log_det`` from the ``_moment_aggregates`` columns."""
    dim = len(min_stddevs)
    means = [col(f"sum_{i}") / col("sum") for i in range(dim)]

    def covariance(i: int, j: int) -> Column:
        empirical_cov = (
            col(f"sum_{min(i, j)}_{max(i, j)}") / col("sum") - means[i] * means[j]
        )
        return empirical_cov * scale + (i == j) * min_stddevs[i] ** 2

    matrix = array(*[covariance(i, j) for i in range(dim) for j in range(dim)])
    passthrough_cols = [name for name in moments.columns if not name.startswith("sum")]
    return moments.select(
        *passthrough_cols,
        array(*means).alias("centre"),
        inline(array(_invert_matrix(matrix, dim))),
    )


def _invert_matrix(matrix: Column, dim: int) -> Column:
    """Compute the inverse and log-determinant of a positive definite matrix by Gauss-Jordan elimination."""

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * dim + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = floor(index / dim), index % dim
            pivot_col_entry = entries[i * dim + k]
            pivot_row_entry = entries[k * dim + j]
            return (
                when(i == k, when(j == k, 1).otherwise(value) / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - pivot_col_entry * pivot_row_entry / pivot)
            )

        return struct(
            transform(entries, update_entry).alias("precision"),
            (acc["log_det"] + log(pivot)).alias("log_det"),
        )

    initial = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(dim - 1)), initial, eliminate)


def _initial_estimates(vectors: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    dim, weight = len(min_stddevs), col("weight")
    # For normal data, the 16th and 84th percentiles are one standard deviation from the median.
    quantiles = array(
        *[percentile(col("x")[i], [0.16, 0.5, 0.84], weight) for i in range(dim)]
    )
    group_stats = vectors.groupBy("group").agg(
        F.sum(weight).alias("size"),
        quantiles.alias("q"),
        *_moment_aggregates(dim, weight),
    )

    def inverse_variance(i: int) -> Column:
        robust_stddev = let(col("q")[i], lambda q: least(q[1] - q[0], q[2] - q[1]))
        return 1 / (robust_stddev**2 + min_stddevs[i] ** 2)

    diagonal = array(
        *[
            inverse_variance(i) if i == j else lit(0.0)
            for i in range(dim)
            for j in range(dim)
        ]
    )
    median_estimate = struct(
        transform("q", lambda q: q[1]).alias("centre"), diagonal.alias("precision")
    )
    initializations = posexplode(
        array(struct("centre", "precision"), median_estimate)
    ).alias("start", "estimate")
    estimates = _estimate_from_moments(group_stats, min_stddevs, 1).select(
        "group", "size", initializations
    )
    return estimates.select(
        "group", "size", "start", "estimate.*", lit(math.inf).alias("log_det")
    )


def _run_concentration_step(
    vectors: DataFrame,
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit each estimate on the ``support`` fraction of its group with the smallest Mahalanobis distances."""
    dim = len(min_stddevs)
    key_cols = ["group", "size", "start", "before"]
    group_estimates = estimates.groupBy("group", "size").agg(
        collect_list(struct("start", *_ESTIMATE_COLUMNS)).alias("both")
    )
    distance_bin = floor(
        log2(squared_mahalanobis_distance(col("x"), dim) + 1) * _BINS_PER_DOUBLING
    ).alias("bin")
    bins = (
        skew_join(vectors, group_estimates, ["group"], "size")
        .select("group", "size", "x", "weight", inline("both"))
        .withColumnRenamed("log_det", "before")
        .groupBy(*key_cols, distance_bin)
        .agg(*_moment_aggregates(dim, col("weight")))
    )
    preceding_weight = F.sum("sum").over(
        Window.partitionBy(*key_cols).orderBy("bin")
    ) - col("sum")
    bin_fraction = least(
        (ceil(col("size") * support) - preceding_weight) / col("sum"), lit(1)
    )
    weighted_sums = [
        F.sum(col(name) * col("taken")).alias(name)
        for name in bins.columns
        if name.startswith("sum")
    ]
    moments = (
        bins.withColumn("taken", bin_fraction)
        .filter("taken > 0")
        .groupBy(*key_cols)
        .agg(*weighted_sums)
    )
    return _estimate_from_moments(
        moments, min_stddevs, _consistency_factor(support, dim)
    )
