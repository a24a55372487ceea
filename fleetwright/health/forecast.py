"""Forecast which checks will fail on each cluster in the next run.

The model is a Markov chain with back-off. It estimates the failure probability from the check type and
its last two results, smoothing sparse contexts toward a fleet-wide baseline conditioned only on the last
result. Fitting is count-based, so results are deterministic across reruns.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from fleetwright.functions.times import timestamp_literal
from fleetwright.health.history import (
    CLUSTER_CHECK_KEY,
    RUN_ORDER_COLUMNS,
    get_pass_fail_verdicts,
)
from fleetwright.operators.joins import salted_join
from fleetwright.operators.sequences import with_offset_values
from fleetwright.operators.skew import transform_by_key_size
from fleetwright.session import materialize
from fleetwright.sinks.tables import Store, TableSpec

# Weight of the fleet-wide prior, expressed as an equivalent number of observations.
PRIOR_WEIGHT = 50

FEATURE_COLUMNS = ["check_type", "last_result", "result_before"]
MODEL = TableSpec("models/check_failures")
EVALUATION = TableSpec("models/check_failures_evaluation", file_format="json")


def count_transitions(check_attempts: DataFrame) -> DataFrame:
    """Count the transitions from each context to each ``next_result``, per cluster and check.

    The latest verdict has a null ``next_result``.
    """

    def aggregate_transitions(attempts: DataFrame, sliced: bool) -> DataFrame:
        results = get_pass_fail_verdicts(attempts).withColumn(
            "last_result", when(col("failed"), "fail").otherwise("pass")
        )
        offsets = {"result_before": -1, "next_result": 1}
        transitions = with_offset_values(
            results,
            CLUSTER_CHECK_KEY,
            RUN_ORDER_COLUMNS,
            "last_result",
            offsets,
            sliced,
        )
        return (
            transitions.fillna({"result_before": "none"})
            .groupBy("cluster_tag", *FEATURE_COLUMNS, "next_result")
            .count()
        )

    return transform_by_key_size(
        check_attempts,
        CLUSTER_CHECK_KEY,
        partial(aggregate_transitions, sliced=False),
        partial(aggregate_transitions, sliced=True),
    )


def fit(transition_counts: DataFrame) -> DataFrame:
    """Estimate the smoothed ``fail_probability`` and fleet-wide ``baseline`` for each observed context."""
    next_result = col("next_result")
    context_counts = transition_counts.groupBy(*FEATURE_COLUMNS).agg(
        F.sum(when(next_result.isNotNull(), col("count")).otherwise(0)).alias("cases"),
        F.sum(when(next_result == "fail", col("count")).otherwise(0)).alias("fails"),
    )
    baselines = context_counts.groupBy("last_result").agg(
        coalesce(try_divide(F.sum("fails"), F.sum("cases")), lit(0.0)).alias("baseline")
    )
    smoothed_probability = (col("fails") + PRIOR_WEIGHT * col("baseline")) / (
        col("cases") + PRIOR_WEIGHT
    )
    # Safe to broadcast: there are at most two baselines, one per last result (pass or fail).
    return context_counts.join(broadcast(baselines), "last_result").withColumn(
        "fail_probability", smoothed_probability
    )


def score(transition_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return the model and baseline probabilities that the next verdict is a failure, per cluster and check."""
    is_latest = col("next_result").isNull()
    latest_contexts = transition_counts.groupBy(*CLUSTER_CHECK_KEY).agg(
        F.sum("count").alias("history_count"),
        *[
            F.max(when(is_latest, col(name))).alias(name)
            for name in ("last_result", "result_before")
        ],
    )
    return salted_join(latest_contexts, model, FEATURE_COLUMNS, ["cluster_tag"]).select(
        *CLUSTER_CHECK_KEY,
        "history_count",
        "last_result",
        "fail_probability",
        "baseline",
    )


def evaluate(scores: DataFrame, test_verdicts: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and the baseline on held-out verdicts."""
    label = col("failed").cast("double")
    return test_verdicts.join(scores, CLUSTER_CHECK_KEY).agg(
        count("*").alias("test_verdicts"),
        avg((col("fail_probability") - label) ** 2).alias("model_error"),
        avg((col("baseline") - label) ** 2).alias("baseline_error"),
    )


def run_forecast(
    store: Store, check_attempts: DataFrame, test_from: datetime
) -> DataFrame:
    """Fit the model on verdicts before ``test_from``, save it, and return predictions from the saved model.

    The remaining verdicts are used only for the evaluation report written alongside the model.
    """
    is_training = col("exec_time") < timestamp_literal(test_from)
    transition_counts = materialize(
        count_transitions(check_attempts.filter(is_training))
    )
    saved_model = store[MODEL].replace(fit(transition_counts))
    scores = materialize(score(transition_counts, saved_model))
    store[EVALUATION].replace(
        evaluate(scores, get_pass_fail_verdicts(check_attempts).filter(~is_training))
    )
    return scores.drop("baseline")
