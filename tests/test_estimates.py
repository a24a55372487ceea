"""Validate approximate queries and forecasts against exact results."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from fleetwright import Feeds, Store
from fleetwright.catalog import QUERIES
from fleetwright.functions.times import timestamp_literal
from fleetwright.health import forecast
from fleetwright.sql import load_sql
from tests.support import connect_duckdb, create_feed_df, values

DAY_START = datetime(2025, 3, 14)


@pytest.fixture(params=["sf0.1", "rough"])
def data_dir(request, data_root, rough_dir):
    return rough_dir if request.param == "rough" else str(data_root / request.param)


def assert_quantiles_within_rank_error(estimates, sorted_values, probabilities):
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - 0.01) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((probability + 0.01) * len(sorted_values)) + 1, len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_cpu_percentiles_within_rank_error(spark, data_dir):
    sql = f"""SELECT cluster_tag, date_trunc('hour', ts), list(metric_value)
              FROM ({load_sql("cpu_samples")}) GROUP BY ALL"""
    exact = {
        tuple(key): sorted(samples)
        for *key, samples in connect_duckdb(data_dir).execute(sql).fetchall()
    }
    for tag, hour, count, max_cpu, *estimates in values(
        QUERIES["cpu_percentiles_approx"](spark, data_dir)
    ):
        sorted_samples = exact.pop((tag, hour))
        assert (count, max_cpu) == (len(sorted_samples), sorted_samples[-1])
        assert_quantiles_within_rank_error(estimates, sorted_samples, (0.5, 0.95, 0.99))
    assert not exact


def test_lag_percentiles_within_rank_error(spark, data_dir):
    sql = f"""SELECT deployment_env, region, date_trunc('hour', polled_at), list(polled_seconds - high_water_seconds)
              FROM ({load_sql("distinct_polls")}) JOIN clusters USING (cluster_tag)
              WHERE job_type = 'CHANGEFEED' AND status = 'running' AND high_water_seconds IS NOT NULL GROUP BY ALL"""
    exact = {
        tuple(key): sorted(lags)
        for *key, lags in connect_duckdb(data_dir).execute(sql).fetchall()
    }
    approx_df = QUERIES["changefeed_lag_percentiles_approx"](spark, data_dir)
    for env, region, hour, count, lagging_count, *estimates in values(approx_df):
        sorted_lags = exact.pop((env, region, hour))
        assert (count, lagging_count) == (
            len(sorted_lags),
            sum(lag >= 1800 for lag in sorted_lags),
        )
        assert_quantiles_within_rank_error(estimates, sorted_lags, (0.5, 0.9, 0.99))
    assert not exact


def test_alerting_cluster_distinct_counts_within_tolerance(spark, data_dir):
    cluster_tags = defaultdict(list)
    for alert in set(Feeds(spark, data_dir).alerts.collect()):
        if alert.cluster_tag is not None and alert.description is not None:
            cluster_tags[alert.description, alert.fired_at.date()].append(
                alert.cluster_tag
            )
    actual = values(QUERIES["alerting_clusters_approx"](spark, data_dir))
    assert [row[:2] for row in actual] == sorted(cluster_tags)
    for description, day, count, *estimates in actual:
        assert count == len(cluster_tags[description, day])
        for estimate, days in zip(estimates, (1, 7), strict=True):
            exact = len(
                {
                    tag
                    for offset in range(days)
                    for tag in cluster_tags[description, day - timedelta(offset)]
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_forecast_is_at_least_comparable_to_baseline_on_holdout(spark, data_dir, store):
    sql = f"""SELECT cluster_tag, check_type, exec_time, check_result FROM ({load_sql("check_results_append")})
              WHERE check_result IN ('pass', 'fail') ORDER BY exec_time, workflow_id"""
    history, holdout = defaultdict(list), []
    for tag, check, exec_time, result in (
        connect_duckdb(data_dir).execute(sql).fetchall()
    ):
        if exec_time < DAY_START:
            history[tag, check].append(result)
        elif (tag, check) in history:
            holdout.append(((tag, check), result == "fail"))
    transitions = Counter(
        pair for results in history.values() for pair in zip(results, results[1:])
    )
    baseline = {
        prev: transitions[prev, "fail"]
        / (transitions[prev, "fail"] + transitions[prev, "pass"])
        for prev in ("pass", "fail")
    }

    scores = values(
        forecast.run_forecast(store, Feeds(spark, data_dir).check_attempts, DAY_START)
    )
    assert [row[:4] for row in scores] == sorted(
        (*key, len(results), results[-1]) for key, results in history.items()
    )
    failure_probs = {row[:2]: row[4] for row in scores}
    assert all(0 <= prob <= 1 for prob in failure_probs.values())
    model_brier = sum(
        (failure_probs[key] - failed) ** 2 for key, failed in holdout
    ) / len(holdout)
    baseline_brier = sum(
        (baseline[history[key][-1]] - failed) ** 2 for key, failed in holdout
    ) / len(holdout)
    assert model_brier <= baseline_brier + 0.01
    assert values(store[forecast.EVALUATION].read()) == [
        pytest.approx((len(holdout), model_brier, baseline_brier))
    ]


def test_forecast_has_no_holdout_leakage(spark, rough_dir):
    attempts = Feeds(spark, rough_dir).check_attempts
    history = attempts.filter(col("exec_time") < timestamp_literal(DAY_START))
    actual, expected = (
        forecast.run_forecast(Store.scratch(spark), df, DAY_START)
        for df in (attempts, history)
    )
    assert values(actual) == values(expected)


def test_forecast_handles_single_verdict(spark, store):
    attempts = create_feed_df(
        spark,
        "check_attempts",
        [dict(exec_time=datetime(2025, 3, 1), check_result="fail")],
    )
    assert values(forecast.run_forecast(store, attempts, DAY_START)) == [
        ("a_prod", "ptr_health_check", 1, "fail", 0.0)
    ]
