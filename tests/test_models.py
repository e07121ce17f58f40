"""Evaluate models on held-out data or on synthetic data with known patterns."""

from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_tables_equal
from tests.tables import timestamp_at, create_df, collect_sorted_rows
from tickyield import JOBS, read_tables
from tickyield.models import hidden_markov
from tickyield.models.band_policy import (
    band_width_recommender,
    add_state_features,
    recommend_bands,
    score_candidates,
)
from tickyield.models.clusters import FEATURES, cluster_pools
from tickyield.models.forecast import forecast_yields
from tickyield.models.linear import DEFAULT_CUTOFF
from tickyield.models.range_exit import predict_exits
from tickyield.models.regimes import INITIAL_MODEL, label_regimes
from tickyield.operators.buckets import bucket_metrics, filter_finite_yields
from tickyield.operators.ticks import (
    aggregate_half_hour_ranges,
    horizon,
    select_swap_ticks,
    with_ranges,
)
from tickyield.plans.core import read_buckets, read_valued_swaps
from tickyield.plans.daily import compute_daily_yields

SERIES_SCHEMA = (
    "pool string, evt_block_time timestamp, yield_per_dollar double, close_tick int, "
    "low_tick int, top_tick int, tick_spacing int, fee int"
)
MID_WEEK = timestamp_at(days=10)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def half_hour(pool: str, step: int, yield_per_dollar: float, tick: float) -> tuple:
    low_tick = int(tick) // 10 * 10
    return (
        pool,
        timestamp_at(30 * step),
        yield_per_dollar,
        int(tick),
        low_tick,
        low_tick + 10,
        10,
        500,
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("yield_forecast", "predicted_log_yield"),
        ("range_exit_classifier", "exit_probability"),
        ("pool_clusters", "z_yield"),
        ("yield_regimes", "regime_probability"),
        ("band_width_recommender", "expected_net_yield"),
    ],
)
def test_edge_case_rows_produce_finite_results(spark, odd_market, name, column):
    values = table(JOBS[name](spark, odd_market))[column]
    assert len(values) and np.isfinite(values).all()


def test_forecast_beats_both_baselines_without_lookahead(spark, medium_market):
    series = filter_finite_yields(
        bucket_metrics(read_valued_swaps(spark, medium_market), keep=["fee"])
    )
    forecast = forecast_yields(series)
    scored = table(forecast).sort_values(["pool", "evt_block_time"])

    observed = table(series.where("yield_per_dollar > 0")).sort_values(
        ["pool", "evt_block_time"]
    )
    observed["log_yield"] = np.log(observed.yield_per_dollar)
    observed = observed.assign(
        previous=observed.groupby("pool").log_yield.shift()
    ).dropna()
    is_test = observed.evt_block_time >= DEFAULT_CUTOFF
    np.testing.assert_allclose(
        scored[["log_yield", "previous_log_yield"]],
        observed[is_test][["log_yield", "previous"]],
    )

    def rmse(predicted) -> float:
        return np.sqrt(((scored.log_yield - predicted) ** 2).mean())

    assert rmse(scored.predicted_log_yield) < 0.8 * rmse(scored.previous_log_yield)
    assert rmse(scored.predicted_log_yield) < 0.8 * rmse(
        observed[~is_test].log_yield.mean()
    )

    as_of = (
        scored.evt_block_time[scored.evt_block_time >= MID_WEEK].min().to_pydatetime()
    )
    factor = when(col("evt_block_time") >= as_of, 9).otherwise(1)
    metric_columns = ("yield_per_dollar", "reserves_usd", "swap_count")
    perturbed = series.withColumns(
        {name: col(name) * factor for name in metric_columns}
    )
    forecasts_as_of = (
        df.where(col("evt_block_time") <= as_of).drop("log_yield")
        for df in (forecast, forecast_yields(perturbed.repartition(5)))
    )
    assert_tables_equal(*forecasts_as_of)


def test_exit_classifier_meets_auc_threshold_without_lookahead(spark, medium_market):
    swaps, pools = read_tables(spark, medium_market, "swaps", "pools")
    swaps_with_ranges = with_ranges(select_swap_ticks(swaps), pools)
    predictions = predict_exits(
        aggregate_half_hour_ranges(swaps, pools), horizon(swaps)
    )
    scored = table(predictions)

    exit_count = scored.exited.sum()
    u_statistic = (
        scored.exit_probability.rank()[scored.exited].sum()
        - exit_count * (exit_count + 1) / 2
    )
    assert u_statistic / exit_count / (len(scored) - exit_count) > 0.75

    expected = {}
    last_start = table(swaps).evt_block_time.max() - pd.Timedelta("150min")
    for pool, trades in (
        table(swaps_with_ranges)
        .sort_values(["evt_block_time", "evt_seq"])
        .groupby("pool")
    ):
        starts = trades.evt_block_time.dt.floor("30min")
        for start, centre in (
            trades.groupby(starts).low_tick.last()[DEFAULT_CUTOFF:last_start].items()
        ):
            future_trades = trades[
                (starts > start) & (starts <= start + pd.Timedelta("2h"))
            ]
            expected[pool, start] = bool(
                (
                    (future_trades.low_tick - centre).abs()
                    > 2 * future_trades.tick_spacing
                ).any()
            )
    assert scored.set_index(["pool", "window_start"]).exited.to_dict() == expected

    truncated_swaps = swaps.where(col("evt_block_time") < MID_WEEK)
    truncated_preds = predict_exits(
        aggregate_half_hour_ranges(truncated_swaps, pools), horizon(swaps)
    )
    assert_tables_equal(
        truncated_preds.drop("exited"),
        predictions.where(col("window_start") < MID_WEEK).drop("exited"),
    )


def test_clusters_are_compact_and_deterministic(spark, medium_market):
    daily = compute_daily_yields(read_buckets(spark, medium_market))
    clusters = cluster_pools(daily)
    pools = table(clusters).set_index("pool").sort_index()
    points = pools[list(FEATURES)]

    features = (
        table(daily)
        .groupby("pool")
        .agg({"day_yield": "mean", "reserves_usd": "mean", "bucket_count": "sum"})
    )
    log_features = np.log(features[(features > 0).all(axis=1)])
    np.testing.assert_allclose(
        points,
        (log_features - log_features.mean()) / log_features.std(ddof=0),
        atol=1e-9,
    )

    distances = (
        (points.values[:, None] - points.groupby(pools.cluster_id).mean().values) ** 2
    ).sum(2)
    assert set(pools.cluster_id) == set(range(5))
    assert (
        distances[np.arange(len(pools)), pools.cluster_id].sum()
        < 0.4 * (points.values**2).sum()
    )
    assert (distances.argmin(1) == pools.cluster_id).mean() >= 0.95
    assert_tables_equal(cluster_pools(daily.repartition(7)), clusters, absolute=1e-9)


def test_identical_pools_form_one_cluster(spark):
    rows = [(pool, 0.1, 5.0, 3) for pool in "abc"] + [("idle", 0.0, 5.0, 3)]
    daily = create_df(
        spark,
        "pool string, day_yield double, reserves_usd double, bucket_count bigint",
        rows,
    )
    assert collect_sorted_rows(
        cluster_pools(daily), "pool", "z_yield", "cluster_id"
    ) == [(pool, 0, 0) for pool in "abc"]


def test_state_posteriors_match_brute_force_enumeration(spark):
    model = INITIAL_MODEL
    rng = np.random.default_rng(1)
    sequences = [(length, rng.random((length, 3)).tolist()) for length in (1, 5, 2, 4)]
    actual = hidden_markov.with_state_posteriors(
        spark.createDataFrame(sequences, "id int, steps array<array<double>>"), model
    )
    for length, steps, posteriors in actual.collect():
        emissions = np.exp(
            -((np.array(steps)[:, None] - model.means) ** 2 / model.variances).sum(2)
            / 2
        )
        expected = np.zeros((length, 3))
        for path in map(np.array, product(range(3), repeat=length)):
            path_prior = (
                model.start[path[0]] * model.transitions[path[:-1], path[1:]].prod()
            )
            expected[np.arange(length), path] += (
                path_prior * emissions[np.arange(length), path].prod()
            )
        np.testing.assert_allclose(
            posteriors, expected / expected.sum(1, keepdims=True)
        )


def test_synthetic_regimes_are_recovered(spark):
    rng = Random(2)
    regime_params = {"calm": (0, 1, 1), "trending": (4, 1, 2), "turbulent": (0, 14, 5)}
    rows, expected = [], []
    for pool, scale in (("a", 3), ("b", 30), ("c", 200)):
        centre = 0.0
        for segment, regime in enumerate(rng.sample(list(regime_params) * 4, 12)):
            drift, noise, level = regime_params[regime]
            for step in range(40):
                centre += drift * scale
                tick = centre + rng.gauss(0, noise * scale)
                rows.append(
                    half_hour(
                        pool,
                        segment * 40 + step,
                        level * scale * rng.lognormvariate(-12, 0.5),
                        tick,
                    )
                )
                expected.append(regime)
    actual = collect_sorted_rows(
        label_regimes(create_df(spark, SERIES_SCHEMA, rows)),
        "pool",
        "evt_block_time",
        "regime",
    )
    assert (
        np.mean(
            [row[2] == regime for row, regime in zip(actual, expected, strict=True)]
        )
        > 0.85
    )


def test_regime_state_carries_across_week_boundary(spark):
    def predict_regimes(first_step: int) -> list[tuple]:
        ticks = [
            Random(step).gauss(0, 40 if step < 40 else 2) + 30 * max(step - 80, 0)
            for step in range(120)
        ]
        rows = [
            half_hour("a", first_step + step, 1e-4, tick)
            for step, tick in enumerate(ticks)
        ]
        regimes = label_regimes(create_df(spark, SERIES_SCHEMA, rows))
        return [
            row[1:]
            for row in collect_sorted_rows(
                regimes, "evt_block_time", "regime", "regime_probability"
            )
        ]

    across_boundary = predict_regimes(first_step=-60)
    assert {regime for regime, _ in across_boundary[55:65]} == {"calm"}
    assert across_boundary == [
        (regime, pytest.approx(prob, rel=1e-9))
        for regime, prob in predict_regimes(first_step=10)
    ]


def test_models_warn_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "MAX_PASSES", 1)
    monkeypatch.setattr("tickyield.models.clusters.MAX_PASSES", 1)
    with pytest.warns(RuntimeWarning, match="regime model did not converge"):
        label_regimes(
            create_df(
                spark,
                SERIES_SCHEMA,
                [half_hour("a", step, 1e-4, step) for step in range(9)],
            )
        )
    rows = [(str(i), Random(i).random(), 1.0 + i, 1 + i % 7) for i in range(60)]
    with pytest.warns(RuntimeWarning, match="clusters did not converge"):
        cluster_pools(
            create_df(
                spark,
                "pool string, day_yield double, reserves_usd double, bucket_count bigint",
                rows,
            )
        )


@pytest.mark.parametrize("examples", [1, 5])
def test_forecast_fits_small_training_sets(spark, examples):
    rising_yields = create_df(
        spark,
        SERIES_SCHEMA,
        [half_hour("a", step, 2.0**step / 1e6, 5) for step in range(examples + 2)],
    )
    series = rising_yields.selectExpr("*", "10D AS reserves_usd", "1L AS swap_count")
    (predicted,) = collect_sorted_rows(
        forecast_yields(series, timestamp_at(30 * (examples + 1))),
        "predicted_log_yield",
    )
    assert predicted > np.log(2.0 ** (examples / 2) / 1e6) + 0.6


def test_exit_classifier_fits_with_fewer_examples_than_features(spark):
    pools = create_df(
        spark, "pool string, tick_spacing int", [("still", 10), ("wild", 10)]
    )
    drift_by_pool = {"still": 0, "wild": 500}
    rows = [
        (pool, timestamp_at(30 * step), step, step * drift)
        for pool, drift in drift_by_pool.items()
        for step in range(12)
    ]
    swaps = create_df(
        spark,
        "contract_address string, evt_block_time timestamp, evt_seq bigint, tick int",
        rows,
    )
    scored = predict_exits(
        aggregate_half_hour_ranges(swaps, pools),
        horizon(swaps),
        cutoff=timestamp_at(180),
    )
    assert [
        (pool, prob > 0.5)
        for pool, prob in collect_sorted_rows(scored, "pool", "exit_probability")
    ] == [
        ("still", False),
        ("wild", True),
    ]


def test_band_incurs_first_exit_cost_even_if_price_reverts(spark):
    rows = [half_hour("a", step, 1e-3, tick) for step, tick in enumerate([5, 5, 15, 5])]
    scored = score_candidates(add_state_features(create_df(spark, SERIES_SCHEMA, rows)))
    stay_out, five_ranges, one_range = scored.orderBy("second").first()["choices"][:3]
    assert stay_out.net_yield == 0 and five_ranges.net_yield == pytest.approx(3e-3 / 5)
    # Net yield is 30 minutes of fees, minus the loss from selling across five ticks at an average
    # of 7.5 ticks below the exit price, minus half the pool fee.
    assert (one_range.held, one_range.net_yield) == (
        3600,
        pytest.approx(1e-3 - 3.75e-4 - 2.5e-4, rel=1e-3),
    )


@pytest.mark.parametrize("holdout_days", [4, 20])
def test_recommendations_match_synthetic_markets_regardless_of_holdout(
    spark, holdout_days
):
    rng = Random(3)
    rows, random_walk_tick = [], 0.0
    for step in range(48 * 14):
        random_walk_tick += rng.gauss(0, 40)
        rows += [
            half_hour("still", step, 1e-3, 5),
            half_hour("wild", step, 1e-6, random_walk_tick),
        ]
        rows.append(half_hour("rising", step, 1e-1, 5 + 10 * step))
    bands = table(
        recommend_bands(create_df(spark, SERIES_SCHEMA, rows), holdout_days)
    ).set_index("pool")
    assert bands.band_width["still"] == 1 and bands.advice["wild"] == "stay_out"
    assert bands.band_top["rising"] - bands.tick["rising"] > 2 * (
        bands.tick["rising"] - bands.band_low["rising"]
    )
    if holdout_days < 14:
        assert bands.tested_net_yield.sum() > bands.constant_net_yield.sum()
    else:
        assert not bands.tested_net_yield.any()


def test_recommender_beats_best_constant_policy_on_holdout(spark, large_market):
    # Few states are profitable, so the large dataset is needed to distinguish their gains from noise.
    bands = table(band_width_recommender(spark, large_market))
    quoted = bands[bands.advice == "quote"]
    assert ((quoted.band_low <= quoted.tick) & (quoted.tick < quoted.band_top)).all()
    assert (bands.review_at > bands.quoted_at).all() and (
        bands.expected_net_yield >= 0
    ).all()
    assert (
        (bands.tested_result - bands.constant_result) * bands.tested_quotes
    ).sum() > 0
