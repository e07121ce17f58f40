"""Learn a policy for which tick band to quote and how long to hold it.

At the end of every traded half hour, each candidate band is scored by its net yield per dollar until the price
first exits it: fees minus impermanent loss and rebalancing cost. Staying out yields zero. Half hours are grouped
into discrete states by their recent yield and price trends, and the policy maps each state to the action that
performed best in it across all pools.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickyield.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HALF_HOUR,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)
from tickyield.functions.pool_math import fee_fraction, log_return, low_tick
from tickyield.functions.sql import agg_exprs, clamp, column_exprs
from tickyield.models.regimes import CLOSE_TICK
from tickyield.operators.buckets import bucket_metrics, filter_finite_yields
from tickyield.plans.core import read_valued_swaps
from tickyield.registry import job
from tickyield.session import run_concurrently
from tickyield.sources.tables import Source
from tickyield.workspace import materialize, materialize_observing

HOLD_SECONDS = 6 * SECONDS_PER_HOUR
HISTORY_SECONDS = 2 * SECONDS_PER_DAY
HOLDOUT_DAYS = 7

# Pseudo-count that shrinks an action's per-state reward toward its global mean, to stabilize rare states.
PRIOR_EXAMPLES = 20

# Bands as (ranges on each side of the centre, centre offset in ranges in the direction of the price drift).
# Action 0 is to stay out; these bands are numbered from 1.
CANDIDATE_BANDS = (
    (2, 0),
    (0, 0),
    (1, 0),
    (2, 1),
    (5, 0),
    (5, 4),
    (12, 0),
    (12, 9),
    (30, 0),
)

STATE_FEATURES = ["edge", "pace", "price_trending", "yield_rising"]


def _range_window(start: str, end: str) -> str:
    return f"OVER (PARTITION BY pool ORDER BY second RANGE BETWEEN {start} AND {end})"


def add_state_features(buckets: DataFrame) -> DataFrame:
    """Add ``STATE_FEATURES`` to buckets with ``fee``, ``tick_spacing`` and ``close_tick``, without lookahead.

    ``edge`` is the binned log2 ratio of a one-range band's recent fees to its losses, and ``pace`` the binned log2
    of the typical move in ranges. ``stake`` is the sum of those fees and losses over one holding period.
    """
    history_window, recent_window = (
        _range_window(f"{seconds - 1} PRECEDING", "CURRENT ROW")
        for seconds in (HISTORY_SECONDS, HOLD_SECONDS)
    )
    hold_fraction = HOLD_SECONDS / HISTORY_SECONDS
    price_move = "(close_tick - lag(close_tick) OVER (PARTITION BY pool ORDER BY second)) / tick_spacing"
    return (
        buckets.withColumns(column_exprs(second="unix_seconds(evt_block_time)"))
        .withColumns(column_exprs(move=f"coalesce({price_move}, 0D)"))
        .withColumns(
            column_exprs(
                income=f"greatest(sum(yield_per_dollar) {history_window} * {hold_fraction}, 1e-12)",
                variance=f"sum(move * move) {history_window} * {hold_fraction}",
                drift=f"sum(move) {history_window}",
                yield_rising=f"sum(yield_per_dollar) {recent_window} > sum(yield_per_dollar) {history_window} * {hold_fraction}",
            )
        )
        .withColumns(
            column_exprs(
                loss=f"greatest(variance * {log_return('tick_spacing')} / 2, 1e-12)",
                stake="income + loss",
                edge=clamp("floor(log2(income / loss))", "-4", "4"),
                pace=clamp("floor(log2(sqrt(variance) + 0.25))", "-1", "4"),
                price_trending=f"drift * drift * {hold_fraction} > 2 * variance",
            )
        )
    )


def score_candidates(states: DataFrame) -> DataFrame:
    """Add ``choices``: each action's tick bounds, ``net_yield`` over the holding period and ``held`` seconds.

    A band earns a bucket's yield in proportion to its overlap with the bucket's ticks, divided by its width. It
    is closed at the end of the first bucket that exceeds its bounds, even if the price has returned by then.
    """
    centre = f"({low_tick('close_tick', boundary='floor')} + int(signum(drift)) * shape.lean * tick_spacing)"
    shapes = ", ".join(
        f"struct({half_width} AS reach, {offset} AS lean)"
        for half_width, offset in CANDIDATE_BANDS
    )
    bounds = f"""transform(array({shapes}), shape -> struct(
        {centre} - shape.reach * tick_spacing AS low, {centre} + (shape.reach + 1) * tick_spacing AS top))"""
    overlap = "greatest(least(band.top, later.top_tick) - greatest(band.low, later.low_tick), 0)"
    initial_acc = (
        "struct(0D AS fees, close_tick AS end_tick, bigint(NULL) AS left_after)"
    )
    updated_acc = f"""if(run.left_after IS NOT NULL, run, struct(
        run.fees + later.yield_per_dollar * {overlap} / (later.top_tick - later.low_tick) AS fees,
        later.close_tick AS end_tick,
        if(later.low_tick < band.low OR later.top_tick > band.top, later.second - second, NULL) AS left_after))"""
    width = "(band.top - band.low)"
    in_band_move = f"({clamp('run.end_tick', 'band.low', 'band.top')} - close_tick)"
    impermanent_loss = log_return(
        f"({in_band_move} * (run.end_tick - close_tick - {in_band_move} / 2))"
    )
    rebalance_cost = (
        f"if(run.left_after IS NULL, 0D, coalesce({fee_fraction()}, 0D) / 2)"
    )
    outcome = f"""struct(band.low AS low, band.top AS top,
        run.fees * tick_spacing / {width} - least({impermanent_loss} / {width}, 1D) - {rebalance_cost} AS net_yield,
        coalesce(run.left_after, {HOLD_SECONDS}L) AS held)"""
    stay_out = f"struct(int(NULL) AS low, int(NULL) AS top, 0D AS net_yield, {HOLD_SECONDS}L AS held)"
    band_outcomes = f"transform({bounds}, band -> aggregate(future, {initial_acc}, (run, later) -> {updated_acc}, run -> {outcome}))"
    bucket_struct = "struct(second, low_tick, top_tick, close_tick, yield_per_dollar)"
    lookahead_window = _range_window("1 FOLLOWING", f"{HOLD_SECONDS} FOLLOWING")
    return (
        states.withColumns(
            column_exprs(
                future=f"sort_array(collect_list({bucket_struct}) {lookahead_window})"
            )
        )
        .withColumns(
            column_exprs(choices=f"concat(array({stay_out}), {band_outcomes})")
        )
        .selectExpr(
            "pool",
            "second",
            "tick_spacing",
            "close_tick",
            "stake",
            *STATE_FEATURES,
            "choices",
        )
    )


def _reward_expr(action: str) -> str:
    """Return net yield normalized by ``stake`` and clipped, so high-yield pools and outlier swaps cannot dominate."""
    return clamp(f"{action}.net_yield / stake", "-5D", "5D")


def learn_policy(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return each state's best ``choice`` with its mean reward (``result``) and holding time, and the best action overall."""
    reward_stats = materialize(
        examples.selectExpr(
            *STATE_FEATURES, "stake", "posexplode(choices) AS (choice, outcome)"
        )
        .groupBy(*STATE_FEATURES, "choice")
        .agg(
            *agg_exprs(
                examples="count(*)",
                total=f"sum({_reward_expr('outcome')})",
                held="avg(outcome.held)",
            )
        )
        .withColumns(
            column_exprs(
                overall="sum(total) OVER (PARTITION BY choice) / sum(examples) OVER (PARTITION BY choice)"
            )
        )
    )
    smoothed_reward = f"round((total + {PRIOR_EXAMPLES} * overall) / (examples + {PRIOR_EXAMPLES}), 9) AS result"
    best_actions = reward_stats.groupBy(*STATE_FEATURES).agg(
        *agg_exprs(best=f"max(struct({smoothed_reward}, -choice AS rank, held))")
    )
    baseline_action = reward_stats.selectExpr(
        "max_by(choice, struct(round(overall, 9), -choice))"
    ).first()[0]
    return (
        best_actions.selectExpr(
            *STATE_FEATURES, "-best.rank AS choice", "best.result", "best.held"
        ),
        baseline_action or 0,
    )


def _with_recommendations(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit a policy on ``train_df`` and add its recommended action (``advised``) and the best ``constant`` action."""
    policy, baseline_action = learn_policy(train_df)
    # Safe to broadcast: the policy has at most one row for each of the 216 states.
    return df.join(broadcast(policy), STATE_FEATURES, "left").withColumns(
        column_exprs(
            advised=f"choices[coalesce(choice, {baseline_action})]",
            constant=f"choices[{baseline_action}]",
        )
    )


def recommend_bands(buckets: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Recommend whether and where to quote after each pool's last bucket.

    The policy is trained on every example with a complete holding period. A band should be rebalanced when the
    price exits it, and otherwise reviewed at ``review_at``. The ``tested`` metrics evaluate a second policy on the
    last ``holdout_days``, which are excluded from its training data. The ``constant`` metrics are the baseline:
    the single action that performed best before the holdout period.
    """
    scored = score_candidates(add_state_features(buckets))
    scored = scored.withColumns(
        column_exprs(
            newest="lead(second) OVER (PARTITION BY pool ORDER BY second) IS NULL"
        )
    )
    examples, stats = materialize_observing(scored, end="coalesce(max(second), 0)")
    cutoff = stats["end"] - holdout_days * SECONDS_PER_DAY
    completed = examples.filter(f"second + {HOLD_SECONDS} <= {stats['end']}")
    recommendations, holdout = run_concurrently(
        buckets.sparkSession,
        lambda: _with_recommendations(examples.filter("newest"), completed),
        lambda: _with_recommendations(
            completed.filter(f"second > {cutoff}"),
            completed.filter(f"second <= {cutoff - HOLD_SECONDS}"),
        ),
    )
    holdout_metrics = holdout.groupBy("pool").agg(
        *agg_exprs(
            tested_quotes="count(*)",
            tested_net_yield="avg(advised.net_yield)",
            constant_net_yield="avg(constant.net_yield)",
            tested_result=f"avg({_reward_expr('advised')})",
            constant_result=f"avg({_reward_expr('constant')})",
        )
    )
    hold_seconds = f"floor(coalesce(held, {HOLD_SECONDS}) / {SECONDS_PER_MINUTE}) * {SECONDS_PER_MINUTE}"
    quotes = recommendations.selectExpr(
        "pool",
        f"timestamp_seconds(second + {SECONDS_PER_HALF_HOUR}) AS quoted_at",
        "close_tick AS tick",
        "if(advised.low IS NULL, 'stay_out', 'quote') AS advice",
        "advised.low AS band_low",
        "advised.top AS band_top",
        "int(coalesce(advised.top - advised.low, 0) div tick_spacing) AS band_width",
        "coalesce(result, 0D) * stake AS expected_net_yield",
        f"timestamp_seconds(second + {SECONDS_PER_HALF_HOUR} + {hold_seconds}) AS review_at",
    )
    return quotes.join(holdout_metrics, "pool", "left").fillna({"tested_quotes": 0})


@job
def band_width_recommender(
    spark: SparkSession, source: Source, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend each pool's next band, or staying out, and a review time.

    Returns one row per pool, including holdout metrics for the policy and for a baseline that takes the best
    constant action across all pools and times.
    """
    min_low_tick, max_low_tick = (
        f"{agg_func}({low_tick(boundary='floor')})" for agg_func in ("min", "max")
    )
    buckets = bucket_metrics(
        read_valued_swaps(spark, source),
        keep=["fee", "tick_spacing"],
        close_tick=CLOSE_TICK,
        low=min_low_tick,
        high=max_low_tick,
    )
    buckets = buckets.withColumns(
        column_exprs(low_tick="low", top_tick="high + tick_spacing")
    ).drop("low", "high")
    return recommend_bands(filter_finite_yields(buckets), holdout_days)
