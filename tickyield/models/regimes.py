"""Detect calm, trending and turbulent regimes in each pool's yield and price.

Regimes are the states of a single hidden Markov model. Features are normalized against each pool's own history,
so all pools can share the model and low-activity pools benefit from the data of active ones. Labels are
retrospective: they also use data from after the half hour they describe.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import SECONDS_PER_HALF_HOUR
from tickyield.functions.sql import agg_exprs, column_exprs, latest
from tickyield.models import hidden_markov
from tickyield.operators.buckets import bucket_metrics
from tickyield.plans.core import read_valued_swaps
from tickyield.registry import job
from tickyield.sources.tables import Source
from tickyield.workspace import materialize

CLOSE_TICK = f"{latest('tick')} FILTER (WHERE tick IS NOT NULL)"

# Turbulence and trend use a centred window with this many traded half hours on each side.
NEIGHBOURS = 3

FEATURES = ("yield_level", "turbulence", "trend_strength")

# Training starts from a calm, a trending and a turbulent state, each with a high self-transition probability.
INITIAL_MODEL = hidden_markov.HiddenMarkovModel(
    start=np.full(3, 1 / 3),
    transitions=np.full((3, 3), 0.05) + 0.85 * np.eye(3),
    means=np.array([[0.35, 0.2, 0.3], [0.5, 0.5, 0.8], [0.65, 0.8, 0.3]]),
    variances=np.full((3, 3), 0.04),
)


def add_regime_features(buckets: DataFrame) -> DataFrame:
    """Add three features in [0, 1] to buckets with a ``close_tick``.

    ``yield_level`` and ``turbulence`` are per-pool percentile ranks of yield and rolling volatility.
    ``trend_strength`` is the rolling efficiency ratio: net price change over the sum of absolute moves.
    """
    pool_window = "PARTITION BY pool ORDER BY evt_block_time"
    centred_window = f"OVER ({pool_window} ROWS BETWEEN {NEIGHBOURS} PRECEDING AND {NEIGHBOURS} FOLLOWING)"
    time_gap = f"(unix_seconds(evt_block_time) - unix_seconds(lag(evt_block_time) OVER ({pool_window}))) / {SECONDS_PER_HALF_HOUR}"
    efficiency_ratio = (
        f"try_divide(abs(sum(move) {centred_window}), sum(abs(move)) {centred_window})"
    )
    return (
        buckets.withColumns(
            column_exprs(
                move=f"close_tick - lag(close_tick) OVER ({pool_window})",
                pause=time_gap,
            )
        )
        .withColumns(
            column_exprs(
                pace=f"coalesce(avg(abs(move) / sqrt(pause)) {centred_window}, 0D)",
                trend_strength=f"coalesce({efficiency_ratio}, 0D) * count(move) {centred_window} / {2 * NEIGHBOURS + 1}",
            )
        )
        .withColumns(
            column_exprs(
                yield_level=_percentile("yield_per_dollar"),
                turbulence=_percentile("pace"),
            )
        )
    )


def _percentile(expr: str) -> str:
    rank_window = f"OVER (PARTITION BY pool ORDER BY {expr})"
    return f"(percent_rank() {rank_window} + cume_dist() {rank_window}) / 2"


def assign_regime_names(model: hidden_markov.HiddenMarkovModel) -> list[str]:
    """Return regime names in state order: the strongest trend is trending, and the less volatile of the rest is calm."""
    _, turbulence, trend = model.means.T
    trending = int(trend.argmax())
    calm, turbulent = sorted(
        set(range(3)) - {trending}, key=lambda state: turbulence[state]
    )
    return [
        name
        for _, name in sorted(
            [(calm, "calm"), (trending, "trending"), (turbulent, "turbulent")]
        )
    ]


def label_regimes(buckets: DataFrame) -> DataFrame:
    """Return each bucket's most probable ``regime``, with its probability and input features.

    Each sequence is one pool's full history. It has at most 48 steps per day, regardless of swap volume.
    """
    bucket_struct = f"struct(evt_block_time, yield_per_dollar, array({', '.join(FEATURES)}) AS step)"
    sequences = materialize(
        add_regime_features(buckets)
        .groupBy("pool")
        .agg(*agg_exprs(half_hours=f"sort_array(collect_list({bucket_struct}))"))
        .selectExpr(
            "pool",
            "half_hours.evt_block_time",
            "half_hours.yield_per_dollar",
            "half_hours.step AS steps",
        )
    )
    model = hidden_markov.train(sequences, INITIAL_MODEL)
    regime_names = ", ".join(f"'{name}'" for name in assign_regime_names(model))
    return (
        hidden_markov.with_state_posteriors(sequences, model)
        .selectExpr(
            "pool", "inline(arrays_zip(evt_block_time, yield_per_dollar, steps, odds))"
        )
        .selectExpr(
            "pool",
            "evt_block_time",
            "yield_per_dollar",
            *(f"steps[{index}] AS {name}" for index, name in enumerate(FEATURES)),
            f"elt(int(array_position(odds, array_max(odds))), {regime_names}) AS regime",
            "least(array_max(odds), 1D) AS regime_probability",
        )
    )


@job
def yield_regimes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each pool's half hours as calm, trending or turbulent.

    Narrow bands suit only calm regimes, so the labels show how much of a pool's yield could have been earned safely.
    """
    return label_regimes(
        bucket_metrics(read_valued_swaps(spark, source), close_tick=CLOSE_TICK)
    )
