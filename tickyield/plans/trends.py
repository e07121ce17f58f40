"""Momentum, moving averages, seasonality and outliers in each pool's half-hourly time series.

Windows are partitioned by pool with one row per half hour, so their size is bounded by time span, not swap volume.
"""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import SECONDS_PER_HOUR, hour_of_day, is_weekend
from tickyield.functions.sql import (
    PRECEDING_ROWS_FRAME,
    agg_exprs,
    bounded_mean,
    column_exprs,
)
from tickyield.operators.buckets import filter_finite_yields
from tickyield.plans.core import read_buckets
from tickyield.registry import job
from tickyield.sources.tables import Source

HISTORY_HOURS = 24
MIN_HISTORY = 3
OUTCOME_HOURS = 6
HALF_LIFE_HOURS = {"fast_yield": 2, "slow_yield": 24}
SPIKE_MIN_BUCKETS = 20
SPIKE_SCORE = 10

# Weights double at most this many times per epoch, so weighted yields stay well within the range of a double.
_HALF_LIVES_PER_EPOCH = 256

_POOL_TIME_WINDOW = "PARTITION BY pool ORDER BY second"


def _with_epoch_seconds(series: DataFrame) -> DataFrame:
    return series.withColumns(column_exprs(second="unix_seconds(evt_block_time)"))


def with_momentum_signals(
    series: DataFrame, history_hours: int = HISTORY_HOURS
) -> DataFrame:
    """Add a ``quote_signal`` column to buckets that have a ``tick_spacing``.

    The signal is 'wide' if the yield exceeds its trailing mean and the mid tick is more than one tick spacing
    from its own trailing mean.
    """
    trailing_window = f"{_POOL_TIME_WINDOW} RANGE BETWEEN {history_hours * SECONDS_PER_HOUR} PRECEDING AND 1 PRECEDING"
    signal = f"""CASE
        WHEN history_count < {MIN_HISTORY} THEN NULL
        WHEN yield_per_dollar > trailing_yield AND abs(mid_tick - trailing_tick) > tick_spacing THEN 'wide'
        ELSE 'narrow' END"""
    return (
        _with_epoch_seconds(series)
        .withColumns(column_exprs(mid_tick="(low_tick + top_tick) / 2"))
        .withColumns(
            column_exprs(
                history_count=f"count(*) OVER ({trailing_window})",
                trailing_yield=bounded_mean("yield_per_dollar", trailing_window),
                trailing_tick=f"avg(mid_tick) OVER ({trailing_window})",
            )
        )
        .withColumns(column_exprs(quote_signal=signal))
    )


def _read_signals(spark: SparkSession, source: Source) -> DataFrame:
    return with_momentum_signals(
        filter_finite_yields(read_buckets(spark, source, "tick_spacing"))
    )


@job
def yield_momentum_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 'wide' or 'narrow' quote signal for each half-hour bucket from the preceding 24 hours.

    The signal is 'wide' when the yield is above its trailing mean and the price has moved away from its own, and
    null when there is too little history. It has no look-ahead bias.
    """
    feature_columns = (
        "yield_per_dollar",
        "mid_tick",
        "history_count",
        "trailing_yield",
        "trailing_tick",
    )
    return _read_signals(spark, source).selectExpr(
        "pool", "evt_block_time", *feature_columns, "quote_signal"
    )


def summarize_signal_outcomes(
    signals: DataFrame, outcome_hours: int = OUTCOME_HOURS
) -> DataFrame:
    """Average the forward yield and the largest forward price move (in tick ranges) per pool and signal."""
    forward_window = f"OVER ({_POOL_TIME_WINDOW} RANGE BETWEEN 1 FOLLOWING AND {outcome_hours * SECONDS_PER_HOUR} FOLLOWING)"
    max_move = f"greatest(max(mid_tick) {forward_window} - mid_tick, mid_tick - min(mid_tick) {forward_window}, 0D) / tick_spacing"
    return (
        signals.withColumns(
            column_exprs(
                earned=f"coalesce(sum(yield_per_dollar) {forward_window}, 0D)",
                move=max_move,
            )
        )
        .filter("quote_signal IS NOT NULL")
        .groupBy("pool", "quote_signal")
        .agg(
            *agg_exprs(
                signal_count="count(*)",
                mean_forward_yield="avg(earned)",
                mean_forward_move="avg(move)",
            )
        )
    )


@job
def momentum_signal_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the momentum signal.

    Returns one row per pool and signal, with the mean yield and price movement over the following six hours. If
    the signal is predictive, 'wide' is followed by more movement than 'narrow'.
    """
    return summarize_signal_outcomes(_read_signals(spark, source))


def compute_ewma_yields(series: DataFrame, **half_life_hours: float) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) of each pool's yield for each named half-life.

    Giving later rows larger weights turns the average into a ratio of running sums, but the weights would
    overflow over a long history. They are therefore reset in every epoch, and the sums from earlier epochs are
    rescaled to the current one.
    """
    epoch_length = int(
        min(half_life_hours.values()) * SECONDS_PER_HOUR * _HALF_LIVES_PER_EPOCH
    )
    epoch_window = "PARTITION BY pool, epoch ORDER BY second"
    half_lives, running_sums = {}, {}
    for name, hours in half_life_hours.items():
        half_lives[f"{name}_sum"] = half_lives[f"{name}_weight"] = (
            f"{hours * SECONDS_PER_HOUR}D"
        )
        weight = f"pow(2, (second - epoch) / {hours * SECONDS_PER_HOUR}D)"
        running_sums[f"{name}_sum"] = (
            f"sum(yield_per_dollar * {weight}) OVER ({epoch_window})"
        )
        running_sums[f"{name}_weight"] = f"sum({weight}) OVER ({epoch_window})"

    def sum_across_epochs(column: str) -> str:
        decayed_sum = (
            f"past.{column} * pow(2, (past.epoch - epoch) / {half_lives[column]})"
        )
        return f"aggregate(past_epochs, {column}, (so_far, past) -> so_far + {decayed_sum})"

    epoch_totals = f"if(closes_epoch, struct(epoch, {', '.join(running_sums)}), NULL)"
    preceding_window = f"{_POOL_TIME_WINDOW} {PRECEDING_ROWS_FRAME}"
    ewma_exprs = (
        f"{sum_across_epochs(f'{name}_sum')} / {sum_across_epochs(f'{name}_weight')} AS {name}"
        for name in half_life_hours
    )
    return (
        _with_epoch_seconds(series)
        .withColumns(column_exprs(epoch=f"second - pmod(second, {epoch_length})"))
        .withColumns(
            column_exprs(closes_epoch=f"lead(epoch) OVER ({_POOL_TIME_WINDOW}) > epoch")
        )
        .withColumns(column_exprs(**running_sums))
        .withColumns(
            column_exprs(
                past_epochs=f"collect_list({epoch_totals}) OVER ({preceding_window})"
            )
        )
        .selectExpr("pool", "evt_block_time", "yield_per_dollar", *ewma_exprs)
    )


@job
def decayed_yield_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compute fast and slow EWMAs of each pool's yield, with half-lives of 2 and 24 hours.

    The fast average crossing above the slow one indicates a rising yield. Weights decay with elapsed time, even
    while the pool is idle.
    """
    return compute_ewma_yields(
        filter_finite_yields(read_buckets(spark, source)), **HALF_LIFE_HOURS
    )


def compute_seasonality(series: DataFrame) -> DataFrame:
    """Compute each pool's mean and median yield and fee share by UTC hour, split by weekday and weekend."""
    return (
        series.withColumns(
            column_exprs(
                is_weekend=is_weekend("evt_block_time"),
                hour_of_day=hour_of_day("evt_block_time"),
            )
        )
        .repartition("pool")
        .groupBy("pool", "is_weekend", "hour_of_day")
        .agg(
            *agg_exprs(
                bucket_count="count(*)",
                mean_yield="avg(yield_per_dollar)",
                median_yield="median(yield_per_dollar)",
                fee_share="try_divide(sum(fee_usd), sum(sum(fee_usd)) OVER (PARTITION BY pool))",
            )
        )
    )


@job
def yield_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each pool's intraday seasonality, to help decide when to provide liquidity.

    Returns one row per pool, UTC hour and weekend flag, with the mean and median yield and the share of fees.
    """
    return compute_seasonality(filter_finite_yields(read_buckets(spark, source)))


def find_yield_spikes(series: DataFrame, min_score: float = SPIKE_SCORE) -> DataFrame:
    """Return buckets whose yield is more than ``min_score`` median absolute deviations above the pool's median."""
    pool_window = "OVER (PARTITION BY pool)"
    return (
        series.selectExpr(
            "pool", "evt_block_time", "fee_usd", "reserves_usd", "yield_per_dollar"
        )
        .withColumns(
            column_exprs(
                bucket_count=f"count(*) {pool_window}",
                median_yield=f"median(yield_per_dollar) {pool_window}",
            )
        )
        .filter(f"bucket_count >= {SPIKE_MIN_BUCKETS}")
        .withColumns(
            column_exprs(
                median_deviation=f"median(abs(yield_per_dollar - median_yield)) {pool_window}"
            )
        )
        .withColumns(
            column_exprs(
                score="try_divide(yield_per_dollar - median_yield, median_deviation)"
            )
        )
        .filter(f"score > {min_score}")
        .drop("bucket_count")
    )


@job
def yield_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect outlier half-hour buckets that should be reviewed before relying on a pool's mean yield.

    Scores use medians so that the spikes do not skew the baseline. Pools with too few buckets or a median absolute
    deviation of zero are skipped.
    """
    return find_yield_spikes(filter_finite_yields(read_buckets(spark, source)))
