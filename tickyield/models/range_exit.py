"""Predict whether the price will exit its surrounding band within the lookahead window."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickyield.functions.clock import SECONDS_PER_HALF_HOUR, period_index
from tickyield.functions.pool_math import low_tick
from tickyield.functions.sql import column_exprs
from tickyield.models.linear import DEFAULT_CUTOFF, calendar_features, fit_linear
from tickyield.operators.ticks import aggregate_half_hour_ranges, horizon
from tickyield.plans.rebalancing import BAND_REACH
from tickyield.registry import job
from tickyield.sources.tables import Source, read_tables
from tickyield.workspace import materialize_observing

LOOKAHEAD_HALF_HOURS = 4

# Cap on a price move, in ranges. Larger moves add no predictive signal and may come from a bad tick.
_MAX_MOVE = 30


def _range_window(start: str, end: str) -> str:
    return f"OVER (PARTITION BY pool ORDER BY step RANGE BETWEEN {start} AND {end})"


def _log_rolling_sum(expr: str, half_hours: int) -> str:
    return f"ln(0.1 + sum({expr}) {_range_window(f'{half_hours - 1} PRECEDING', 'CURRENT ROW')})"


def _log_expanding_mean(expr: str) -> str:
    expanding_window = _range_window("UNBOUNDED PRECEDING", "CURRENT ROW")
    return f"ln((0.1 + sum({expr}) {expanding_window}) / (step - min(step) {expanding_window} + 24))"


def _exit_log_odds(start: str) -> str:
    """Return the log odds of an exit over earlier half hours whose label is known by the end of the current one."""
    history_window = _range_window(start, f"{LOOKAHEAD_HALF_HOURS} PRECEDING")
    return f"ln((count_if(exited) {history_window} + 0.5) / (count_if(NOT exited) {history_window} + 2))"


FEATURES = {
    "usual_exits": _exit_log_odds("UNBOUNDED PRECEDING"),
    "exits_last_day": _exit_log_odds("48 PRECEDING"),
    "usual_variance": _log_expanding_mean("move * move"),
    **{
        f"variance_last_{lookback}": _log_rolling_sum("move * move", lookback)
        for lookback in (1, 4, 12, 48)
    },
    "usual_swaps": _log_expanding_mean("swap_count"),
    **{
        f"swaps_last_{lookback}": _log_rolling_sum("swap_count", lookback)
        for lookback in (1, 12)
    },
    "usual_presence": _log_expanding_mean("1"),
    "spacing": "ln(tick_spacing)",
    **calendar_features("window_start"),
}


def label_half_hours(buckets: DataFrame) -> DataFrame:
    """Add each traded half hour's ``move``, in ranges, and whether the price subsequently ``exited`` the band."""
    lookahead_window = _range_window("1 FOLLOWING", f"{LOOKAHEAD_HALF_HOURS} FOLLOWING")
    max_deviation = f"greatest(max(highest) {lookahead_window} - low_tick, low_tick - min(lowest) {lookahead_window}, 0)"
    prev_low_tick = "lag(low_tick) OVER (PARTITION BY pool ORDER BY step)"
    span = f"(greatest(highest, {prev_low_tick}) - least(lowest, {prev_low_tick})) / tick_spacing"
    bucket_columns = column_exprs(
        window_start="evt_block_time",
        step=period_index("evt_block_time", SECONDS_PER_HALF_HOUR),
        lowest=low_tick("min_tick"),
        highest=low_tick("max_tick"),
    )
    outcome_columns = column_exprs(
        exited=f"{max_deviation} > {BAND_REACH} * tick_spacing",
        move=f"least({span}, {_MAX_MOVE})",
    )
    return buckets.withColumns(bucket_columns).withColumns(outcome_columns)


def predict_exits(
    buckets: DataFrame, end_time: Column, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on labels known by the cutoff; score later half hours with labels known by ``end_time``.

    If the training set is empty or has only one class, every half hour gets the smoothed training exit rate.
    """
    label_time = F.expr(
        f"timestamp_seconds((step + {LOOKAHEAD_HALF_HOURS + 1}) * {SECONDS_PER_HALF_HOUR})"
    )
    examples, stats = materialize_observing(
        label_half_hours(buckets)
        .withColumns(
            {
                **column_exprs(**FEATURES),
                "settled_at": label_time,
                "training": label_time <= cutoff,
            }
        )
        .selectExpr(
            "pool", "window_start", "exited", "settled_at", "training", *FEATURES
        ),
        training="count_if(training)",
        exits="count_if(training AND exited)",
    )
    probability = f"{stats['exits'] + 1} / {stats['training'] + 2}"
    if 0 < stats["exits"] < stats["training"]:
        probability = f"1 / (1 + exp(-{fit_linear(examples.filter('training'), list(FEATURES), 'exited', 'binomial')}))"
    test_df = examples.filter(
        (col("window_start") >= cutoff) & (col("settled_at") <= end_time)
    )
    return test_df.selectExpr(
        "pool", "window_start", "exited", f"{probability} AS exit_probability"
    )


@job
def range_exit_classifier(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict whether the price is about to exit a five-range band.

    The model is trained on data before the cutoff. Returns one row per pool and later half hour with the predicted
    probability of an exit within two hours, and the actual outcome.
    """
    swaps, pools = read_tables(spark, source, "swaps", "pools")
    return predict_exits(
        aggregate_half_hour_ranges(swaps, pools), horizon(swaps), cutoff
    )
