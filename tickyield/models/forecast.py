"""Forecast the yield of a pool's next traded half hour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyield.functions.clock import SECONDS_PER_HALF_HOUR
from tickyield.functions.sql import clamp, column_exprs
from tickyield.models.linear import DEFAULT_CUTOFF, calendar_features, fit_linear
from tickyield.operators.buckets import bucket_metrics, filter_finite_yields
from tickyield.plans.core import read_valued_swaps
from tickyield.registry import job
from tickyield.sources.tables import Source
from tickyield.workspace import materialize_observing

_POOL_TIME_WINDOW = "PARTITION BY pool ORDER BY evt_block_time"


def _trailing_mean(expr: str, lookback: int | str = "UNBOUNDED") -> str:
    return f"avg({expr}) OVER ({_POOL_TIME_WINDOW} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"


def _trailing_mean_deviation(expr: str, lookback: int) -> str:
    return f"{_trailing_mean(expr, lookback)} - {_trailing_mean(expr)}"


_CALENDAR_FEATURES = calendar_features("evt_block_time")

# Features use only earlier buckets, the start time and the fee tier. Yield is fees divided by reserves; fees
# are noisy while reserves are persistent, so the two are tracked separately.
FEATURES = {
    "usual_level": _trailing_mean("level"),
    **{
        f"level_last_{lookback}": _trailing_mean_deviation("level", lookback)
        for lookback in (1, 4, 16, 48)
    },
    **{
        f"depth_last_{lookback}": _trailing_mean_deviation("depth", lookback)
        for lookback in (1, 4, 16)
    },
    "usual_crowd": _trailing_mean("crowd"),
    "crowd_last_4": _trailing_mean_deviation("crowd", 4),
    "pause": f"ln((unix_seconds(evt_block_time) - unix_seconds(lag(evt_block_time) OVER ({_POOL_TIME_WINDOW}))) / {SECONDS_PER_HALF_HOUR})",
    "fee_tier": "ln(greatest(fee, 1))",
    "newness": f"1 / row_number() OVER ({_POOL_TIME_WINDOW})",
    "level_while_new": f"{_trailing_mean('level')} / row_number() OVER ({_POOL_TIME_WINDOW})",
    **_CALENDAR_FEATURES,
    **{
        f"crowd_{name}": f"{_trailing_mean('crowd')} * {sql}"
        for name, sql in _CALENDAR_FEATURES.items()
    },
}


def forecast_yields(buckets: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on buckets before the cutoff and predict the log yield of the rest. Requires the ``fee`` tier column.

    The model predicts the residual from the pool's historical mean log yield; without training data, that mean
    is the forecast. Log yield and log reserves are clipped so that one outlier cannot distort a pool's history.
    """
    log_columns = column_exprs(
        log_yield="ln(yield_per_dollar)",
        level=clamp("log_yield", "-25D", "5D"),
        depth=clamp("ln(abs(reserves_usd))", "-10D", "25D"),
        crowd="ln(swap_count)",
    )
    examples, stats = materialize_observing(
        buckets.filter("yield_per_dollar > 0")
        .withColumns(log_columns)
        .withColumns(
            column_exprs(
                previous_log_yield=f"lag(log_yield) OVER ({_POOL_TIME_WINDOW})",
                **FEATURES,
            )
        )
        .filter("previous_log_yield IS NOT NULL")
        .selectExpr(
            "pool",
            "evt_block_time",
            "log_yield",
            "previous_log_yield",
            "level",
            *FEATURES,
        )
        .withColumn("training", col("evt_block_time") < cutoff),
        training="count_if(training)",
    )
    residual = "0"
    if stats["training"]:
        residual = fit_linear(
            examples.filter("training"), list(FEATURES), "level - usual_level"
        )
    prediction = f"usual_level + {residual} AS predicted_log_yield"
    test_df = examples.filter("NOT training")
    return test_df.selectExpr(
        "pool", "evt_block_time", "log_yield", "previous_log_yield", prediction
    )


@job
def yield_forecast(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each pool's next yield with a ridge regression on its recent history.

    The model is trained on data before the cutoff. Returns one row per later bucket with its actual, previous and
    predicted log yield, so the output also serves as a backtest.
    """
    return forecast_yields(
        filter_finite_yields(
            bucket_metrics(read_valued_swaps(spark, source), keep=["fee"])
        ),
        cutoff,
    )
