"""Split a table by time into loads, delivery batches and date ranges."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickyield.functions.clock import start_of_day
from tickyield.functions.sql import column_exprs


def filter_by_date_range(
    df: DataFrame, timestamp_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return rows whose ``timestamp_col`` is in the inclusive UTC date range. The filter is pushed down to the scan."""
    start = start_of_day(start_date)
    end = start_of_day(end_date + timedelta(days=1))
    return df.filter((col(timestamp_col) >= start) & (col(timestamp_col) < end))


def with_delivery_index(
    df: DataFrame, arrival_time: str, num_batches: int
) -> DataFrame:
    """Add ``delivery``: a zero-based batch index from splitting arrival times into ``num_batches`` equal intervals."""
    epoch_seconds = f"unix_seconds({arrival_time})"
    time_span = df.selectExpr(
        f"struct(min({epoch_seconds}) AS start, max({epoch_seconds}) - min({epoch_seconds}) + 1 AS length)"
    )
    batch_index = f"({epoch_seconds} - _span.start) * {num_batches} div _span.length"
    return (
        df.withColumn("_span", time_span.scalar())
        .withColumns(column_exprs(delivery=batch_index))
        .drop("_span")
    )
