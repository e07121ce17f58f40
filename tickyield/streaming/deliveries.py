"""Deduplicate swaps across micro-batches, no matter how late or out of order they arrive.

The IDs accepted by each micro-batch are written to storage instead of streaming state, so they never expire and
no rows are dropped by a watermark. A duplicate has the same ingestion time as its original. Each batch records
which five-minute ingestion periods its swaps fall in. A later batch reads IDs only from batches that share a
period with it, and only within its own min/max ID range.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tickyield.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, period_index
from tickyield.functions.sql import agg_exprs
from tickyield.operators.repeats import split_duplicate_candidates
from tickyield.sources import files
from tickyield.sources.store import create_empty_df, write_table

PERIOD_SECONDS = 5 * SECONDS_PER_MINUTE

_PERIOD = f"coalesce({period_index('ingested_at', PERIOD_SECONDS)}, 0)"


def first_deliveries(swaps: DataFrame, state_dir: str, batch: str) -> DataFrame:
    """Deduplicate a batch and drop swaps seen in earlier batches. Batch names must sort in processing order.

    Retrying the latest batch returns the same rows. Swaps without duplicates are neither shuffled nor materialized;
    they are re-read from ``swaps`` on every action, so the batch should be cached.
    """
    spark, overlapping_batches = swaps.sparkSession, set()
    id_ranges = (
        swaps.groupBy(expr(_PERIOD)).agg(F.min("evt_seq"), F.max("evt_seq")).collect()
    )
    id_bounds = [
        bound for _, *id_range in id_ranges for bound in id_range if bound is not None
    ]
    for day, period_mask in _period_bitmasks_by_day(
        period for period, *_ in id_ranges
    ).items():
        markers = (
            name.split("_")
            for name in files.list_names(spark, f"{state_dir}/periods/{day}")
        )
        overlapping_batches |= {
            other
            for other, other_mask in markers
            if other < batch and int(other_mask, 16) & period_mask
        }
    seen_ids = create_empty_df(spark, {"evt_seq": "bigint"})
    if overlapping_batches and id_bounds:
        seen_ids = spark.read.schema("evt_seq bigint").parquet(
            *(f"{state_dir}/ids/{other}" for other in sorted(overlapping_batches))
        )
        seen_ids = seen_ids.filter(
            col("evt_seq").between(min(id_bounds), max(id_bounds))
        )
    unique_swaps, duplicate_candidates = split_duplicate_candidates(
        swaps, f"{state_dir}/repeated", seen_ids
    )
    new_swaps = unique_swaps.unionByName(
        write_table(duplicate_candidates.distinct(), f"{state_dir}/newest")
    )
    observation = Observation()
    write_table(
        new_swaps.observe(
            observation, *agg_exprs(periods=f"collect_set({_PERIOD})")
        ).select("evt_seq"),
        f"{state_dir}/ids/{batch}",
    )
    for day, period_mask in _period_bitmasks_by_day(observation.get["periods"]).items():
        files.create_marker(spark, f"{state_dir}/periods/{day}/{batch}_{period_mask:x}")
    return new_swaps


def _period_bitmasks_by_day(periods: Iterable[int]) -> dict[int, int]:
    """Group period indexes by epoch day, returning a bitmask per day with one bit set for each period."""
    bitmasks: dict[int, int] = {}
    for period in periods:
        day, period_of_day = divmod(period, SECONDS_PER_DAY // PERIOD_SECONDS)
        bitmasks[day] = bitmasks.get(day, 0) | 1 << period_of_day
    return bitmasks
