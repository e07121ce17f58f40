"""Test that approximate aggregates and samples stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

from tests.tables import (
    timestamp_at,
    create_df,
    collect_sorted_rows,
    swap,
    write_source_tables,
)
from tickyield.plans.core import read_valued_swaps
from tickyield.plans.summaries import (
    approx_distinct_senders,
    approx_yield_quantiles,
    sample_swaps,
    swap_scatter_sample,
    estimate_yield_quantiles,
)


def assert_quantiles_within_tolerance(estimates_df, metrics_df) -> None:
    yields_by_pool = defaultdict(list)
    for address, value in collect_sorted_rows(
        metrics_df.where("yield_per_dollar IS NOT NULL"), "pool", "yield_per_dollar"
    ):
        yields_by_pool[address].append(value)
    rows = collect_sorted_rows(estimates_df, *estimates_df.columns)
    assert [row[:2] for row in rows] == [
        (address, len(values)) for address, values in yields_by_pool.items()
    ]
    for address, count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count + 1)
            assert (
                yields_by_pool[address][max(min_rank, 1) - 1]
                <= estimate
                <= yields_by_pool[address][min(max_rank, count) - 1]
            )


def test_quantiles_within_tolerance_for_edge_case_swaps(spark, odd_market):
    assert_quantiles_within_tolerance(
        approx_yield_quantiles(spark, odd_market), read_valued_swaps(spark, odd_market)
    )


def test_quantiles_within_tolerance_for_large_pool(spark):
    metrics_df = spark.range(0, 120_000, 1, 5).selectExpr(
        "'a' AS pool", "exp(randn(1) * 9) AS yield_per_dollar"
    )
    assert_quantiles_within_tolerance(estimate_yield_quantiles(metrics_df), metrics_df)


def test_distinct_senders_by_day_and_week(spark, tmp_path):
    rng = Random(1)
    senders_by_day = {
        0: [None],
        1: ["0xAB", "0xab", None, ""],
        7: ["0xab"],
        9: ["0xcd"],
        10: [None],
    }
    senders_by_day |= {
        day: [hex(rng.randrange(30_000)) for _ in range(20_000)] for day in (2, 3)
    }
    swaps = [
        swap(0, timestamp_at(days=day), "0xF9", sender=sender)
        for day in senders_by_day
        for sender in senders_by_day[day]
    ]
    estimates_df = approx_distinct_senders(
        spark, write_source_tables(tmp_path, swaps=swaps), str(tmp_path / "sketches")
    )

    assert estimates_df.count() == len(senders_by_day)
    for date, swap_count, *sender_counts in collect_sorted_rows(
        estimates_df, "event_day", "swap_count", "day_senders", "week_senders"
    ):
        day = (date - timestamp_at().date()) // timedelta(days=1)
        assert swap_count == len(senders_by_day[day])
        for estimate, window_days in zip(sender_counts, (1, 7)):
            exact_count = len(
                {
                    s.lower()
                    for lag in range(window_days)
                    for s in senders_by_day.get(day - lag, [])
                    if s is not None
                }
            )
            assert abs(estimate - exact_count) <= 0.03 * exact_count
    assert (
        max(
            map(
                len,
                collect_sorted_rows(
                    spark.read.parquet(str(tmp_path / "sketches")), "senders"
                ),
            )
        )
        < 17_000
    )


def test_sample_is_unbiased_within_each_pool(spark, medium_market):
    priced_df = read_valued_swaps(spark, medium_market).where("fee_usd IS NOT NULL")
    population_pdf = (
        priced_df.select("evt_seq", "pool", "evt_block_time", "fee_usd")
        .distinct()
        .toArrow()
        .to_pandas()
    )
    sample_pdf = swap_scatter_sample(spark, medium_market).toArrow().to_pandas()
    assert (
        len(sample_pdf.merge(population_pdf))
        == len(sample_pdf)
        == sample_pdf.evt_seq.nunique()
    )
    for address, pool_swaps in population_pdf.groupby("pool"):
        pool_sample = sample_pdf[sample_pdf.pool == address]
        assert len(pool_sample) == min(len(pool_swaps), 200) and math.isclose(
            pool_sample.sample_weight.sum(), len(pool_swaps)
        )
        for sort_column in (
            ("evt_block_time", "fee_usd") if len(pool_swaps) > 200 else ()
        ):
            lower_half = pool_swaps.sort_values([sort_column, "evt_seq"]).evt_seq.head(
                len(pool_swaps) // 2
            )
            assert 0.35 < pool_sample.evt_seq.isin(lower_half).mean() < 0.65


def test_sample_ignores_row_order_and_duplicates(spark):
    rows = [
        ("a", timestamp_at(seq), seq, None if seq < 9 else 1.0) for seq in range(100)
    ]
    schema = "pool string, evt_block_time timestamp, evt_seq bigint, fee_usd double"
    sampled_rows = collect_sorted_rows(
        sample_swaps(create_df(spark, schema, rows), size=7), "evt_seq", "sample_weight"
    )
    assert len(sampled_rows) == 7 and all(
        seq >= 9 and weight == 13 for seq, weight in sampled_rows
    )
    shuffled_df = create_df(spark, schema, rows[::-1] + rows[:50]).repartition(5)
    assert (
        collect_sorted_rows(
            sample_swaps(shuffled_df, size=7), "evt_seq", "sample_weight"
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            sample_swaps(shuffled_df, size=7, seed=1), "evt_seq", "sample_weight"
        )
        != sampled_rows
    )
