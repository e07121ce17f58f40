"""Compare the skew-safe operators with simple single-machine reference implementations."""

import heapq
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby, pairwise
from random import Random

import pytest
from pytest import approx

from tests.tables import timestamp_at, create_df, collect_sorted_rows
from tickyield.functions import numbers
from tickyield.functions.pool_math import low_tick
from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.components import connected_components
from tickyield.operators.intervals import UNBOUNDED, aggregate_in_boxes, sum_over_ranges
from tickyield.operators.ordering import (
    find_runs,
    with_adjacent_events,
    with_tick_as_of,
)
from tickyield.operators.ranking import exact_median, with_mean_rank
from tickyield.operators.routes import find_best_routes
from tickyield.operators.slicing import compute_swap_slices
from tickyield.plans.ranges import allocate_budget, filter_above_average
from tickyield.plans.rebalancing import simulate_recentering
from tickyield.plans.trends import compute_ewma_yields
from tickyield.session import session_setting

EVENT_SCHEMA = "pool string, evt_block_time timestamp, evt_seq bigint, tick int"


def generate_events(seed: int) -> list[tuple]:
    """Generate swaps in chain order, with many duplicate timestamps and runs of unchanged ticks."""
    rng = Random(seed)
    ids = rng.sample(range(-500, 500), 400)
    keys = sorted(
        (rng.choice("aaab"), timestamp_at(rng.randrange(60)), seq) for seq in ids
    )
    tick, events = 0, []
    for key in keys:
        tick += rng.choice([0, 0, 0, 5, -5, 20, -20])
        events.append((*key, tick))
    return [*events, ("c", timestamp_at(), 0, 7)]


@pytest.fixture(params=["one slice", "a slice per swap", "sampled slices"])
def history(request, spark):
    events = generate_events(1)
    df = create_df(spark, EVENT_SCHEMA, events)
    sampled_slices = compute_swap_slices(df)
    per_swap_boundaries = sorted(
        map(tuple, df.selectExpr(*sampled_slices.order).collect())
    )
    boundaries = {
        "one slice": [],
        "a slice per swap": per_swap_boundaries,
        "sampled slices": sampled_slices.cuts,
    }
    return events, df, replace(sampled_slices, cuts=boundaries[request.param])


def by_pool(events: list[tuple]) -> list[list[tuple]]:
    return [list(series) for _, series in groupby(events, key=lambda event: event[0])]


def test_adjacent_events(history):
    events, df, slices = history
    expected = []
    for series in by_pool(events):
        ids = [None, *(event[2] for event in series), None]
        expected += [
            (*event[:3], ids[index], ids[index + 2])
            for index, event in enumerate(series)
        ]
    actual = with_adjacent_events(df, slices, "evt_seq").withColumns(
        column_exprs(a="previous.evt_seq", b="next.evt_seq")
    )
    assert (
        collect_sorted_rows(actual, "pool", "evt_block_time", "evt_seq", "a", "b")
        == expected
    )


def test_find_runs(history):
    events, df, slices = history
    expected = []
    for series in by_pool(events):
        runs = [list(run) for _, run in groupby(series, key=lambda event: event[3])]
        for run_no, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            expected.append(
                (run[0][0], run_no, run[0][2], len(run), next_run and next_run[0][3])
            )
    actual = find_runs(df, slices, "tick", swap_count="1").withColumns(
        column_exprs(after="next.tick")
    )
    assert (
        collect_sorted_rows(actual, "pool", "run_no", "evt_seq", "swap_count", "after")
        == expected
    )


def test_tick_as_of(spark, history):
    events, df, slices = history
    sparse_events = [event for event in events if event[2] > 440]
    probes = [
        (pool, timestamp_at(step / 2), seq)
        for pool in "abz"
        for step in range(-2, 130)
        for seq in (-900, 900)
    ]
    prior_ticks = [
        [event[3] for event in sparse_events if event[0] == pool and event[1] <= time]
        for pool, time, _ in probes
    ]
    probes_df = create_df(
        spark, "pool string, evt_block_time timestamp, evt_seq bigint", probes
    )
    actual = collect_sorted_rows(
        with_tick_as_of(probes_df, df.filter("evt_seq > 440"), slices),
        *probes_df.columns,
        "tick",
    )
    assert actual == [
        (*probe, ticks[-1] if ticks else None)
        for probe, ticks in zip(probes, prior_ticks)
    ]


@pytest.mark.parametrize("reach", [1, 2])
def test_band_recentering(spark, history, reach):
    events, df, slices = history
    expected = []
    for pool, time, seq, tick in events:
        if (
            expected
            and expected[-1][0] == pool
            and 0 <= tick - expected[-1][3] < (2 * reach + 1) * 10
        ):
            expected[-1][4] += 1
        else:
            expected.append(
                [pool, time, seq, ((tick - (tick < 0)) // 10 - reach) * 10, 1]
            )
    swaps_with_ranges = df.withColumns(
        column_exprs(tick_spacing="10", low_tick=low_tick(spacing="10"))
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        bands = simulate_recentering(swaps_with_ranges, slices, reach)
        actual = collect_sorted_rows(
            bands, "pool", "evt_block_time", "evt_seq", "band_low", "swap_count"
        )
    assert actual == list(map(tuple, expected))


def test_slices_split_skewed_block_within_one_pool(spark):
    skewed_df = spark.range(30_000).withColumns(
        column_exprs(
            pool="'a'",
            evt_block_time="timestamp_seconds(least(id, 10000))",
            evt_seq="id",
        )
    )
    sizes = compute_swap_slices(skewed_df).number(skewed_df).groupBy("slice").count()
    assert max(collect_sorted_rows(sizes, "count")) < 30_000 / 7


def test_ranks_and_medians(spark):
    rng = Random(2)
    sizes = (1, 2, 7, 300)
    groups = {
        size: [rng.choice([0.0, -1.5, rng.lognormvariate(0, 20)]) for _ in range(size)]
        for size in sizes
    }
    df = create_df(
        spark,
        "size int, value double",
        [(size, value) for size in groups for value in groups[size]],
    )
    medians = [
        (size, approx(statistics.median(values), rel=1e-12, abs=0))
        for size, values in groups.items()
    ]
    assert (
        collect_sorted_rows(exact_median(df, ["size"], "value"), "size", "median")
        == medians
    )
    assert collect_sorted_rows(
        with_mean_rank(df, ["size"], "value"), "size", "value", "mean_rank"
    ) == [
        (size, value, sorted(values).index(value) + (values.count(value) + 1) / 2)
        for size, values in groups.items()
        for value in sorted(values)
    ]


def test_sum_over_ranges_preserves_precision_across_magnitudes(spark):
    rng = Random(3)
    intervals = [
        (start, start + rng.randrange(-2, 70), 1e-9)
        for start in rng.choices(range(-80, 80), k=200)
    ]
    intervals += [(-3, 5, 1e30), (-1_024, 1_024, 1e-12)]
    expected = Counter()
    for start, stop, share in intervals:
        expected.update(dict.fromkeys(range(start, stop), share))
    actual = sum_over_ranges(
        create_df(spark, "start bigint, stop bigint, share double", intervals),
        [],
        ["share"],
    )
    assert dict(collect_sorted_rows(actual, "range_no", "share")) == approx(
        expected, rel=1e-12, abs=0
    )


@pytest.mark.parametrize("few_boxes", [0, 100, 1_000])
def test_aggregate_in_boxes_with_and_without_grid(spark, few_boxes):
    rng = Random(4)

    def sample_near_cell_boundary(bits: list[int]) -> int:
        return sum(rng.randrange(-2, 3) << bit for bit in bits if rng.random() < 0.6)

    def sample_point() -> tuple[int, int]:
        return sample_near_cell_boundary(
            [0, 26, 32, 38, 45]
        ), sample_near_cell_boundary([0, 6, 13, 18])

    points = [
        (rng.choice("aab"), *sample_point(), rng.lognormvariate(0, 25), 1)
        for _ in range(1_500)
    ]
    boxes = [
        (0, "a", -UNBOUNDED, UNBOUNDED, -UNBOUNDED, UNBOUNDED),
        (1, "a", 5, -5, -99, 99),
        (2, "z", 0, 9, 0, 9),
    ]
    for box_id in range(3, 250):
        times, ticks = zip(sample_point(), sample_point())
        boxes.append((box_id, rng.choice("aab"), *sorted(times), *sorted(ticks)))
    expected = []
    for box_id, pool, micros_from, micros_to, tick_from, tick_to in boxes:
        weights = [
            p[3]
            for p in points
            if p[0] == pool
            and micros_from <= p[1] < micros_to
            and tick_from <= p[2] < tick_to
        ]
        expected += [
            (box_id, len(weights), approx(sum(weights), rel=1e-12, abs=0))
        ] * bool(weights)
    bounds_schema = (
        "micros_from bigint, micros_to bigint, tick_from bigint, tick_to bigint"
    )
    actual = aggregate_in_boxes(
        create_df(
            spark, "pool string, micros bigint, tick int, weight double, n int", points
        ),
        create_df(spark, f"id int, pool string, {bounds_schema}", boxes),
        ["id"],
        few_boxes,
        n="sum",
        weight="sum",
    )
    assert collect_sorted_rows(actual, "id", "n", "weight") == expected


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = [f"{node_id:04d}" for node_id in Random(5).sample(range(2_000), 700)]
    chains = [nodes[:600], nodes[600:698]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (node, node) for node in nodes[698:]
    ]
    actual = connected_components(
        create_df(spark, "token0 string, token1 string", edges + edges[:9])
    )
    groups = [*chains, nodes[698:699], nodes[699:]]
    assert dict(collect_sorted_rows(actual, "node", "component")) == {
        node: min(group) for group in groups for node in group
    }


@pytest.mark.parametrize(("plain_passes", "ring_size"), [(99, 8), (0, 150)])
def test_routes_match_dijkstra(spark, plain_passes, ring_size):
    rng = Random(6)
    pools = [
        (rng.randrange(40), rng.randrange(40), rng.choice([0, 1, 1, 5, 30]))
        for _ in range(60)
    ]
    pools += [
        (token0, token1, 1)
        for token0, token1 in pairwise([3, *range(100, 100 + ring_size - 1), 3])
    ]
    pools += [
        (0, 101, 90),
        (100 + ring_size // 2 - 1, 50, 1),
        (50, 51, 1),
        (70, 71, 1),
        *pools[:9],
    ]
    edges, incoming_edges = [], defaultdict(list)
    for pool_id, (token0, token1, cost) in enumerate(pools):
        for node, neighbour in ((token0, token1), (token1, token0)):
            edges.append(
                (
                    str(node),
                    str(neighbour),
                    f"{pool_id:03d}",
                    cost,
                    pool_id % 2,
                    rng.uniform(0.5, 2),
                )
            )
            incoming_edges[str(neighbour)].append(edges[-1])
    expected, queue = {}, [(0, 0, 0, None, 1.0, "0")]
    while queue:
        cost, hops, _, first_pool, rate, node = heapq.heappop(queue)
        expected.setdefault(
            node, (node, cost, hops, first_pool, approx(rate, rel=1e-9, abs=0))
        )
        for neighbour, _, pool, fee, preference, edge_rate in incoming_edges.pop(
            node, []
        ):
            heapq.heappush(
                queue,
                (cost + fee, hops + 1, preference, pool, edge_rate * rate, neighbour),
            )
    actual = find_best_routes(
        create_df(
            spark,
            "token string, neighbour string, pool string, cost bigint, preference bigint, rate double",
            edges,
        ),
        create_df(spark, "token string", [("0",), ("0",), ("unlinked",)]),
        plain_passes=plain_passes,
    )
    assert len(expected) > ring_size
    assert collect_sorted_rows(actual, "token", "cost", "hops", "pool", "rate") == [
        expected[token] for token in sorted(expected)
    ]


def test_big_integer_sums_are_exact(spark):
    rng = Random(7)
    groups = [
        [0],
        [10**18, -1],
        [-(10**36), 1],
        [10**18 - 1, 1],
        [5, -5],
        [-(10**18)],
        [10**90 - 1] * 3,
    ]
    for _ in range(40):
        groups.append(
            [
                rng.choice([1, -1]) * rng.getrandbits(rng.randrange(257))
                for _ in range(9)
            ]
        )
    df = create_df(
        spark,
        "id int, text string",
        [(i, str(value)) for i, group in enumerate(groups) for value in group],
    )
    sums = (
        df.withColumns(column_exprs(digits=numbers.magnitude_digits("text")))
        .groupBy("id")
        .agg(
            *agg_exprs(
                up=numbers.sum_limbs("digits", "NOT startswith(text, '-')"),
                down=numbers.sum_limbs("digits", "startswith(text, '-')"),
            )
        )
    )
    actual = sums.withColumns(
        column_exprs(net=numbers.limb_difference_text("up", "down"))
    )
    assert collect_sorted_rows(actual, "id", "net") == [
        (i, str(sum(group))) for i, group in enumerate(groups)
    ]


def test_ewma_stays_finite_over_decades(spark):
    rng = Random(8)
    hours = sorted(
        {rng.choice([0, 500, 1_000, 300_000]) + rng.randrange(600) for _ in range(150)}
    )
    series = [(hour, rng.lognormvariate(0, 30)) for hour in hours]
    rows = [("a", timestamp_at(60 * hour), value) for hour, value in series]
    actual = compute_ewma_yields(
        create_df(
            spark,
            "pool string, evt_block_time timestamp, yield_per_dollar double",
            rows,
        ),
        mean=2,
    )
    expected = []
    for now, _ in series:
        weights = [
            0.5 ** ((now - hour) / 2) if hour <= now else 0 for hour, _ in series
        ]
        expected.append(
            (
                timestamp_at(60 * now),
                approx(
                    statistics.fmean([v for _, v in series], weights), rel=1e-9, abs=0
                ),
            )
        )
    assert collect_sorted_rows(actual, "evt_block_time", "mean") == expected


def test_equal_yields_are_never_above_their_mean(spark):
    rows = [(str(size), 0.1) for size in range(1, 30) for _ in range(size)]
    assert filter_above_average(
        create_df(spark, "pool string, yield_per_dollar double", rows)
    ).isEmpty()


def test_budget_is_allocated_exactly_with_very_large_reserves(spark):
    ranges = [
        ("a", 0, 400.0, 1e4),
        ("a", 60, 400.0, 1e4),
        ("b", 0, 1e28, 1e30),
        ("c", 0, 1.0, 1e4),
        ("d", 0, 9e9, 5.0),
    ]
    df = create_df(
        spark, "pool string, low_tick int, fee_usd double, reserves_usd double", ranges
    )
    actual = collect_sorted_rows(allocate_budget(df), "pool", "allocation_usd")
    assert actual == [
        ("a", approx(1e4)),
        ("a", approx(1e4)),
        ("b", approx(98e4)),
        ("c", 0),
    ]
