"""Data quality audits for issues that drop swaps or distort yields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickyield.functions import numbers
from tickyield.functions.clock import (
    ARRIVED_IN_TIME,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    event_day,
    micros_between,
    time_bucket,
)
from tickyield.functions.pool_math import FEE_DENOMINATOR, pair_label, exchange_rate
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.operators.buckets import (
    IS_COMPLETE,
    SERIES_KEYS,
    SWAP_AGGREGATES,
    merge_totals,
    with_yield,
)
from tickyield.operators.joins import skewed_join
from tickyield.operators.ordering import deduplicate_events
from tickyield.operators.valuation import (
    SIDES,
    SWAP_POOL,
    join_market,
    normalize_pools,
    normalize_swaps,
    token_lookup,
    with_swap_metrics,
)
from tickyield.plans.core import read_buckets, read_valued_swaps
from tickyield.registry import job
from tickyield.sources.tables import MARKET_TABLES, Source, read_table, read_tables
from tickyield.workspace import materialize

PRICE_JUMP_FACTOR = 10

# Lower and upper bounds for a plausible ratio of traded rate to listed rate.
PLAUSIBLE_RATE_RATIO = (0.8, 1.25)

# A stablecoin is considered depegged if its price deviates from 1 USD by more than this.
PEG_TOLERANCE = 0.02

# SQL condition for each swap status. A swap is assigned the first status that matches.
SWAP_STATUSES = {
    "unknown_pool": "token0 IS NULL",
    "unknown_token": "decimals0 IS NULL OR decimals1 IS NULL",
    "unpriced": "token0_price IS NULL OR token1_price IS NULL",
    "incomplete": "fee_usd IS NULL OR reserves_usd IS NULL",
    "zero_reserves": "reserves_usd = 0",
    "valued": "true",
}


def audit_dimensions(
    pools: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count invalid rows per table, address and problem type."""

    def find_violations(
        df: DataFrame, table_name: str, address_col: str, **checks: str
    ) -> DataFrame:
        cases = ", ".join(
            f"CASE WHEN {condition} THEN '{problem}' END"
            for problem, condition in checks.items()
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"lower({address_col}) AS address",
            f"explode(array({cases})) AS problem",
        ).filter("problem IS NOT NULL")

    def with_listed_flag(df: DataFrame, token_col: str) -> DataFrame:
        listed_tokens = tokens.selectExpr(
            f"lower(contract_address) AS {token_col}", f"true AS {token_col}_listed"
        )
        return skewed_join(df, listed_tokens, [token_col], "left")

    previous_day_window = "PARTITION BY token ORDER BY unix_date(price_day) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    daily_prices = prices.selectExpr(
        "lower(contract_address) AS token",
        "price_day",
        f"CASE WHEN price > 0 AND {numbers.is_finite('price')} THEN price END AS today",
    ).withColumns(column_exprs(yesterday=f"max(today) OVER ({previous_day_window})"))
    pool_violations = find_violations(
        with_listed_flag(with_listed_flag(normalize_pools(pools), "token0"), "token1"),
        "pools",
        "pool",
        bad_fee=f"fee IS NULL OR fee < 0 OR fee >= {FEE_DENOMINATOR}",
        bad_spacing="tick_spacing IS NULL OR tick_spacing < 1",
        unknown_token="token0_listed IS NULL OR token1_listed IS NULL",
    )
    token_violations = find_violations(
        tokens,
        "tokens",
        "contract_address",
        no_decimals="decimals IS NULL",
        no_symbol="coalesce(symbol, '') = ''",
    )
    price_violations = find_violations(
        with_listed_flag(daily_prices, "token"),
        "prices",
        "token",
        unknown_token="token_listed IS NULL",
        bad_price="today IS NULL",
        price_jump=f"today > {PRICE_JUMP_FACTOR} * yesterday OR yesterday > {PRICE_JUMP_FACTOR} * today",
    )
    violations = pool_violations.union(token_violations).union(price_violations)
    return violations.groupBy("table_name", "address", "problem").agg(
        *agg_exprs(row_count="count(*)")
    )


@job
def dimension_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report data quality violations in the pool, token and price tables.

    Checks for invalid fees and tick spacings, unknown tokens, missing decimals and symbols, invalid prices and
    day-over-day price changes of more than 10x. Returns one row per table, address and problem type.
    """
    return audit_dimensions(*read_tables(spark, source, "pools", "tokens", "prices"))


def count_swaps_by_status(
    swaps: DataFrame, pools: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count ingested swaps in each of the ``SWAP_STATUSES`` per pool address, including unknown pools."""
    cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in SWAP_STATUSES.items()
    )
    status_counts = {status: f"count_if(fate = '{status}')" for status in SWAP_STATUSES}
    return (
        with_swap_metrics(join_market(normalize_swaps(swaps), pools, tokens, prices))
        .selectExpr("pool", f"CASE {cases} END AS fate")
        .groupBy("pool")
        .agg(*agg_exprs(swap_count="count(*)", **status_counts))
        .withColumns(column_exprs(valued_share="valued / swap_count"))
    )


@job
def swap_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the share of each pool's swaps covered by the yield metrics.

    Each ingested swap is counted once, either as valued or under the first check it fails. A low
    ``valued_share`` means that the pool's yield is unreliable.
    """
    return count_swaps_by_status(*read_tables(spark, source, *MARKET_TABLES))


def reconcile_fees(swap_metrics: DataFrame) -> DataFrame:
    """Split each pool's daily swap fees into published and dropped totals, and sum the fees from duplicates."""
    event_totals = swap_metrics.groupBy(
        expr(f"{time_bucket()} AS evt_block_time"), *SERIES_KEYS, "evt_seq"
    ).agg(
        *agg_exprs(**SWAP_AGGREGATES, repeated_fee_usd="(count(*) - 1) * max(fee_usd)")
    )
    return (
        with_yield(merge_totals(event_totals, repeated_fee_usd="sum(repeated_fee_usd)"))
        .withColumns(column_exprs(event_day=event_day(), published=IS_COMPLETE))
        .groupBy("pool", "event_day")
        .agg(
            *agg_exprs(
                swap_fee_usd=total("fee_usd"),
                published_fee_usd=total("fee_usd", where="published"),
                dropped_fee_usd=total("fee_usd", where="NOT published"),
                repeated_fee_usd=total("repeated_fee_usd"),
                dropped_buckets="count_if(NOT published)",
            )
        )
    )


@job
def fee_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile swap fees with bucket fees.

    Per pool and day, swap fees equal published plus dropped fees. ``repeated_fee_usd`` is the portion of swap fees
    that comes from duplicate events.
    """
    return reconcile_fees(read_valued_swaps(spark, source))


def measure_lateness(swap_metrics: DataFrame) -> DataFrame:
    """Count the swaps per day that arrived too late for the streaming tables, with the affected buckets and fees."""
    delay_expr = f"{micros_between('evt_block_time', 'ingested_at')} / {SECONDS_PER_HOUR * MICROS_PER_SECOND} AS delay"
    events = deduplicate_events(
        swap_metrics,
        "event_day",
        "fee_usd",
        delay_expr,
        f"NOT {ARRIVED_IN_TIME} AS late",
    )
    bucket_aggs = agg_exprs(
        swap_count="count(*)",
        late_swaps="count_if(late)",
        fees=total("fee_usd"),
        late_fees=total("fee_usd", where="late"),
        delay="max(delay)",
    )
    daily_aggs = agg_exprs(
        swap_count="sum(swap_count)",
        late_swaps="sum(late_swaps)",
        affected_buckets="count_if(late_swaps > 0)",
        late_fee_usd="sum(late_fees)",
        late_fee_share="try_divide(sum(late_fees), sum(fees))",
        longest_delay_hours="max(delay)",
    )
    buckets = events.groupBy("event_day", "pool", expr(time_bucket())).agg(*bucket_aggs)
    return buckets.groupBy("event_day").agg(*daily_aggs)


@job
def late_swap_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report the daily impact of late-arriving swaps on the streaming tables, to identify days to backfill.

    A swap is late if it is ingested more than two hours after its block time. Events are deduplicated.
    """
    return measure_lateness(read_valued_swaps(spark, source))


def find_price_gaps(swap_metrics: DataFrame) -> DataFrame:
    """Find each maximal run of consecutive days on which a token was traded without a price."""
    unpriced_tokens = ", ".join(
        f"if(token{side}_price IS NULL, token{side}, NULL)" for side in SIDES
    )
    unpriced_counts = materialize(
        swap_metrics.filter("token0_price IS NULL OR token1_price IS NULL")
        .selectExpr(
            "pool",
            "event_day",
            f"explode(array_distinct(array({unpriced_tokens}))) AS token",
        )
        .filter("token IS NOT NULL")
        .groupBy("token", "event_day", "pool")
        .agg(*agg_exprs(swap_count="count(*)"))
    )
    gap_ids = (
        unpriced_counts.select("token", "event_day")
        .distinct()
        .withColumns(
            column_exprs(
                gap="unix_date(event_day) - row_number() OVER (PARTITION BY token ORDER BY event_day)"
            )
        )
    )
    gap_aggs = agg_exprs(
        first_day="min(event_day)",
        last_day="max(event_day)",
        day_count="datediff(max(event_day), min(event_day)) + 1",
        swap_count="sum(swap_count)",
        pool_count="count(DISTINCT pool)",
    )
    return (
        skewed_join(unpriced_counts, gap_ids, ["token", "event_day"])
        .groupBy("token", "gap")
        .agg(*gap_aggs)
        .drop("gap")
    )


@job
def price_gap_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Report gaps in the price data and the number of swaps affected.

    Returns one row per token and run of consecutive days on which it traded without a price. The largest gaps
    should be backfilled first.
    """
    return find_price_gaps(read_valued_swaps(spark, source))


def find_label_collisions(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find pools that share a pair label, flagging those whose tokens differ from the label's oldest pool."""
    labeled_pools = normalize_pools(pools, "created_at")
    for side in SIDES:
        labeled_pools = skewed_join(
            labeled_pools, *token_lookup(tokens.filter("symbol IS NOT NULL"), side)
        )
    labeled_pools = labeled_pools.withColumns(column_exprs(pair=pair_label()))
    label_stats = labeled_pools.groupBy("pair").agg(
        *agg_exprs(
            pool_count="count(*)",
            market_count="count(DISTINCT token0, token1)",
            oldest="min(struct(created_at, pool, token0, token1))",
        )
    )
    return (
        skewed_join(labeled_pools, label_stats.filter("pool_count > 1"), ["pair"])
        .withColumns(
            column_exprs(
                oldest_pool="oldest.pool",
                look_alike="token0 <> oldest.token0 OR token1 <> oldest.token1",
            )
        )
        .selectExpr(
            "pool",
            "pair",
            "token0",
            "token1",
            "pool_count",
            "market_count",
            "oldest_pool",
            "look_alike",
        )
    )


@job
def pair_label_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pool whose pair label is not unique.

    Each pool is either a fee tier of the label's oldest market, or a ``look_alike`` with the same symbols but
    different token addresses.
    """
    return find_label_collisions(*read_tables(spark, source, "pools", "tokens"))


def compare_rates(swap_metrics: DataFrame) -> DataFrame:
    """Compare the exchange rate at the median traded tick with the rate implied by USD prices, per pool and day."""
    pricing_columns = ("decimals0", "decimals1", "token0_price", "token1_price")
    priced_swaps = swap_metrics.filter(
        "tick IS NOT NULL AND token0_price > 0 AND token1_price > 0"
    )
    min_ratio, max_ratio = PLAUSIBLE_RATE_RATIO
    # Spark's median keeps one count per distinct value, so memory is bounded by the number of possible ticks.
    return (
        deduplicate_events(priced_swaps, "event_day", "tick", *pricing_columns)
        .groupBy("pool", "event_day", *pricing_columns)
        .agg(*agg_exprs(swap_count="count(*)", median_tick="median(tick)"))
        .withColumns(
            column_exprs(
                traded_rate=exchange_rate("median_tick"),
                listed_rate="token0_price / token1_price",
                rate_ratio="try_divide(traded_rate, listed_rate)",
                suspect=f"rate_ratio < {min_ratio}D OR rate_ratio > {max_ratio}D",
            )
        )
        .drop(*pricing_columns)
    )


@job
def pool_price_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the price table against traded exchange rates.

    Returns one row per pool and day. A row is ``suspect`` if either rate exceeds the other by more than 25%, in
    which case that day's USD metrics are probably wrong.
    """
    return compare_rates(read_valued_swaps(spark, source))


def find_depeg_days(
    prices: DataFrame, stablecoins: DataFrame, buckets: DataFrame, tolerance: float
) -> DataFrame:
    """Find days on which a stablecoin was more than ``tolerance`` from 1 USD, with the affected pools and fees."""
    depegged_prices = (
        prices.filter(f"{numbers.is_finite('price')} AND abs(price - 1) > {tolerance}D")
        .selectExpr(
            "lower(contract_address) AS token", "price_day AS event_day", "price"
        )
        .join(
            stablecoins.selectExpr("lower(contract_address) AS token"),
            "token",
            "left_semi",
        )
    )
    exposure = (
        buckets.groupBy("pool", "token0", "token1", expr(f"{event_day()} AS event_day"))
        .agg(*agg_exprs(fee_usd="sum(fee_usd)"))
        .selectExpr("*", "explode(array_distinct(array(token0, token1))) AS token")
        .groupBy("token", "event_day")
        .agg(*agg_exprs(pool_count="count(*)", fee_usd="sum(fee_usd)"))
    )
    return depegged_prices.join(exposure, ["token", "event_day"], "left").fillna(0)


@job
def stablecoin_depeg_days(
    spark: SparkSession, source: Source, tolerance: float = PEG_TOLERANCE
) -> DataFrame:
    """Report stablecoin depeg days and the pools and fees exposed to them.

    Returns one row per stablecoin and day. Filled and derived prices assume the peg, so are unreliable near these days.
    """
    buckets = read_buckets(spark, source, "token0", "token1")
    return find_depeg_days(
        *read_tables(spark, source, "prices", "stablecoins"), buckets, tolerance
    )


def sum_flows_exactly(swaps: DataFrame) -> DataFrame:
    """Sum each token's inflow and net flow per pool and day, as exact decimal strings in base units."""
    limb_sums = {
        f"{direction}{side}": numbers.sum_limbs(
            f"digits{side}", where=f"{negation} startswith(amount{side}, '-')"
        )
        for side in SIDES
        for direction, negation in (("in", "NOT"), ("out", ""))
    }
    digits = {
        f"digits{side}": numbers.magnitude_digits(f"amount{side}") for side in SIDES
    }
    inflows = {f"inflow{side}": numbers.limbs_to_text(f"in{side}") for side in SIDES}
    net_flows = {
        f"net{side}": numbers.limb_difference_text(f"in{side}", f"out{side}")
        for side in SIDES
    }
    return (
        deduplicate_events(
            swaps.withColumns(column_exprs(pool=SWAP_POOL)), "amount0", "amount1"
        )
        .withColumns(column_exprs(event_day=event_day(), **digits))
        .groupBy("pool", "event_day")
        .agg(*agg_exprs(swap_count="count(*)", **limb_sums))
        .withColumns(column_exprs(**inflows, **net_flows))
        .drop(*limb_sums)
    )


@job
def exact_pool_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact daily token flows in base units, for reconciliation with on-chain balances.

    Sums are returned as strings because doubles cannot represent 256-bit integers exactly. Events are deduplicated,
    unknown pools are included, and malformed amounts are skipped.
    """
    return sum_flows_exactly(read_table(spark, source, "swaps"))
