"""Range partitioning into slices of roughly equal size, so that no group has to be sorted in one task.

Boundaries are sampled from the data, so they handle skew towards a single pool, minute or block.
They affect only how work is distributed; no result depends on them.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickyield.session import get_shuffle_partitions

SLICES_PER_TASK = 16
MAX_SLICES = 65_536


@dataclass(frozen=True)
class Slices:
    """Sorted range boundaries (``cuts``) for a sort ``order``, which maps numeric expressions to their types."""

    order: dict[str, str]
    cuts: list[tuple]

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``slice``, the number of boundaries at or before the row's sort key.

        The binary search is unrolled so that it runs in generated code. Each step embeds only the
        boundaries that it may compare against.
        """
        names = [f"key{index}" for index in range(len(self.order))]
        sort_key = ", ".join(f"{sql} AS {name}" for name, sql in zip(names, self.order))
        fields = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(names, self.order.values())
        )
        steps = {"_key": f"struct({sort_key})"}
        position = "0"
        for power in reversed(range(len(self.cuts).bit_length())):
            pivots_json = json.dumps(
                [
                    dict(zip(names, pivot))
                    for pivot in self.cuts[2**power - 1 :: 2 ** (power + 1)]
                ]
            )
            at_or_after_pivot = f"get(from_json('{pivots_json}', 'array<struct<{fields}>>'), {position}) <= _key"
            steps[f"_found{power}"], position = (
                f"2 * {position} + if({at_or_after_pivot}, 1, 0)",
                f"_found{power}",
            )
        step_exprs = (f"{sql} AS {name}" for name, sql in steps.items())
        return df.selectExpr("*", *step_exprs, f"{position} AS slice").drop(*steps)


def compute_slices(df: DataFrame, *order_by: str) -> Slices:
    """Compute slices over non-null numeric sort expressions, several per shuffle partition.

    Keys are hashed into one bin per boundary, and the key with the lowest hash in each bin becomes a boundary.
    This gives a uniform sample in a single pass, with a size that depends on the cluster rather than the data.
    """
    hash_expr = f"xxhash64({', '.join(order_by)})"
    num_bins = (
        min(SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES) - 1
    )
    sample_exprs = (expr(f"min_by({sql}, {hash_expr})") for sql in order_by)
    sample_df = (
        df.groupBy(expr(f"pmod({hash_expr}, {num_bins}) AS bin"))
        .agg(*sample_exprs)
        .drop("bin")
    )
    return Slices(
        {sql: dtype for sql, (_, dtype) in zip(order_by, sample_df.dtypes)},
        sorted(map(tuple, sample_df.collect())),
    )


def compute_swap_slices(swaps: DataFrame, *tie_breakers: str) -> Slices:
    """Compute slices over each ``pool``'s swaps in chain order. Busy pools span many slices; most others aren't split.

    Slices computed before a join or filter work just as well afterwards, and are cheaper to compute.
    """
    return compute_slices(
        swaps, "xxhash64(pool)", "unix_micros(evt_block_time)", "evt_seq", *tie_breakers
    )
