"""Tracking of a band that is recentred whenever the price leaves it.

The band's position depends on every earlier swap in the pool, but slices can still be processed in parallel. After
a slice's first swap the band must cover that swap, which leaves only a few candidate centres (``lanes``). Each slice
is simulated for every candidate. One pass over a pool's slices then selects the actual candidate (``lane``).

Ranges are indexed in units of tick spacing. A swap's ``cell`` is the range that contains its tick, and its
``home`` is the centre of a band opened at that swap; they differ for negative boundary ticks.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickyield.functions.sql import agg_exprs, column_exprs, earliest, latest
from tickyield.operators.ordering import SLICE_WINDOW
from tickyield.operators.slicing import Slices
from tickyield.schemas import to_ddl
from tickyield.workspace import materialize

# Pickle the two mapInArrow functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_band_centres(
    events: DataFrame, slices: Slices, reach: int, sums: Sequence[str]
) -> DataFrame:
    """Add the band's ``centre`` to each pool's events, for a band that extends ``reach`` ranges to each side.

    Events that cannot open a band are merged into the preceding retained event. That event gets the ``last_tick``
    of the group and, for each non-null column in ``sums``, the total of the merged events as ``later_<name>``.
    """
    slice_keys = ["pool", "slice"]
    sorted_df = (
        slices.number(events)
        .withColumns(
            column_exprs(
                cell="floor(tick / tick_spacing)",
                home="low_tick div tick_spacing",
                first=f"row_number() OVER ({SLICE_WINDOW}) = 1",
            )
        )
        .sortWithinPartitions(*slice_keys, "evt_block_time", "evt_seq")
    )
    input_types = dict(sorted_df.dtypes)
    agg_types = {
        **{f"later_{name}": input_types[name] for name in sums},
        "last_tick": input_types["tick"],
    }
    candidates_schema = to_ddl({**input_types, **agg_types, "lanes": "array<bigint>"})
    candidates_df = materialize(
        sorted_df.mapInArrow(
            partial(_track_candidate_bands, reach=reach, sums=sums), candidates_schema
        )
    )
    selected_df = (
        candidates_df.groupBy(*slice_keys)
        .agg(
            *agg_exprs(
                cell=earliest("cell"), home=earliest("home"), lanes=latest("lanes")
            )
        )
        .withColumns(
            column_exprs(
                first="row_number() OVER (PARTITION BY pool ORDER BY slice) = 1"
            )
        )
        .sortWithinPartitions(*slice_keys)
        .mapInArrow(
            partial(_select_candidate_bands, reach=reach),
            "pool string, slice int, lane int",
        )
    )
    return candidates_df.join(selected_df, slice_keys).selectExpr(
        *events.columns, *agg_types, "lanes[lane] AS centre"
    )


def _iter_events(batch: pa.RecordBatch) -> Iterator[tuple[bool, int, int]]:
    return zip(
        *(
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("first", "cell", "home")
        )
    )


def _track_candidate_bands(
    batches: Iterator[pa.RecordBatch], reach: int, sums: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Keep the swaps that recentre any candidate band, along with all candidate centres after each one."""
    candidates, covered_cells = [], range(0)
    for batch in batches:
        retained_indices, centres = [], []
        for index, (is_first, cell, new_centre) in enumerate(_iter_events(batch)):
            if is_first:
                candidates = list(range(cell - reach, cell + reach + 1))
            elif cell not in covered_cells:
                candidates = [
                    centre if abs(cell - centre) <= reach else new_centre
                    for centre in candidates
                ]
            elif index > 0:
                continue
            covered_cells = range(max(candidates) - reach, min(candidates) + reach + 1)
            retained_indices.append(index)
            centres.append(candidates)
        output = batch.take(retained_indices)
        for name in sums:
            values = batch[name].to_numpy().copy()
            values[retained_indices] = 0
            output = output.append_column(
                f"later_{name}",
                pa.array(np.add.reduceat(values, retained_indices), batch[name].type),
            )
        output = output.append_column(
            "last_tick",
            batch["tick"].take(
                [end - 1 for end in (*retained_indices[1:], len(batch))]
            ),
        )
        yield output.append_column("lanes", pa.array(centres, pa.list_(pa.int64())))


def _select_candidate_bands(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Select each slice's candidate band based on the final centre of the pool's previous slice."""
    centre = 0
    for batch in batches:
        final_centres_by_slice = (
            batch["lanes"].flatten().to_numpy().reshape(-1, 2 * reach + 1).tolist()
        )
        selected_indices = []
        for (is_first, cell, new_centre), final_centres in zip(
            _iter_events(batch), final_centres_by_slice
        ):
            if is_first or abs(cell - centre) > reach:
                centre = new_centre
            selected_indices.append(centre - cell + reach)
            centre = final_centres[selected_indices[-1]]
        yield batch.select(["pool", "slice"]).append_column(
            "lane", pa.array(selected_indices, pa.int32())
        )
