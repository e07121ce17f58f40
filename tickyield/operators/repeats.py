"""Detection of duplicate swaps by id alone, which avoids shuffling the unique majority."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickyield.functions.sql import agg_exprs
from tickyield.sources.store import write_and_observe

# Maximum number of duplicate ids to broadcast.
MAX_BROADCAST_IDS = 1_000_000


def split_duplicate_candidates(
    swaps: DataFrame, path: str, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split swaps into unique rows and possible duplicates, excluding any whose id is in ``known``.

    Duplicate ids are written to ``path`` with a flag marking the known ones, so that ``known`` is read only once.
    If there are too many to broadcast, all remaining swaps are returned as possible duplicates.
    """
    ids_df = swaps.selectExpr("evt_seq", "false AS earlier")
    is_known = "false"
    if known is not None:
        ids_df = ids_df.union(known.selectExpr("evt_seq", "true"))
        is_known = "bool_or(earlier)"
    counts_df = ids_df.groupBy("evt_seq").agg(
        *agg_exprs(copies="count(*)", _known=is_known)
    )
    duplicate_ids_df = counts_df.filter("copies > 1").selectExpr(
        "evt_seq AS _repeated", "_known"
    )
    duplicate_ids_df, metrics = write_and_observe(
        duplicate_ids_df, path, ids="count(*)", known="count_if(_known)"
    )
    join_condition = expr("evt_seq = _repeated")
    if metrics["ids"] > MAX_BROADCAST_IDS:
        if metrics["known"]:
            # Force a sort-merge join: sorted ids compress so well that Spark would try to broadcast millions of them.
            swaps = swaps.distinct().join(
                duplicate_ids_df.filter("_known").hint("merge"),
                join_condition,
                "left_anti",
            )
        return swaps.limit(0), swaps
    flagged_df = swaps.join(broadcast(duplicate_ids_df), join_condition, "left")
    is_unique = "(evt_seq IS NOT NULL AND _repeated IS NULL)"
    unique_df = flagged_df.filter(is_unique)
    candidates_df = flagged_df.filter(f"NOT {is_unique} AND _known IS NOT TRUE")
    return unique_df.drop(*duplicate_ids_df.columns), candidates_df.drop(
        *duplicate_ids_df.columns
    )
