"""Partitioning by day, so that one shuffle serves both a join or aggregation and the daily write that follows."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, unix_date

from tickyield.functions.sql import column_exprs

# This many valued swaps take about 200 MB to sort and produce a file of about 50 MB.
ROWS_PER_TASK = 400_000


class DayPartitionPlan(NamedTuple):
    """The total number of ``tasks`` and a table that assigns each day a dedicated range of them."""

    days: DataFrame
    tasks: int

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition each day's rows across its tasks by a hash of ``keys``, adding the partition id as ``_task``.

        Joins and aggregations whose keys include ``_task`` need no further shuffle.
        """
        task_expr = f"int(_first_task + pmod(xxhash64({', '.join(keys)}), _tasks))"
        assigned_df = rows.join(broadcast(self.days), "event_day").withColumns(
            column_exprs(_task=task_expr)
        )
        return assigned_df.drop("_first_task", "_tasks").repartitionById(
            self.tasks, "_task"
        )


def plan_day_partitions(
    rows: DataFrame, weight: int = 1, count: str = "count(*)"
) -> DayPartitionPlan:
    """Allocate tasks to each non-null ``event_day`` based on its row count multiplied by ``weight``.

    ``count`` is the aggregate expression for a day's row count, which allows ``rows`` to be pre-aggregated.
    """
    day_counts = (
        rows.filter("event_day IS NOT NULL")
        .groupBy(unix_date("event_day"))
        .agg(expr(count))
        .collect()
    )
    allocations, total_tasks = [], 0
    for day, row_count in sorted(day_counts) or [(0, 1)]:
        day_tasks = ceil(row_count * weight / ROWS_PER_TASK)
        allocations.append(f"(date_from_unix_date({day}), {total_tasks}, {day_tasks})")
        total_tasks += day_tasks
    days_df = rows.sparkSession.sql(
        f"VALUES {', '.join(allocations)} AS days(event_day, _first_task, _tasks)"
    )
    return DayPartitionPlan(days_df, total_tasks)
