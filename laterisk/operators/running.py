"""Running (prefix) aggregates in a global order, computed without a single-task window.

Rows are range-partitioned on the order key and written with the number of their range. Each range's
totals, added up over the ranges before it, are where the range starts; a window inside the range does
the rest. The range is a column, so results don't depend on the plan around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laterisk.operators.joins import materialize


def running_aggregates(
    df: DataFrame,
    order_cols: list[str],
    sums: list[str] = (),
    maxes: list[str] = (),
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum) for ``sums`` and ``prev_max_<c>`` (max over the
    strictly earlier rows, null for the first) for ``maxes``, in ``order_cols`` order, restarting
    for each value of ``group``. Order keys are expected to be distinct within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ([group] if group else []) + list(order_cols)
    # the input is written first so that the range sampling pass and the shuffle read it
    # instead of each recomputing the upstream plan
    ranged = materialize(materialize(df).repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()))
    of_group = F.col(group) if group else F.lit(0)

    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col("_range").alias("_of"), of_group.alias("_group"))
        .agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums], *[F.max(c).alias(f"_max_{c}") for c in maxes])
        .select(
            "_of",
            "_group",
            *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_sum_{c}") for c in sums],
            *[F.max(f"_max_{c}").over(earlier).alias(f"_max_{c}") for c in maxes],
        )
    )
    inside = Window.partitionBy("_range", of_group).orderBy(*order_cols)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns(
        {f"cum_{c}": F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in sums}
        | {f"prev_max_{c}": F.max(c).over(before) for c in maxes}
    )
    joined = local.join(starts, (F.col("_range") == F.col("_of")) & of_group.eqNullSafe(F.col("_group")))
    return joined.select(
        *df.columns,
        *[(F.col(f"cum_{c}") + F.col(f"_sum_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.greatest(f"prev_max_{c}", f"_max_{c}").alias(f"prev_max_{c}") for c in maxes],
    )
