"""Join helpers for dimension tables.

A dimension is broadcast only after its size is proven: at most ``max_rows + 1`` rows are
collected, and when the table fits, the join runs against a local copy (a broadcast hash join
that also avoids recomputing the dimension's upstream plan). A larger dimension is returned
unchanged, so the join falls back to a shuffle join that AQE may still re-plan at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcastable local copy of ``df`` if it has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    local = df.sparkSession.createDataFrame(rows, schema=df.schema)
    return F.broadcast(local)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small result whose size the operator bounds by design; fail loudly if larger."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Used before an operator scans the same derived table several times: later passes read the
    written files (compressed, with column pruning) instead of recomputing shuffles, and a lost
    executor costs a re-read, not a recomputation of the whole upstream plan.
    """
    from laterisk.session import work_path

    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

