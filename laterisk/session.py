"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job sets on its session: AQE re-plans joins and coalesces partitions at run time
# and splits skewed join partitions; dates and timestamps are read as stored (UTC, no shift).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set by the cluster)."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not d:
            raise RuntimeError("spark.checkpoint.dir is not set; the library writes its work tables there")
        sc.setCheckpointDir(d)
    return d


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this run."""
    return os.path.join(checkpoint_dir(spark), "laterisk", f"{name}-{uuid.uuid4().hex}")
