"""Session set-up shared by the command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from laterisk.session import apply_conf, checkpoint_dir


def session(app: str) -> SparkSession:
    """The cluster's session with the library's settings; the checkpoint folder must be set."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    apply_conf(spark)
    d = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return spark
