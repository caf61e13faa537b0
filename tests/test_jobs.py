import os

import pytest

from laterisk.jobs.score import score_job
from laterisk.operators import linear
from laterisk.plans import training as T
from laterisk.plans.scoring import score_uploads
from laterisk.sources import tables


def test_score_job_fails_clearly_without_state(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError):
        score_job(spark, tables.table_path(sf0001, "shipment_uploads"), str(tmp_path / "none"), str(tmp_path / "o"))


def test_history_merge_is_incremental_and_idempotent(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from laterisk.jobs.merge_history import merge_loads
    from laterisk.plans.history import shipment_current
    from laterisk.sources import keyed_tables

    hist = tables.read_shipments(spark, sf0001)
    cut = hist.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    early, late = hist.where(F.unix_micros("loaded_at") <= cut), hist.where(F.unix_micros("loaded_at") > cut)
    table = str(tmp_path / "current")
    merge_loads(spark, early, table)
    merge_loads(spark, late, table)
    merge_loads(spark, late, table)  # a rerun after a stop
    merge_loads(spark, hist, table)  # rows already merged
    got = keyed_tables.read_current(spark, table)
    want = shipment_current(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_prediction_merge_order_does_not_matter(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from laterisk.jobs.merge_predictions import merge_predictions
    from laterisk.plans.scoring import prediction_upsert, scored_lines
    from laterisk.sources import keyed_tables

    scored = scored_lines(spark, sf0001).withColumn("shipment_id", F.col("raw_shipment_id"))
    table = str(tmp_path / "preds")
    odd_batches = scored.where(F.col("upload_id") % 2 == 1)
    even_batches = scored.where(F.col("upload_id") % 2 == 0)
    merge_predictions(spark, even_batches, table)  # newer and older uploads interleaved
    merge_predictions(spark, odd_batches, table)
    merge_predictions(spark, odd_batches, table)
    cols = ["shipment_id", "upload_id", "line_no", "received_at", "pred_prob", "pred_delayed", "lines"]
    got = sorted(tuple(r) for r in keyed_tables.read_current(spark, table).select(*cols).collect())
    want = sorted(tuple(r) for r in prediction_upsert(spark, sf0001).select(*cols).collect())
    assert got == want
