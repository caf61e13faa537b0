"""Product statistics as they were known when each shipment left.

Every shipment's loads become periods of days in which one row was its current one. Where a period
starts, its row is added to the sums of its product, and where it ends, it is taken away. Running sums
over the days of a product then give what was known on any day. A product has at most as many sums as
there are days, however many shipments it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laterisk.functions import columns as C
from laterisk.operators.forward import PRODUCT_MEANS
from laterisk.operators.history import latest_load
from laterisk.operators.joins import materialize

VALUES = list(PRODUCT_MEANS.values())
# Decimals leave nothing behind when a row is taken away again.
EXACT = "decimal(28,6)"


def known_periods(history: DataFrame) -> DataFrame:
    """Each shipment's current row from the day ``known_from`` up to the day before ``known_until``.

    A load counts from the day after it. The last period has no end. It also has, as ``own``, what was
    known of the shipment on its ship date, if it was loaded before and had the same product. One shuffle
    by shipment serves all of this.
    """
    next_day = F.date_add(F.to_date("loaded_at"), 1).alias("known_from")
    days = history.repartition("shipment_id").groupBy("shipment_id", next_day).agg(latest_load().alias("load"))
    by_day = Window.partitionBy("shipment_id").orderBy("known_from")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    periods = days.select(
        "shipment_id", "known_from", F.lead("known_from").over(by_day).alias("known_until"), "load.*",
        F.last("load.product_id").over(all_days).alias("last_product"), F.last("load.ship_date").over(all_days).alias("left_on"),
    ).select(
        "shipment_id", "known_from", "known_until", "product_id", "ship_date", "quantity", "shipping_cost_ngn",
        C.planned_delay().alias("planned_delay"), C.is_delayed().alias("is_delayed"), "last_product", "left_on",
    )
    as_it_left = F.expr(
        "shipment_id is not null and product_id = last_product and known_from <= left_on and (known_until is null or known_until > left_on)"
    )
    own = F.first(F.when(as_it_left, F.struct(*VALUES)), ignorenulls=True).over(all_days)
    return periods.withColumn("own", own).withColumn("own", F.when(F.col("known_until").isNull(), F.col("own"))).drop("last_product", "left_on")


def product_sums(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Sum and number of each value of a product's shipments, as known on each of ``days`` (product_id, day)."""
    changes = F.array(
        F.struct(F.col("known_from").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("known_until").alias("day"), F.lit(-1).alias("sign")),
    )
    changed = periods.where("product_id is not null").select("product_id", *VALUES, F.inline(changes)).where("day is not null")
    by_day = (
        changed.unionByName(days, allowMissingColumns=True)
        .groupBy("product_id", "day")
        .agg(
            *[F.sum(F.col("sign") * F.col(c).try_cast(EXACT)).alias(f"sum_{c}") for c in VALUES],
            *[F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"n_{c}") for c in VALUES],
        )
    )
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [f"{kind}_{c}" for kind in ("sum", "n") for c in VALUES]
    return by_day.select("product_id", "day", *[F.sum(c).over(so_far).alias(c) for c in sums])


def point_in_time_features(history: DataFrame) -> DataFrame:
    """One row per current shipment with a ship date: its label, and its product's statistics over the
    other shipments as they were known before that date.

    Without any known shipment of the product, ``product_freq`` is 0 and the other statistics are null.
    """
    periods = materialize(known_periods(history))
    current = periods.where("known_until is null and ship_date is not null").select(
        "shipment_id", "product_id", "ship_date", "is_delayed", *[F.col(f"own.{c}").alias(f"own_{c}") for c in VALUES]
    )
    days = current.where("product_id is not null").select("product_id", F.col("ship_date").alias("day")).distinct()
    known = product_sums(periods, days).withColumnsRenamed({"product_id": "known_product", "day": "known_day"})

    same_day = (F.col("product_id") == F.col("known_product")) & (F.col("ship_date") == F.col("known_day"))
    joined = current.join(known, same_day, "left")

    def others(c: str):
        # What was known of the shipment itself doesn't count.
        n = F.col(f"n_{c}") - F.col(f"own_{c}").isNotNull().cast("long")
        return F.col(f"sum_{c}") - F.coalesce(F.col(f"own_{c}").try_cast(EXACT), F.lit(0)), n

    means = []
    for name, c in PRODUCT_MEANS.items():
        total, n = others(c)
        means.append(F.try_divide(total.cast("double"), n).alias(name))
    freq = F.coalesce(others("quantity")[1], F.lit(0)).cast("long").alias("product_freq")
    return joined.select("shipment_id", "ship_date", freq, *means, "is_delayed")
