"""Analytical reports over harvests, deliveries, sales and tasks.

Same conventions as the standing reports: one row per id first, narrow columns, aggregate before joining
dimension tables, and windows only over groups whose size is bounded by a dimension (the workers of a
year, the months of a lot), never over a whole fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mateflow.functions import completed_years, days_between, fold_description, month_start, month_text, per_hectare
from mateflow.operators.common import one_per_key, with_known_flag
from mateflow.operators.ranks import ranked_within, with_group_median


def unsold_harvests(harvests: DataFrame, deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Harvests that no sale reaches through a delivery, and whether they were delivered at all."""
    h = one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos")
    d = one_per_key(deliveries.where(F.col("harvest_id").isNotNull()), "delivery_id", "harvest_id")
    sold_deliveries = sales.select("delivery_id").where(F.col("delivery_id").isNotNull()).distinct()
    reached = d.join(sold_deliveries, "delivery_id", "left_semi").select("harvest_id").distinct()
    delivered = d.select("harvest_id").distinct().withColumn("delivered", F.lit(True))
    return (h.join(reached, "harvest_id", "left_anti")
            .join(delivered, "harvest_id", "left")
            .select("harvest_id", "lot_id", "harvested_on", "kilos",
                    F.coalesce("delivered", F.lit(False)).alias("delivered")))


def sale_lineage(sales: DataFrame, deliveries: DataFrame, harvests: DataFrame) -> DataFrame:
    """Each sale traced through its delivery and harvest; a broken link leaves the later columns null."""
    s = one_per_key(sales, "sale_id", "delivery_id", "buyer_id", "sold_on", "amount")
    d = one_per_key(deliveries, "delivery_id", "harvest_id", "delivered_on")
    h = one_per_key(harvests, "harvest_id", "lot_id", "worker_id", "harvested_on")
    return (s.join(d, "delivery_id", "left").join(h, "harvest_id", "left")
            .select("sale_id", "delivery_id", "buyer_id", "sold_on", "amount", "harvest_id", "delivered_on",
                    "lot_id", "worker_id", "harvested_on"))


def worker_yearly_ranking(harvests: DataFrame, workers: DataFrame) -> DataFrame:
    """Harvesters ranked within each year by kilos (rank = 1 + workers with strictly more kilos)."""
    per_year = (one_per_key(harvests, "harvest_id", "worker_id", "harvested_on", "kilos")
                .where(F.col("harvested_on").isNotNull() & F.col("worker_id").isNotNull())
                .groupBy(F.year("harvested_on").alias("year"), "worker_id")
                .agg(F.sum("kilos").alias("total_kilos"), F.count(F.lit(1)).alias("harvest_count"))
                .join(workers.select("worker_id").distinct(), "worker_id", "left_semi"))
    return ranked_within(per_year, "year", "total_kilos", width=1000).select(
        "year", "worker_id", "total_kilos", "harvest_count", "rank")


def top_lots_by_yield(lots: DataFrame, harvests: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` lots with the highest all-time kilos per hectare (ties by lot id)."""
    per_lot = (one_per_key(harvests, "harvest_id", "lot_id", "kilos")
               .where(F.col("lot_id").isNotNull() & F.col("kilos").isNotNull())
               .groupBy("lot_id").agg(F.sum("kilos").alias("total_kilos")))
    candidates = (per_lot.join(lots.select("lot_id", "lot_name", "hectares").where(F.col("hectares") > 0),
                               "lot_id", "inner")
                  .withColumn("_ratio", F.col("total_kilos").cast("decimal(20,0)") / F.col("hectares")))
    order = [F.desc("_ratio"), F.asc("lot_id")]
    best = candidates.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "lot_id", "lot_name", "hectares", "total_kilos",
                       per_hectare(F.col("total_kilos"), F.col("hectares"), 18, 2).alias("yield_per_hectare"))


def cumulative_lot_production(harvests: DataFrame) -> DataFrame:
    """Monthly kilos per lot and the running total since the lot's first harvest month."""
    monthly = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos")
               .where(F.col("lot_id").isNotNull() & F.col("harvested_on").isNotNull())
               .groupBy("lot_id", month_start(F.col("harvested_on")).alias("month_start"))
               .agg(F.coalesce(F.sum("kilos"), F.lit(0)).cast("bigint").alias("month_kilos")))
    running = Window.partitionBy("lot_id").orderBy("month_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_kilos", F.sum("month_kilos").over(running))


def buyer_purchase_span(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """First and last purchase, purchases, active months and money spent, per known buyer."""
    s = (one_per_key(sales, "sale_id", "buyer_id", "sold_on", "amount")
         .where(F.col("buyer_id").isNotNull())
         .join(buyers.select("buyer_id").distinct(), "buyer_id", "left_semi"))
    # Two steps: per buyer and month first (partial aggregation absorbs a buyer with many sales),
    # then per buyer, where the distinct months are simply the non-null month rows.
    per_month = (s.groupBy("buyer_id", month_start(F.col("sold_on")).alias("month"))
                 .agg(F.min("sold_on").alias("first"), F.max("sold_on").alias("last"),
                      F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent")))
    return (per_month.groupBy("buyer_id")
            .agg(F.min("first").alias("first_sold_on"), F.max("last").alias("last_sold_on"),
                 F.sum("n").alias("sale_count"), F.count("month").alias("active_months"),
                 F.sum("spent").cast("decimal(22,2)").alias("total_spent")))


def yield_by_plant_age(harvests: DataFrame, lots: DataFrame) -> DataFrame:
    """Harvests and kilos by the age of the plantation (completed years) at harvest time.

    The age depends only on the lot and the harvest day, so harvests are first reduced to one row per
    lot and day (partial aggregation absorbs a lot that holds a large share of the harvests) and only
    those rows are joined to the lots.
    """
    per_day = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos")
               .where(F.col("lot_id").isNotNull() & F.col("harvested_on").isNotNull())
               .groupBy("lot_id", "harvested_on")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("kilos").alias("kilos"), F.count("kilos").alias("n_kilos")))
    l = lots.select("lot_id", "planted_on").where(F.col("planted_on").isNotNull())
    return (per_day.join(l, "lot_id", "inner")
            .groupBy(completed_years(F.col("planted_on"), F.col("harvested_on")).alias("age_years"))
            .agg(F.sum("n").alias("harvest_count"), F.sum("kilos").alias("total_kilos"),
                 (F.sum("kilos").cast("double") / F.sum("n_kilos")).alias("avg_kilos")))


def task_activity_by_lot_month(tasks: DataFrame, harvests: DataFrame) -> DataFrame:
    """Field tasks (count and distinct kinds of work) and harvested kilos per lot and month."""
    t = (tasks.where(F.col("lot_id").isNotNull() & F.col("done_on").isNotNull())
         .groupBy("lot_id", month_start(F.col("done_on")).alias("month_start"))
         .agg(F.count(F.lit(1)).alias("task_count"),
              F.count_distinct(fold_description(F.col("description"))).alias("task_kinds")))
    h = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos")
         .where(F.col("lot_id").isNotNull() & F.col("harvested_on").isNotNull())
         .groupBy("lot_id", month_start(F.col("harvested_on")).alias("month_start"))
         .agg(F.sum("kilos").alias("harvest_kilos")))
    return (t.join(h, ["lot_id", "month_start"], "full")
            .select("lot_id", "month_start",
                    F.coalesce("task_count", F.lit(0)).cast("bigint").alias("task_count"),
                    F.coalesce("task_kinds", F.lit(0)).cast("bigint").alias("task_kinds"),
                    F.coalesce("harvest_kilos", F.lit(0)).cast("bigint").alias("harvest_kilos")))


def tenure_vs_output(workers: DataFrame, harvests: DataFrame, as_of: dt.date) -> DataFrame:
    """Harvest output of workers grouped by completed years of service on ``as_of``."""
    per_worker = (one_per_key(harvests, "harvest_id", "worker_id", "kilos")
                  .where(F.col("worker_id").isNotNull())
                  .groupBy("worker_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("kilos").alias("kilos")))
    w = workers.select("worker_id", completed_years(F.col("started_on"), F.lit(as_of)).alias("years"))
    return (w.join(per_worker, "worker_id", "left")
            .groupBy("years")
            .agg(F.count(F.lit(1)).alias("worker_count"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("harvest_count"),
                 F.sum("kilos").alias("total_kilos"))
            .withColumn("kilos_per_worker", F.col("total_kilos").cast("double") / F.col("worker_count")))


def late_recorded_harvests(harvests: DataFrame, max_days: int = 30) -> DataFrame:
    """Harvests recorded more than ``max_days`` calendar days after the day they were picked."""
    return (one_per_key(harvests, "harvest_id", "harvested_on", "recorded_at")
            .where(F.col("harvested_on").isNotNull())
            .withColumn("days_late", days_between(F.col("recorded_at"), F.col("harvested_on")))
            .where(F.col("days_late") > max_days))


def harvest_to_sale_lead_time(sales: DataFrame, deliveries: DataFrame, harvests: DataFrame) -> DataFrame:
    """Average days from harvest to delivery and from delivery to sale, per harvest year."""
    s = one_per_key(sales.where(F.col("sold_on").isNotNull() & F.col("delivery_id").isNotNull()),
                    "sale_id", "delivery_id", "sold_on")
    d = one_per_key(deliveries.where(F.col("delivered_on").isNotNull() & F.col("harvest_id").isNotNull()),
                    "delivery_id", "harvest_id", "delivered_on")
    h = one_per_key(harvests.where(F.col("harvested_on").isNotNull()), "harvest_id", "harvested_on")
    chains = s.join(d, "delivery_id", "inner").join(h, "harvest_id", "inner")
    return (chains.groupBy(F.year("harvested_on").alias("year"))
            .agg(F.count(F.lit(1)).alias("chain_count"),
                 F.avg(F.datediff("delivered_on", "harvested_on")).alias("avg_days_to_deliver"),
                 F.avg(F.datediff("sold_on", "delivered_on")).alias("avg_days_to_sell"),
                 F.max(F.datediff("sold_on", "harvested_on")).alias("max_days_total")))


def buyer_monthly_spend(sales: DataFrame) -> DataFrame:
    """Purchases and money spent per buyer and month (unknown buyers kept)."""
    return (one_per_key(sales, "sale_id", "buyer_id", "sold_on", "amount")
            .where(F.col("buyer_id").isNotNull() & F.col("sold_on").isNotNull())
            .groupBy("buyer_id", month_text(F.col("sold_on")).alias("month"))
            .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("total_spent")))


def top_buyers_by_year(sales: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` buyers by money spent in each year (ties by buyer id).

    The per-year window sees one row per buyer, and the rank limit is applied before the shuffle.
    """
    per_buyer = (one_per_key(sales, "sale_id", "buyer_id", "sold_on", "amount")
                 .where(F.col("buyer_id").isNotNull() & F.col("sold_on").isNotNull() & F.col("amount").isNotNull())
                 .groupBy(F.year("sold_on").alias("year"), "buyer_id")
                 .agg(F.sum("amount").alias("total_spent")))
    order = Window.partitionBy("year").orderBy(F.desc("total_spent"), F.asc("buyer_id"))
    return (per_buyer.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= top)
            .select("year", "position", "buyer_id", "total_spent"))


def price_outlier_sales(sales: DataFrame, deliveries: DataFrame, factor: float = 3.0) -> DataFrame:
    """Sales whose price per delivered kilo is more than ``factor`` times off their year's median price.

    The median is exact (mean of the two middle prices for an even count) and computed by distributed
    ranking, never by gathering a year's prices in one task.
    """
    s = one_per_key(sales.where(F.col("amount").isNotNull() & F.col("sold_on").isNotNull()
                                & F.col("delivery_id").isNotNull()),
                    "sale_id", "delivery_id", "sold_on", "amount")
    d = one_per_key(deliveries.where(F.col("kilos_delivered") > 0), "delivery_id", "kilos_delivered")
    priced = (s.join(d, "delivery_id", "inner")
              .select("sale_id", F.year("sold_on").alias("year"),
                      (F.col("amount").cast("double") / F.col("kilos_delivered")).alias("price")))
    return (with_group_median(priced, "year", "price", "sale_id").withColumnRenamed("median", "median_price")
            .where((F.col("price") > F.col("median_price") * factor) | (F.col("price") < F.col("median_price") / factor))
            .select("sale_id", "year", "price", "median_price",
                    (F.col("price") / F.col("median_price")).alias("ratio")))


def worker_lot_kilos(harvests: DataFrame) -> DataFrame:
    """Harvests, kilos and first/last harvest day per (lot, worker) pair; null ids are values."""
    return (one_per_key(harvests, "harvest_id", "lot_id", "worker_id", "harvested_on", "kilos")
            .groupBy("lot_id", "worker_id")
            .agg(F.count(F.lit(1)).alias("harvest_count"), F.sum("kilos").alias("total_kilos"),
                 F.min("harvested_on").alias("first_on"), F.max("harvested_on").alias("last_on")))


def sale_entries_by_account(audit: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales first logged, repeated log entries and money entered, per account and month of the log entry.

    A sale belongs to its earliest log row; its other log rows are repeats. The earliest row is found by
    aggregation, so a sale logged a great many times is never gathered in one task.
    """
    first = audit.groupBy("sale_id").agg(F.min(F.struct("logged_at", "log_id")).alias("first"), F.count("*").alias("n"),
                                         F.min_by("actor", F.struct("logged_at", "log_id")).alias("actor"))
    money = one_per_key(sales, "sale_id", "amount")
    own = (first.join(money, "sale_id", "left")
           .groupBy("actor", month_text(F.col("first.logged_at")).alias("month"))
           .agg(F.count("*").alias("sale_count"), F.sum("amount").cast("decimal(22,2)").alias("total_amount")))
    rows = audit.groupBy("actor", month_text(F.col("logged_at")).alias("month")).agg(F.count("*").alias("row_count"))
    return rows.join(own, ["actor", "month"], "left").select(
        "actor", "month", F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        (F.col("row_count") - F.coalesce("sale_count", F.lit(0))).cast("bigint").alias("repeat_count"), "total_amount")


def idle_lots(lots: DataFrame, harvests: DataFrame, as_of: dt.date) -> DataFrame:
    """Lots with no harvest in the twelve calendar months up to ``as_of``, with their last harvest day."""
    window_start = F.add_months(F.lit(as_of), -12)
    per_lot = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on")
               .where(F.col("lot_id").isNotNull() & (F.col("harvested_on") <= F.lit(as_of)))
               .groupBy("lot_id")
               .agg(F.max("harvested_on").alias("last_harvested_on"),
                    F.count_if(F.col("harvested_on") > window_start).alias("recent")))
    return (lots.select("lot_id", "lot_name", "hectares")
            .join(per_lot, "lot_id", "left")
            .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("lot_id", "lot_name", "hectares", "last_harvested_on"))


def active_harvesters_by_month(harvests: DataFrame) -> DataFrame:
    """Distinct workers that harvested in each month and kilos per active worker."""
    per_worker = (one_per_key(harvests, "harvest_id", "worker_id", "harvested_on", "kilos")
                  .where(F.col("harvested_on").isNotNull())
                  .groupBy(month_text(F.col("harvested_on")).alias("month"), "worker_id")
                  .agg(F.sum("kilos").alias("kilos")))
    return (per_worker.groupBy("month")
            .agg(F.count("worker_id").alias("active_workers"), F.sum("kilos").alias("total_kilos"))
            .withColumn("kilos_per_worker",
                        F.when(F.col("active_workers") > 0,
                               F.col("total_kilos").cast("double") / F.col("active_workers"))))


def lot_yield_by_year(lots: DataFrame, harvests: DataFrame) -> DataFrame:
    """Yearly kilos and kilos per hectare for each known lot."""
    per_year = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos")
                .where(F.col("lot_id").isNotNull() & F.col("harvested_on").isNotNull())
                .groupBy("lot_id", F.year("harvested_on").alias("year"))
                .agg(F.sum("kilos").alias("total_kilos")))
    return (per_year.join(lots.select("lot_id", "hectares"), "lot_id", "inner")
            .select("lot_id", "year", "total_kilos",
                    per_hectare(F.col("total_kilos"), F.col("hectares")).alias("yield_per_hectare")))


def transport_loss_by_lot(harvests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Kilos lost between harvest and delivery, per lot of the delivered harvests."""
    d = (one_per_key(deliveries, "delivery_id", "harvest_id", "kilos_delivered")
         .where(F.col("harvest_id").isNotNull())
         .groupBy("harvest_id").agg(F.sum("kilos_delivered").alias("delivered")))
    h = one_per_key(harvests, "harvest_id", "lot_id", "kilos")
    per_lot = (h.join(d, "harvest_id", "inner")
               .groupBy("lot_id")
               .agg(F.sum("kilos").alias("harvested_kilos"), F.sum("delivered").alias("delivered_kilos")))
    loss = F.col("harvested_kilos") - F.col("delivered_kilos")
    return per_lot.select("lot_id", "harvested_kilos", "delivered_kilos", loss.alias("loss_kilos"),
                          F.when(F.col("harvested_kilos") > 0,
                                 loss.cast("double") / F.col("harvested_kilos")).alias("loss_ratio"))


def revenue_per_kilo_by_month(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Monthly revenue, kilos sold (each delivery once per month) and price per kilo."""
    d = one_per_key(deliveries, "delivery_id", "kilos_delivered")
    s = (one_per_key(sales.where(F.col("sold_on").isNotNull() & F.col("delivery_id").isNotNull()),
                     "sale_id", "delivery_id", "sold_on", "amount")
         .withColumn("month", month_text(F.col("sold_on"))))
    per_delivery = (s.groupBy("month", "delivery_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
                    .join(d, "delivery_id", "inner"))
    return (per_delivery.groupBy("month")
            .agg(F.sum("n").alias("sale_count"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                 F.sum("kilos_delivered").alias("kilos_sold"))
            .withColumn("price_per_kilo",
                        F.when(F.col("kilos_sold") > 0,
                               F.col("revenue").cast("double") / F.col("kilos_sold"))))


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Sales and revenue per payment method and year, with each method's share of the year's sales.

    Methods are compared after trimming and lower-casing; null or empty becomes 'unknown'.
    """
    from mateflow.functions import strip_ws
    method = F.lower(strip_ws(F.col("payment_method")))
    per_method = (one_per_key(sales, "sale_id", "sold_on", "amount", "payment_method")
                  .groupBy(F.year("sold_on").alias("year"),
                           F.when(method.isNull() | (method == ""), F.lit("unknown")).otherwise(method).alias("method"))
                  .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("revenue")))
    per_year = Window.partitionBy("year")
    return per_method.withColumn("share", F.col("sale_count") / F.sum("sale_count").over(per_year))


def incoming_acceptance(incoming: DataFrame, lots: DataFrame, workers: DataFrame, as_of: dt.date) -> DataFrame:
    """Incoming lines with flags for each load rule and an overall ``accepted`` flag.

    A line breaks a rule when its non-null lot or worker names no parent row, or when its harvest day is
    after ``as_of``. Null values break no rule.
    """
    flagged = with_known_flag(incoming, "lot_id", lots, "lot_id", "_lot_ok")
    flagged = with_known_flag(flagged, "worker_id", workers, "worker_id", "_worker_ok")
    return (flagged.withColumn("_date_ok", ~F.coalesce(F.col("harvested_on") > F.lit(as_of), F.lit(False)))
            .withColumn("accepted", F.col("_lot_ok") & F.col("_worker_ok") & F.col("_date_ok")))


def incoming_batch_summary(incoming: DataFrame, lots: DataFrame, workers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per incoming batch: lines, accepted and rejected lines, accepted kilos, first and last receipt."""
    flagged = incoming_acceptance(incoming, lots, workers, as_of)
    return (flagged.groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("accepted")).alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"),
                 F.sum(F.when(F.col("accepted"), F.col("kilos"))).cast("bigint").alias("accepted_kilos"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def resent_incoming_lines(incoming: DataFrame) -> DataFrame:
    """Lines repeating the content (lot, worker, day, kilos; null equals null) of an earlier line.

    The first line of each content is found by aggregation, which partial aggregation keeps cheap even
    when one content repeats very often; lines are then matched back to it with a null-safe equi-join.
    """
    content = ["lot_id", "worker_id", "harvested_on", "kilos"]
    firsts = (incoming.groupBy(*content)
              .agg(F.min(F.struct("received_at", "line_id")).alias("_first"))
              .select(*[F.col(c).alias(f"_f_{c}") for c in content], F.col("_first.line_id").alias("original_line_id")))
    cond = [incoming[c].eqNullSafe(firsts[f"_f_{c}"]) for c in content]
    return (incoming.join(firsts, cond, "inner")
            .where(F.col("line_id") != F.col("original_line_id"))
            .select("line_id", "original_line_id", "batch_no", "received_at"))


def worker_task_activity(tasks: DataFrame, workers: DataFrame) -> DataFrame:
    """Field tasks per known worker and month: tasks, distinct kinds of work and distinct lots worked.

    Kinds of work are compared after trimming, lower-casing and canonical Unicode equivalence; tasks with
    a null or unknown worker or a null date are left out; a task registered twice counts twice.
    """
    known = workers.select("worker_id").where(F.col("worker_id").isNotNull()).distinct()
    return (tasks.where(F.col("worker_id").isNotNull() & F.col("done_on").isNotNull())
            .join(known, "worker_id", "left_semi")
            .groupBy("worker_id", month_start(F.col("done_on")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("task_count"),
                 F.count_distinct(fold_description(F.col("description"))).alias("task_kinds"),
                 F.count_distinct("lot_id").alias("lots_worked")))
