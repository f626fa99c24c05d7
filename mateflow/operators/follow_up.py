"""Reports that follow produce and figures through time: unsold stock, recalls, the effect of field work, revisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mateflow.functions import month_start
from mateflow.functions.text import nfc, strip_ws
from mateflow.operators.common import one_per_key
from mateflow.operators.ranks import exact_median_by_group


def unsold_stock_by_month(deliveries: DataFrame, sales: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """What was delivered but not sold at the end of each month, and the day that the oldest of it was delivered.

    The last month ends on ``as_of``. The first sale of a delivery clears all of it; a sale without a date counts
    from the day it was recorded. Each delivery enters the stock in one month and leaves it in another, so the months
    only need running totals over these entries. The oldest delivery in stock is the oldest of all that leave later.
    """
    first, last = start.replace(day=1), as_of.replace(day=1)
    n_months = 0 if start > as_of else (last.year - first.year) * 12 + last.month - first.month + 1
    months_on = lambda day: (F.year(day) - first.year) * 12 + F.month(day) - first.month
    number = lambda day: F.when(day > F.lit(as_of), n_months).when(day < F.lit(first), 0).otherwise(months_on(day))
    sold = sales.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(
        F.min(F.coalesce("sold_on", F.to_date("recorded_at"))).alias("sold_on"))
    stays = (one_per_key(deliveries, "delivery_id", "delivered_on", "kilos_delivered").where(F.col("delivered_on").isNotNull())
             .join(sold, "delivery_id", "left")
             .withColumn("enters", number(F.col("delivered_on"))).withColumn("leaves", F.coalesce(number(F.col("sold_on")), F.lit(n_months)))
             .where(F.col("enters") < F.col("leaves")))
    kilos = F.coalesce(F.col("kilos_delivered"), F.lit(0)).cast("bigint")
    event = lambda month, sign, oldest: F.struct(F.col(month).alias("month"), F.lit(sign).alias("n"), (kilos * sign).alias("kilos"), oldest.alias("oldest"))
    changes = (stays.select(F.explode(F.array(event("enters", 1, F.lit(None).cast("date")), event("leaves", -1, F.col("delivered_on")))).alias("e"))
               .groupBy("e.month").agg(F.sum("e.n").alias("n"), F.sum("e.kilos").alias("kilos"), F.min("e.oldest").alias("oldest")))
    months = sales.sparkSession.range(n_months + 1).select(F.col("id").cast("int").alias("month"))
    # One row per month: the calendar bounds these windows.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    closing = F.least(F.last_day(F.add_months(F.lit(first), F.col("month"))), F.lit(as_of))
    return (months.join(changes, "month", "left")
            .select("month", closing.alias("closing_day"), F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("delivery_count"),
                    F.coalesce(F.sum("kilos").over(so_far), F.lit(0)).alias("total_kilos"), F.min("oldest").over(later).alias("oldest"))
            .where(F.col("month") < n_months)
            .select("closing_day", "delivery_count", "total_kilos",
                    F.when(F.col("delivery_count") > 0, F.col("oldest")).alias("oldest_delivered_on")))


def after_work(rows: DataFrame, work: DataFrame, by: list[str], extra: list[str], days: int) -> DataFrame:
    """``rows`` whose ``day`` is on or at most ``days`` days after a ``done_on`` of the same group, with the last such ``done_on``.

    Groups are told apart by the columns ``by``, which both sides have, and by ``extra``, which only ``work`` has. What
    precedes a day by so little stands in the day's own period of ``days + 1`` days or in the one before. So ``work``
    needs one row per group and period, however long the time after it.
    """
    period = lambda day: F.floor(F.unix_date(day) / (days + 1))
    nearby = (work.select(*by, *extra, "done_on", F.explode(F.array(period(F.col("done_on")), period(F.col("done_on")) + 1)).alias("_period"))
              .groupBy(*by, *extra, "_period").agg(F.collect_set("done_on").alias("_done")))
    # Planners foresee neither the periods nor the lists in them, so this side isn't left to be broadcast by an estimate.
    nearby = nearby.hint("merge")
    before = F.filter("_done", lambda done: done.between(F.date_sub("day", days), F.col("day")))
    return (rows.withColumn("_period", period(F.col("day"))).join(nearby, [*by, "_period"])
            .withColumn("done_on", F.array_max(before)).where(F.col("done_on").isNotNull()).drop("_period", "_done"))


def treatment_recall(tasks: DataFrame, harvests: DataFrame, deliveries: DataFrame, sales: DataFrame, waiting_days: int,
                     treatments: list[str]) -> DataFrame:
    """Sales of produce that was picked within ``waiting_days`` days after a treatment of its lot.

    A task is a treatment if its description contains one of ``treatments``, ignoring case but not accents.
    """
    comparable = lambda text: nfc(F.lower(text))
    named = F.lit(False)
    for text in treatments:
        named = named | F.contains(F.col("_text"), comparable(F.lit(text)))
    treated = (tasks.where(F.col("lot_id").isNotNull() & F.col("done_on").isNotNull() & F.col("description").isNotNull())
               .select("lot_id", "done_on", "description").distinct().withColumn("_text", comparable(F.col("description"))).where(named))
    picked = one_per_key(harvests, "harvest_id", "lot_id", "harvested_on").withColumnRenamed("harvested_on", "day")
    affected = after_work(picked, treated, ["lot_id"], [], waiting_days).withColumnsRenamed({"day": "harvested_on", "done_on": "treated_on"})
    return (one_per_key(sales, "sale_id", "delivery_id", "buyer_id", "sold_on")
            .join(one_per_key(deliveries, "delivery_id", "harvest_id"), "delivery_id").join(affected, "harvest_id")
            .select("sale_id", "buyer_id", "sold_on", "harvest_id", "lot_id", "harvested_on", "treated_on"))


def harvests_after_field_work(tasks: DataFrame, harvests: DataFrame, days: int) -> DataFrame:
    """How many harvests up to ``days`` days after each kind of work bring more than usual for their lot and month.

    Usual is the median of all harvests of that lot in the same month of any year.
    """
    work = F.nullif(nfc(F.lower(strip_ws(F.col("description")))), F.lit(""))
    done = (tasks.where(F.col("lot_id").isNotNull() & F.col("done_on").isNotNull()).select("lot_id", "done_on", "description").distinct()
            .withColumn("work", work).where(F.col("work").isNotNull()))
    picked = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos").dropna()
              .withColumn("_season", F.col("lot_id") * 12 + F.month("harvested_on")))
    usual = exact_median_by_group(picked, "_season", "kilos", "harvest_id")
    compared = picked.join(usual, "_season").select("lot_id", F.col("harvested_on").alias("day"), (F.col("kilos") > F.col("median")).alias("above"))
    # Harvests of one lot and day follow the same work, so they are counted together before they meet it.
    per_day = compared.groupBy("lot_id", "day").agg(F.count("*").alias("n"), F.count_if("above").alias("n_above"))
    return (after_work(per_day, done, ["lot_id"], ["work"], days)
            .groupBy("work").agg(F.sum("n").alias("harvest_count"), F.sum("n_above").alias("above_count"))
            .withColumn("above_share", F.col("above_count") / F.col("harvest_count")))


def production_revisions(harvests: DataFrame) -> DataFrame:
    """Each month's production as it was known when the month ended, one month later, and so on."""
    months = lambda day: F.year(day) * 12 + F.month(day)
    late = F.greatest(months(F.col("recorded_at")) - months(F.col("harvested_on")), F.lit(0))
    added = (one_per_key(harvests, "harvest_id", "harvested_on", "recorded_at", "kilos").where(F.col("harvested_on").isNotNull())
             .groupBy(month_start(F.col("harvested_on")).alias("month_start"), late.cast("int").alias("months_late"))
             .agg(F.count("*").alias("harvest_count"), F.coalesce(F.sum("kilos"), F.lit(0)).alias("added_kilos")))
    month = Window.partitionBy("month_start")
    known = F.sum("added_kilos").over(month.orderBy("months_late"))
    total = F.sum("added_kilos").over(month)
    return added.withColumn("known_kilos", known).withColumn("known_share", F.when(total > 0, F.col("known_kilos") / total))


def kept_buyers(buyers: DataFrame) -> DataFrame:
    """``buyer_id`` and ``kept_buyer_id``, the smallest id among all buyers of the same name.

    Names are the same apart from white space at the ends, case and their Unicode form. A null or blank name is no
    other buyer's.
    """
    named = buyers.select("buyer_id", F.nullif(nfc(F.lower(strip_ws(F.col("buyer_name")))), F.lit("")).alias("_name"))
    first = named.where(F.col("_name").isNotNull()).groupBy("_name").agg(F.min("buyer_id").alias("_first"))
    return named.join(first, "_name", "left").select("buyer_id", F.coalesce("_first", "buyer_id").alias("kept_buyer_id"))

