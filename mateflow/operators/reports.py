"""The standing reports of the farm: production, harvest detail, sales, rankings and calendars.

Every report takes the stored tables as DataFrames. Rows repeated under one id are identical copies, so
each report first keeps one row per id (a shuffle on a unique id, never skewed) and only the columns it
needs. Aggregations run before joins to dimension tables: a lot or a buyer that holds a large share of
all rows is reduced by partial aggregation before any shuffle on its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mateflow.functions import (band_high, band_low, completed_years, month_start, month_text, per_hectare,
                                season)
from mateflow.operators.common import one_per_key


def production_by_lot(lots: DataFrame, harvests: DataFrame) -> DataFrame:
    """All-time kilos per lot with its name and location; lots with equal names stay apart.

    Lots without harvests and harvests with a null or unknown lot are absent.
    """
    per_lot = (one_per_key(harvests, "harvest_id", "lot_id", "kilos")
               .where(F.col("lot_id").isNotNull())
               .groupBy("lot_id").agg(F.sum("kilos").alias("total_kilos")))
    return (per_lot.join(lots.select("lot_id", "lot_name", "location"), "lot_id", "inner")
            .select("lot_id", "lot_name", "location", "total_kilos"))


def harvest_detail(harvests: DataFrame, lots: DataFrame, workers: DataFrame) -> DataFrame:
    """Each harvest with its date, lot name, harvester name and kilos; null or unknown lot/worker drops it."""
    h = one_per_key(harvests, "harvest_id", "lot_id", "worker_id", "harvested_on", "kilos")
    return (h.join(lots.select("lot_id", "lot_name"), "lot_id", "inner")
            .join(workers.select("worker_id", F.col("full_name").alias("harvester_name")), "worker_id", "inner")
            .select("harvest_id", "harvested_on", "lot_name", "harvester_name", "kilos"))


def above_average_sales(sales: DataFrame) -> DataFrame:
    """Sales whose amount is strictly above the mean amount of all sales.

    The test ``amount * count > sum`` is made in exact decimals, so no rounding of the mean can move a
    sale across the line. Null amounts neither count in the mean nor qualify.
    """
    s = sales.distinct()
    total = s.select(F.sum("amount")).scalar()
    n = s.select(F.count("amount")).scalar()
    return s.where(F.col("amount") * n > total)


def harvester_ranking(workers: DataFrame, harvests: DataFrame) -> DataFrame:
    """Kilos and number of harvests per worker, most kilos first (nulls last, ties by worker id)."""
    per_worker = (one_per_key(harvests, "harvest_id", "worker_id", "kilos")
                  .where(F.col("worker_id").isNotNull())
                  .groupBy("worker_id")
                  .agg(F.sum("kilos").alias("total_kilos"), F.count(F.lit(1)).alias("harvest_count")))
    return (per_worker.join(workers.select("worker_id", "full_name"), "worker_id", "inner")
            .select("worker_id", "full_name", "total_kilos", "harvest_count")
            .orderBy(F.desc_nulls_last("total_kilos"), F.asc("worker_id")))


def buyer_sales_summary(buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Number of purchases and total spent per buyer; buyers without sales are absent."""
    per_buyer = (one_per_key(sales, "sale_id", "buyer_id", "amount")
                 .where(F.col("buyer_id").isNotNull())
                 .groupBy("buyer_id")
                 .agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("amount").alias("total_spent")))
    return (per_buyer.join(buyers.select("buyer_id", "buyer_name"), "buyer_id", "inner")
            .select("buyer_id", "buyer_name", "purchase_count", "total_spent"))


def sorted_sales(sales: DataFrame, by: str | None) -> DataFrame:
    """All sales, one per id: by ``"amount"`` (largest first) or ``"date"`` (newest first).

    Nulls sort last and ties go by sale id. Any other field, including None, returns the same rows in
    no fixed order. The field is matched ignoring case and end spaces.
    """
    s = sales.distinct()
    field = (by or "").strip().lower()
    if field == "amount":
        return s.orderBy(F.desc_nulls_last("amount"), F.asc("sale_id"))
    if field == "date":
        return s.orderBy(F.desc_nulls_last("sold_on"), F.asc("sale_id"))
    return s


def monthly_production(harvests: DataFrame) -> DataFrame:
    """Kilos per calendar month 'YYYY-MM' in month order; null dates form one row, first."""
    return (one_per_key(harvests, "harvest_id", "harvested_on", "kilos")
            .groupBy(month_text(F.col("harvested_on")).alias("month"))
            .agg(F.sum("kilos").alias("total_kilos"))
            .orderBy(F.asc_nulls_first("month")))


def yearly_production(harvests: DataFrame) -> DataFrame:
    """Kilos per calendar year in year order; null dates form one row, first."""
    return (one_per_key(harvests, "harvest_id", "harvested_on", "kilos")
            .groupBy(F.year("harvested_on").alias("year"))
            .agg(F.sum("kilos").alias("total_kilos"))
            .orderBy(F.asc_nulls_first("year")))


def harvest_yield(harvests: DataFrame, lots: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Kilos per hectare of every harvest; 0.00 when the lot is missing or its area unusable.

    With ``ids`` (a frame with a ``harvest_id`` column) the yield is looked up for those ids only, by
    left joins, so an id that names no harvest gets 0.00, as a lookup of a missing harvest does.
    """
    h = one_per_key(harvests, "harvest_id", "lot_id", "kilos")
    if ids is not None:
        h = ids.select("harvest_id").distinct().join(h, "harvest_id", "left")
    return (h.join(lots.select("lot_id", "hectares"), "lot_id", "left")
            .select("harvest_id", per_hectare(F.col("kilos"), F.col("hectares")).alias("yield_per_hectare")))


def worker_tenure(workers: DataFrame, as_of: dt.date, ids: DataFrame | None = None) -> DataFrame:
    """Completed years of service of every worker on ``as_of``; null for a null start date.

    With ``ids`` (a frame with a ``worker_id`` column) only those workers are reported, and an id that
    names no worker gets null years and a null name.
    """
    w = workers.select("worker_id", "full_name", "started_on")
    if ids is not None:
        w = ids.select("worker_id").distinct().join(w, "worker_id", "left")
    return w.select("worker_id", "full_name", completed_years(F.col("started_on"), F.lit(as_of)).alias("years"))


def _reached_sales(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct sales with the harvest that their delivery names, whether or not that harvest is stored."""
    s = one_per_key(sales.where(F.col("delivery_id").isNotNull()), "sale_id", "delivery_id", "buyer_id", "sold_on",
                    "amount")
    d = one_per_key(deliveries.where(F.col("harvest_id").isNotNull()), "delivery_id", "harvest_id")
    return s.join(d, "delivery_id", "inner")


def yield_facts(harvests: DataFrame, deliveries: DataFrame, sales: DataFrame, lots: DataFrame,
                grain: tuple[str, ...] = ("lot_id", "buyer_id", "worker_id")) -> DataFrame:
    """Kilos sold, revenue, last sale date and yield per hectare at the given grain.

    Only harvests reached by a sale count. Sales are first reduced to one row per harvest (and buyer,
    when the buyer is in the grain), so a harvest's kilos count once however many deliveries and sales
    it has; a harvest sold to two buyers counts under both. Null keys are values of the grain.
    """
    if "lot_id" not in grain:
        raise ValueError("the grain must include lot_id: the yield is per hectare of a lot")
    by_buyer = "buyer_id" in grain
    reach_keys = ["harvest_id", "buyer_id"] if by_buyer else ["harvest_id"]
    per_harvest = (_reached_sales(deliveries, sales)
                   .groupBy(*reach_keys)
                   .agg(F.sum("amount").alias("amount"), F.max("sold_on").alias("last_sold_on")))
    h = one_per_key(harvests, "harvest_id", "lot_id", "worker_id", "kilos")
    facts = (per_harvest.join(h, "harvest_id", "inner")
             .groupBy(*grain)
             .agg(F.max("last_sold_on").alias("processed_on"),
                  F.sum("kilos").alias("total_kilos"),
                  F.sum("amount").alias("total_amount")))
    return (facts.join(lots.select("lot_id", "hectares"), "lot_id", "left")
            .withColumn("yield_per_hectare", per_hectare(F.col("total_kilos"), F.col("hectares")))
            .select(*grain, "processed_on", "total_kilos", "total_amount", "yield_per_hectare"))


def yield_facts_by_lot(harvests: DataFrame, deliveries: DataFrame, sales: DataFrame,
                       lots: DataFrame) -> DataFrame:
    """The yield facts at lot grain (null lot is one row)."""
    return yield_facts(harvests, deliveries, sales, lots, grain=("lot_id",)) \
        .select("lot_id", "processed_on", "total_kilos", F.col("total_amount").cast("decimal(22,2)"),
                "yield_per_hectare")


def yield_facts_by_lot_and_buyer(harvests: DataFrame, deliveries: DataFrame, sales: DataFrame,
                                 lots: DataFrame) -> DataFrame:
    """The yield facts per lot and buyer; a harvest sold to two buyers counts under both."""
    facts = yield_facts(harvests, deliveries, sales, lots, grain=("lot_id", "buyer_id"))
    return facts.withColumn("total_amount", F.col("total_amount").cast("decimal(22,2)"))


def _month_series(start: dt.date, as_of: dt.date) -> tuple[dt.date, dt.date] | None:
    first = start.replace(day=1)
    last = as_of.replace(day=1)
    return None if first > last else (first, last)


def monthly_lot_calendar(lots: DataFrame, harvests: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Kilos per lot for every month from ``start``'s month to ``as_of``'s month, 0 for empty months.

    Each lot row generates its own months (a generator on the lot, not a cross join); monthly sums of
    real harvests are left-joined onto that calendar.
    """
    series = _month_series(start, as_of)
    if series is None:
        return lots.select(F.col("lot_id"), F.lit(None).cast("date").alias("month_start"),
                           F.lit(None).cast("bigint").alias("total_kilos")).where(F.lit(False))
    first, last = series
    end_exclusive = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    calendar = lots.select("lot_id", F.explode(F.sequence(F.lit(first), F.lit(last),
                                                          F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    monthly = (one_per_key(harvests, "harvest_id", "lot_id", "harvested_on", "kilos")
               .where(F.col("lot_id").isNotNull() & (F.col("harvested_on") >= F.lit(first))
                      & (F.col("harvested_on") < F.lit(end_exclusive)))
               .groupBy("lot_id", month_start(F.col("harvested_on")).alias("month_start"))
               .agg(F.sum("kilos").alias("kilos")))
    return (calendar.join(monthly, ["lot_id", "month_start"], "left")
            .select("lot_id", "month_start", F.coalesce("kilos", F.lit(0)).cast("bigint").alias("total_kilos")))


def season_profile(harvests: DataFrame, peak_months: list[int] | None = None,
                   bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Per year and season: harvests, kilos, and how many lie inside the season's kilo band.

    The season rule defaults to March-May as peak with 6000-7999 kg, else 2500-3999 kg.
    """
    h = one_per_key(harvests, "harvest_id", "harvested_on", "kilos").where(F.col("harvested_on").isNotNull())
    s = season(F.col("harvested_on"), peak_months)
    in_band = F.col("kilos").between(band_low(s, bands), band_high(s, bands))
    return (h.groupBy(F.year("harvested_on").alias("year"), s.alias("season"))
            .agg(F.count(F.lit(1)).alias("harvest_count"), F.sum("kilos").alias("total_kilos"),
                 F.count_if(F.coalesce(in_band, F.lit(False))).alias("in_band_count")))


def season_band_outliers(harvests: DataFrame, peak_months: list[int] | None = None,
                         bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Harvests whose kilos lie outside their season's band, with the side and the gap to the band."""
    h = (one_per_key(harvests, "harvest_id", "harvested_on", "kilos")
         .where(F.col("harvested_on").isNotNull() & F.col("kilos").isNotNull())
         .withColumn("season", season(F.col("harvested_on"), peak_months)))
    lo, hi = band_low(F.col("season"), bands), band_high(F.col("season"), bands)
    kilos = F.col("kilos").cast("bigint")
    return (h.where((kilos < lo) | (kilos > hi))
            .select("harvest_id", "harvested_on", "season", "kilos",
                    F.when(kilos < lo, F.lit("below")).otherwise(F.lit("above")).alias("side"),
                    F.when(kilos < lo, lo - kilos).otherwise(kilos - hi).cast("bigint").alias("gap")))
