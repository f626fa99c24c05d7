"""Report and check jobs: each takes a session and the folder of the farm tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the tables with their declared
schemas and hand them to the operators; nothing runs until the caller acts on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mateflow.operators import analytics, follow_up, models, quality, reports, sketches
from mateflow.sources import load_table
from mateflow.sources.schemas import TABLE_KEYS

# The day the farm records were last brought up to date: the default "today" of date-relative jobs.
RECORDS_DATE = dt.date(2026, 1, 21)
# The first month of the farm's regular records: the default start of month calendars.
RECORDS_START = dt.date(2016, 1, 1)


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in TABLE_KEYS}


# Standing reports.

def production_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.production_by_lot(*_t(spark, tables_dir, "lots", "harvests"))


def harvest_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.harvest_detail(*_t(spark, tables_dir, "harvests", "lots", "workers"))


def above_average_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.above_average_sales(*_t(spark, tables_dir, "sale_records"))


def harvester_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.harvester_ranking(*_t(spark, tables_dir, "workers", "harvests"))


def buyer_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_sales_summary(*_t(spark, tables_dir, "buyers", "sale_records"))


def sales_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sorted_sales(load_table(spark, tables_dir, "sale_records"), "amount")


def sales_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sorted_sales(load_table(spark, tables_dir, "sale_records"), "date")


def monthly_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_production(load_table(spark, tables_dir, "harvests"))


def yearly_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_production(load_table(spark, tables_dir, "harvests"))


def harvest_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.harvest_yield(*_t(spark, tables_dir, "harvests", "lots"))


def worker_tenure(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return reports.worker_tenure(load_table(spark, tables_dir, "workers"), as_of)


def yield_facts_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yield_facts_by_lot(*_t(spark, tables_dir, "harvests", "deliveries", "sale_records", "lots"))


def yield_facts_by_lot_and_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yield_facts_by_lot_and_buyer(*_t(spark, tables_dir, "harvests", "deliveries", "sale_records", "lots"))


def sales_unsorted(spark: SparkSession, tables_dir: str, field: str | None = None) -> DataFrame:
    return reports.sorted_sales(load_table(spark, tables_dir, "sale_records"), field)


def harvest_yield_for_ids(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Yields of the harvests that ``ids`` lists, by default those that deliveries name."""
    if ids is None:
        ids = load_table(spark, tables_dir, "deliveries").where("harvest_id is not null")
    return reports.harvest_yield(*_t(spark, tables_dir, "harvests", "lots"), ids=ids)


def worker_tenure_for_ids(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE,
                          ids: DataFrame | None = None) -> DataFrame:
    """Years of service of the workers that ``ids`` lists, by default those that tasks name."""
    if ids is None:
        ids = load_table(spark, tables_dir, "tasks").where("worker_id is not null")
    return reports.worker_tenure(load_table(spark, tables_dir, "workers"), as_of, ids)


def sale_entries_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sale_entries_by_account(*_t(spark, tables_dir, "sale_audit", "sale_records"))


def monthly_lot_calendar(spark: SparkSession, tables_dir: str, start: dt.date = RECORDS_START,
                         as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return reports.monthly_lot_calendar(*_t(spark, tables_dir, "lots", "harvests"), start, as_of)


def season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.season_profile(load_table(spark, tables_dir, "harvests"))


def season_band_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.season_band_outliers(load_table(spark, tables_dir, "harvests"))


# Analytical reports.

def unsold_harvests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unsold_harvests(*_t(spark, tables_dir, "harvests", "deliveries", "sale_records"))


def sale_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sale_lineage(*_t(spark, tables_dir, "sale_records", "deliveries", "harvests"))


def worker_yearly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.worker_yearly_ranking(*_t(spark, tables_dir, "harvests", "workers"))


def top_lots_by_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_lots_by_yield(*_t(spark, tables_dir, "lots", "harvests"))


def cumulative_lot_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cumulative_lot_production(load_table(spark, tables_dir, "harvests"))


def buyer_purchase_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.buyer_purchase_span(*_t(spark, tables_dir, "sale_records", "buyers"))


def yield_by_plant_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yield_by_plant_age(*_t(spark, tables_dir, "harvests", "lots"))


def task_activity_by_lot_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.task_activity_by_lot_month(*_t(spark, tables_dir, "tasks", "harvests"))


def tenure_vs_output(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return analytics.tenure_vs_output(*_t(spark, tables_dir, "workers", "harvests"), as_of)


def late_recorded_harvests(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    return analytics.late_recorded_harvests(load_table(spark, tables_dir, "harvests"), max_days)


def harvest_to_sale_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.harvest_to_sale_lead_time(*_t(spark, tables_dir, "sale_records", "deliveries", "harvests"))


def buyer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.buyer_monthly_spend(load_table(spark, tables_dir, "sale_records"))


def top_buyers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_buyers_by_year(load_table(spark, tables_dir, "sale_records"))


def price_outlier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_outlier_sales(*_t(spark, tables_dir, "sale_records", "deliveries"))


def worker_lot_kilos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.worker_lot_kilos(load_table(spark, tables_dir, "harvests"))


def idle_lots(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return analytics.idle_lots(*_t(spark, tables_dir, "lots", "harvests"), as_of)


def active_harvesters_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.active_harvesters_by_month(load_table(spark, tables_dir, "harvests"))


def lot_yield_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lot_yield_by_year(*_t(spark, tables_dir, "lots", "harvests"))


def transport_loss_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.transport_loss_by_lot(*_t(spark, tables_dir, "harvests", "deliveries"))


def revenue_per_kilo_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_per_kilo_by_month(*_t(spark, tables_dir, "sale_records", "deliveries"))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payment_method_mix(load_table(spark, tables_dir, "sale_records"))


def incoming_batch_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return analytics.incoming_batch_summary(*_t(spark, tables_dir, "incoming_harvests", "lots", "workers"), as_of)


def worker_task_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.worker_task_activity(*_t(spark, tables_dir, "tasks", "workers"))


def resent_incoming_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.resent_incoming_lines(load_table(spark, tables_dir, "incoming_harvests"))


# Quality checks.

def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_violations(_all_tables(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_rows(_all_tables(spark, tables_dir))


def bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bound_violations(_all_tables(spark, tables_dir))


def role_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.role_domain_violations(load_table(spark, tables_dir, "workers"))


def future_harvests(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return quality.future_harvests(load_table(spark, tables_dir, "harvests"), as_of)


def unaudited_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unaudited_sales(*_t(spark, tables_dir, "sale_records", "sale_audit"))


def orphan_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_audit_rows(*_t(spark, tables_dir, "sale_audit", "sale_records"))


def repeated_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_audit_rows(load_table(spark, tables_dir, "sale_audit"))


def over_delivered_harvests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.over_delivered_harvests(*_t(spark, tables_dir, "harvests", "deliveries"))


def data_quality_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return quality.data_quality_summary(_all_tables(spark, tables_dir), as_of)


# Produce and figures followed through time.

# Field work with chemicals, after which a lot may not be harvested for a while.
TREATMENTS = ["control de plagas", "control de hormigas", "aplicación de herbicida"]


def unsold_stock_by_month(spark: SparkSession, tables_dir: str, start: dt.date = RECORDS_START, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return follow_up.unsold_stock_by_month(*_t(spark, tables_dir, "deliveries", "sale_records"), start, as_of)


def treatment_recall(spark: SparkSession, tables_dir: str, waiting_days: int = 30, treatments: list[str] = TREATMENTS) -> DataFrame:
    return follow_up.treatment_recall(*_t(spark, tables_dir, "tasks", "harvests", "deliveries", "sale_records"), waiting_days, treatments)


def harvests_after_field_work(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return follow_up.harvests_after_field_work(*_t(spark, tables_dir, "tasks", "harvests"), days)


def production_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_up.production_revisions(load_table(spark, tables_dir, "harvests"))


# Approximate aggregates and sampling.

def approx_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_buyers_by_month(load_table(spark, tables_dir, "sale_records"))


def approx_distinct_workers_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_workers_by_lot(load_table(spark, tables_dir, "harvests"))


def approx_kilos_quantiles_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_kilos_quantiles_by_lot(load_table(spark, tables_dir, "harvests"))


def approx_median_amount_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_median_amount_by_year(load_table(spark, tables_dir, "sale_records"))


def approx_heavy_buyers(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    return sketches.approx_heavy_buyers(load_table(spark, tables_dir, "sale_records"), share)


def sample_harvests_by_lot(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return sketches.sample_harvests_by_lot(load_table(spark, tables_dir, "harvests"), fraction, seed)


# Trends and models.

def lot_production_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.lot_production_trend(load_table(spark, tables_dir, "harvests"))


def smoothed_monthly_kilos(spark: SparkSession, tables_dir: str, start: dt.date = RECORDS_START,
                           as_of: dt.date = RECORDS_DATE, alpha: float = 0.3) -> DataFrame:
    return models.smoothed_monthly_kilos(*_t(spark, tables_dir, "lots", "harvests"), start, as_of, alpha)


def monthly_kilos_forecast(spark: SparkSession, tables_dir: str, start: dt.date = RECORDS_START,
                           as_of: dt.date = RECORDS_DATE) -> DataFrame:
    return models.monthly_kilos_forecast(*_t(spark, tables_dir, "lots", "harvests"), start, as_of)


def harvest_kilos_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.harvest_kilos_model(*_t(spark, tables_dir, "harvests", "lots", "workers"))
