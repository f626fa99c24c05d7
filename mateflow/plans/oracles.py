"""DuckDB SQL, by query name, that states what the query returns over views named after the tables.

Only queries whose result SQL can state exactly are listed; date-relative ones use the default report
day and start month of the jobs.
"""

from mateflow.operators import analytics_sql as A
from mateflow.operators import follow_up_sql as U
from mateflow.operators import quality_sql as Q
from mateflow.operators import reports_sql as R

ORACLE_SQL: dict[str, str] = {
    "production_by_lot": R.PRODUCTION_BY_LOT_SQL,
    "harvest_detail": R.HARVEST_DETAIL_SQL,
    "above_average_sales": R.ABOVE_AVERAGE_SALES_SQL,
    "harvester_ranking": R.HARVESTER_RANKING_SQL,
    "buyer_sales_summary": R.BUYER_SALES_SUMMARY_SQL,
    "sales_by_amount": R.SALES_BY_AMOUNT_SQL,
    "sales_by_date": R.SALES_BY_DATE_SQL,
    "monthly_production": R.MONTHLY_PRODUCTION_SQL,
    "yearly_production": R.YEARLY_PRODUCTION_SQL,
    "harvest_yield": R.HARVEST_YIELD_SQL,
    "worker_tenure": R.WORKER_TENURE_SQL,
    "season_profile": R.SEASON_PROFILE_SQL,
    "season_band_outliers": R.SEASON_BAND_OUTLIERS_SQL,
    "monthly_lot_calendar": R.MONTHLY_LOT_CALENDAR_SQL,
    "yield_facts_by_lot": R.YIELD_FACTS_BY_LOT_SQL,
    "unsold_harvests": A.UNSOLD_HARVESTS_SQL,
    "sale_lineage": A.SALE_LINEAGE_SQL,
    "worker_yearly_ranking": A.WORKER_YEARLY_RANKING_SQL,
    "top_lots_by_yield": A.TOP_LOTS_BY_YIELD_SQL,
    "cumulative_lot_production": A.CUMULATIVE_LOT_PRODUCTION_SQL,
    "buyer_purchase_span": A.BUYER_PURCHASE_SPAN_SQL,
    "yield_by_plant_age": A.YIELD_BY_PLANT_AGE_SQL,
    "task_activity_by_lot_month": A.TASK_ACTIVITY_BY_LOT_MONTH_SQL,
    "tenure_vs_output": A.TENURE_VS_OUTPUT_SQL,
    "late_recorded_harvests": A.LATE_RECORDED_HARVESTS_SQL,
    "harvest_to_sale_lead_time": A.HARVEST_TO_SALE_LEAD_TIME_SQL,
    "buyer_monthly_spend": A.BUYER_MONTHLY_SPEND_SQL,
    "top_buyers_by_year": A.TOP_BUYERS_BY_YEAR_SQL,
    "price_outlier_sales": A.PRICE_OUTLIER_SALES_SQL,
    "worker_lot_kilos": A.WORKER_LOT_KILOS_SQL,
    "idle_lots": A.IDLE_LOTS_SQL,
    "active_harvesters_by_month": A.ACTIVE_HARVESTERS_BY_MONTH_SQL,
    "lot_yield_by_year": A.LOT_YIELD_BY_YEAR_SQL,
    "transport_loss_by_lot": A.TRANSPORT_LOSS_BY_LOT_SQL,
    "revenue_per_kilo_by_month": A.REVENUE_PER_KILO_BY_MONTH_SQL,
    "payment_method_mix": A.PAYMENT_METHOD_MIX_SQL,
    "incoming_batch_summary": A.INCOMING_BATCH_SUMMARY_SQL,
    "resent_incoming_lines": A.RESENT_INCOMING_LINES_SQL,
    "worker_task_activity": A.WORKER_TASK_ACTIVITY_SQL,
    "unsold_stock_by_month": U.UNSOLD_STOCK_BY_MONTH_SQL,
    "treatment_recall": U.TREATMENT_RECALL_SQL,
    "harvests_after_field_work": U.HARVESTS_AFTER_FIELD_WORK_SQL,
    "production_revisions": U.PRODUCTION_REVISIONS_SQL,
    "key_violations": Q.KEY_VIOLATIONS_SQL,
    "orphan_rows": Q.ORPHAN_ROWS_SQL,
    "bound_violations": Q.BOUND_VIOLATIONS_SQL,
    "role_domain_violations": Q.ROLE_DOMAIN_VIOLATIONS_SQL,
    "future_harvests": Q.FUTURE_HARVESTS_SQL,
    "unaudited_sales": Q.UNAUDITED_SALES_SQL,
    "orphan_audit_rows": Q.ORPHAN_AUDIT_ROWS_SQL,
    "repeated_audit_rows": Q.REPEATED_AUDIT_ROWS_SQL,
    "over_delivered_harvests": Q.OVER_DELIVERED_HARVESTS_SQL,
}

# Queries whose row order is part of the result.
ORDERED = {"harvester_ranking", "sales_by_amount", "sales_by_date", "monthly_production", "yearly_production",
           "top_lots_by_yield"}
