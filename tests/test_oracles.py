"""Every query with a DuckDB statement of its result returns exactly those rows, on clean and odd tables."""

import pandas as pd
import pytest

from mateflow.plans import reports
from mateflow.plans.oracles import ORACLE_SQL, ORDERED
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_small(spark, small_dir, name):
    assert_same(getattr(reports, name)(spark, small_dir), small_dir, ORACLE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_odd(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), odd_dir, ORACLE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_yield_facts_grain_matches_duckdb(spark, small_dir, odd_dir, folder):
    from pyspark.sql import functions as F

    from mateflow.operators import reports as ops
    from mateflow.operators.reports_sql import YIELD_FACTS_SQL
    from mateflow.sources import load_table
    d = small_dir if folder == "small" else odd_dir
    facts = ops.yield_facts(*[load_table(spark, d, t) for t in ["harvests", "deliveries", "sale_records", "lots"]])
    assert_same(facts.withColumn("total_amount", F.col("total_amount").cast("decimal(22,2)")), d, YIELD_FACTS_SQL)


def test_yearly_totals_are_sums_of_monthly_totals(spark, odd_dir):
    monthly = reports.monthly_production(spark, odd_dir).toPandas()
    yearly = reports.yearly_production(spark, odd_dir).toPandas()
    monthly["year"] = monthly.month.str[:4].astype("Int64")
    sums = monthly.groupby("year", dropna=False).total_kilos.sum(min_count=1)
    for row in yearly.itertuples():
        key = row.year if row.year == row.year and row.year is not None else pd.NA
        expected = sums[sums.index.isna()].iloc[0] if key is pd.NA else sums.loc[key]
        assert row.total_kilos == expected or (pd.isna(row.total_kilos) and pd.isna(expected))


def test_lookups_and_unsorted_sales_agree_with_the_full_reports(spark, odd_dir):
    sales = {r.sale_id for r in reports.sales_unsorted(spark, odd_dir).collect()}
    assert sales == {r.sale_id for r in reports.sales_by_amount(spark, odd_dir).collect()}
    yields = {r.harvest_id: r.yield_per_hectare for r in reports.harvest_yield(spark, odd_dir).collect()}
    looked_up = reports.harvest_yield_for_ids(spark, odd_dir).collect()
    assert looked_up and all(r.yield_per_hectare == yields.get(r.harvest_id, 0) for r in looked_up)
    workers = {r.worker_id: r for r in reports.worker_tenure(spark, odd_dir).collect()}
    assert all(r == workers.get(r.worker_id, (r.worker_id, None, None)) for r in reports.worker_tenure_for_ids(spark, odd_dir).collect())


def test_accounts_cover_the_whole_audit_log(spark, odd_dir):
    rows = reports.sale_entries_by_account(spark, odd_dir).collect()
    log = spark.read.parquet(f"{odd_dir}/sale_audit.parquet")
    assert sum(r.sale_count for r in rows) == log.select("sale_id").distinct().count()
    assert sum(r.sale_count + r.repeat_count for r in rows) == log.count()
