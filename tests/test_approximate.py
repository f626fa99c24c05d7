"""Approximate aggregates and sampling stay within their stated error bounds of a brute-force answer."""

import math

import pandas as pd
import pytest

from mateflow.plans import reports
from mateflow.sources import load_table


def _frame(spark, d, table):
    return load_table(spark, d, table).toPandas().drop_duplicates()


@pytest.fixture(params=["small", "odd"])
def tables_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_distinct_buyers_by_month(spark, tables_dir):
    s = _frame(spark, tables_dir, "sale_records")
    s = s[s.sold_on.notna()]
    s["month"] = pd.to_datetime(s.sold_on).dt.strftime("%Y-%m")
    exact = s.groupby("month").agg(n=("sale_id", "nunique"), b=("buyer_id", "nunique"))
    got = reports.approx_distinct_buyers_by_month(spark, tables_dir).toPandas().set_index("month")
    assert set(got.index) == set(exact.index)
    for month, row in exact.iterrows():
        assert got.loc[month, "exact_sales"] == row.n
        allowed = max(1, 0.05 * row.b) if row.b < 100 else 0.05 * row.b
        assert abs(got.loc[month, "est_buyers"] - row.b) <= allowed


def test_distinct_workers_by_lot(spark, tables_dir):
    h = _frame(spark, tables_dir, "harvests")
    h = h[h.lot_id.notna()]
    exact = h.groupby("lot_id").agg(n=("harvest_id", "nunique"), w=("worker_id", "nunique"))
    got = reports.approx_distinct_workers_by_lot(spark, tables_dir).toPandas().set_index("lot_id")
    assert set(got.index) == set(exact.index)
    for lot, row in exact.iterrows():
        assert got.loc[lot, "harvest_count"] == row.n
        assert abs(got.loc[lot, "est_workers"] - row.w) <= max(1, 0.05 * row.w)


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_kilos_quantiles_by_lot(spark, tables_dir):
    h = _frame(spark, tables_dir, "harvests")
    h = h[h.lot_id.notna() & h.kilos.notna()]
    got = reports.approx_kilos_quantiles_by_lot(spark, tables_dir).toPandas().set_index("lot_id")
    for lot, grp in h.groupby("lot_id"):
        values = list(grp.kilos)
        assert got.loc[lot, "n"] == len(values)
        assert got.loc[lot, "p50_kilos"] in values and _rank_ok(values, got.loc[lot, "p50_kilos"], 0.5)
        assert _rank_ok(values, got.loc[lot, "p90_kilos"], 0.9)


def test_median_amount_by_year(spark, tables_dir):
    s = _frame(spark, tables_dir, "sale_records")
    s = s[s.sold_on.notna() & s.amount.notna()]
    s["year"] = pd.to_datetime(s.sold_on).dt.year
    got = reports.approx_median_amount_by_year(spark, tables_dir).toPandas().set_index("year")
    for year, grp in s.groupby("year"):
        values = list(grp.amount)
        assert got.loc[year, "n"] == len(values)
        assert _rank_ok(values, got.loc[year, "median_amount"], 0.5)


def test_heavy_buyers(spark, tables_dir):
    s = _frame(spark, tables_dir, "sale_records")
    s = s[s.buyer_id.notna()]
    counts = s.groupby("buyer_id").sale_id.nunique()
    n = s.sale_id.nunique()
    got = reports.approx_heavy_buyers(spark, tables_dir).toPandas().set_index("buyer_id")
    for buyer, c in counts.items():
        if c > 0.05 * n:
            assert buyer in got.index
        if c < 0.04 * n:
            assert buyer not in got.index
    for buyer, row in got.iterrows():
        assert abs(row.est_sales - counts[buyer]) <= 0.01 * n


def test_sample_is_stratified_repeatable_and_real(spark, medium_dir):
    fraction = 0.05
    first = reports.sample_harvests_by_lot(spark, medium_dir, fraction=fraction, seed=11).toPandas()
    again = reports.sample_harvests_by_lot(spark, medium_dir, fraction=fraction, seed=11).toPandas()
    other = reports.sample_harvests_by_lot(spark, medium_dir, fraction=fraction, seed=12).toPandas()
    assert sorted(first.harvest_id) == sorted(again.harvest_id)
    assert sorted(first.harvest_id) != sorted(other.harvest_id)
    assert first.harvest_id.is_unique
    h = _frame(spark, medium_dir, "harvests").drop(columns=["recorded_at"])
    merged = first.merge(h, on=list(first.columns), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
    per_lot = h.groupby(h.lot_id.fillna(-1)).harvest_id.nunique()
    kept = first.groupby(first.lot_id.fillna(-1)).harvest_id.nunique()
    for lot, n in per_lot.items():
        k = kept.get(lot, 0)
        assert abs(k - fraction * n) <= 4 * math.sqrt(fraction * (1 - fraction) * n) + 1
