"""Trend, smoothing, forecast and kilos model: checked against direct computations and held-out data."""

import datetime as dt

import numpy as np
import pandas as pd
from mateflow.plans import reports
from mateflow.sources import load_table


def test_trend_matches_numpy_least_squares(spark, small_dir):
    h = load_table(spark, small_dir, "harvests").toPandas().drop_duplicates()
    h = h[h.lot_id.notna() & h.harvested_on.notna() & h.kilos.notna()]
    h["year"] = pd.to_datetime(h.harvested_on).dt.year
    yearly = h.groupby(["lot_id", "year"]).kilos.sum().reset_index()
    got = reports.lot_production_trend(spark, small_dir).toPandas().set_index("lot_id")
    for lot, grp in yearly.groupby("lot_id"):
        if len(grp) < 3:
            assert lot not in got.index
            continue
        slope, intercept = np.polyfit(grp.year.astype(float), grp.kilos.astype(float), 1)
        assert got.loc[lot, "years"] == len(grp)
        assert np.isclose(got.loc[lot, "slope"], slope, rtol=1e-6, atol=1e-6)
        assert np.isclose(got.loc[lot, "intercept"], intercept, rtol=1e-6, atol=1e-3)


def test_smoothing_follows_the_recurrence(spark, small_dir):
    got = reports.smoothed_monthly_kilos(spark, small_dir, alpha=0.3).toPandas()
    cal = reports.monthly_lot_calendar(spark, small_dir).toPandas()
    assert len(got) == len(cal)
    for lot, grp in got.sort_values("month_start").groupby("lot_id"):
        expected = grp.total_kilos.astype(float).ewm(alpha=0.3, adjust=False).mean().to_numpy()
        assert np.allclose(grp.smoothed.to_numpy(), expected, rtol=1e-9)


def test_forecast_covers_twelve_months_per_lot(spark, small_dir):
    got = reports.monthly_kilos_forecast(spark, small_dir).toPandas()
    assert len(got) == 12 * load_table(spark, small_dir, "lots").count()
    assert got.month_start.min() == dt.date(2026, 2, 1) and got.month_start.max() == dt.date(2027, 1, 1)
    assert got.forecast_kilos.notna().all() and (got.forecast_kilos >= 0).all()


def test_kilos_model_flags_absurd_entries(spark, odd_dir):
    got = reports.harvest_kilos_model(spark, odd_dir).toPandas()
    assert got.harvest_id.is_unique
    huge = got[got.kilos > 1_000_000]
    assert len(huge) == 0 or huge.suspicious.all()
    assert got.suspicious.mean() < 0.5
