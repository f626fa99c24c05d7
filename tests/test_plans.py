"""Physical plans: no Python evaluation in any job, and no window that runs in a single task."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from mateflow.operators import loading
from mateflow.plans import reports
from mateflow.plans.oracles import ORACLE_SQL
from mateflow.sources import load_tables

JOBS = sorted(set(ORACLE_SQL) | {
    "approx_distinct_buyers_by_month", "approx_distinct_workers_by_lot", "approx_kilos_quantiles_by_lot",
    "approx_median_amount_by_year", "approx_heavy_buyers", "sample_harvests_by_lot", "lot_production_trend",
    "smoothed_monthly_kilos", "monthly_kilos_forecast", "harvest_kilos_model", "data_quality_summary"})

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Unpartitioned windows that are bounded by construction: over the ten best lots after their limit, over the
# table of one row per partition used to number rows globally, and over the months of a calendar.
BOUNDED_SINGLE_PARTITION = {"top_lots_by_yield", "price_outlier_sales", "harvests_after_field_work", "unsold_stock_by_month"}
# Spark can compare canonically equivalent texts but not compose them, so these pass batches of texts to Python.
COMPOSES_TEXTS = {"harvests_after_field_work", "treatment_recall"}


def _first_spec_term(args: str) -> str:
    """The first term inside windowspecdefinition(...): a partition key, an order key or the frame."""
    rest = args.split("windowspecdefinition(", 1)[1]
    depth, out = 0, []
    for ch in rest:
        if ch == "," and depth == 0:
            break
        depth += ch == "("
        depth -= ch == ")"
        out.append(ch)
    return "".join(out).strip()


def _unpartitioned_windows(plan: str) -> int:
    """Window nodes without partition keys (they would run in one task).

    A window spec prints its partition keys first, then its order keys, then its frame, so the window is
    unpartitioned when its first term is an order key or the frame.
    """
    count = 0
    for block in plan.split("\n("):
        head = block.split("\n", 1)[0]
        if head.split(")", 1)[-1].strip() == "Window":
            args = [line for line in block.splitlines() if line.startswith("Arguments:")]
            term = _first_spec_term(args[0]) if args and "windowspecdefinition(" in args[0] else ""
            if term.startswith("specifiedwindowframe") or " ASC NULLS" in term or " DESC NULLS" in term:
                count += 1
    return count


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only_and_distributed(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    assert any(node in plan for node in PYTHON_NODES) == (name in COMPOSES_TEXTS), plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert _unpartitioned_windows(plan) == 0, plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(reports.future_harvests(spark, small_dir))
    assert "PushedFilters: [IsNotNull(harvested_on), GreaterThan(harvested_on," in plan
    plan = _plan(reports.production_by_lot(spark, small_dir))
    assert "ReadSchema: struct<harvest_id:bigint,lot_id:bigint,kilos:int>" in plan


@pytest.mark.parametrize("name", ["treatment_recall", "harvests_after_field_work"])
def test_days_after_work_are_never_broadcast(spark, small_dir, name):
    """Each piece of work covers many days, which the planner's estimates leave out."""
    plan = _plan(getattr(reports, name)(spark, small_dir))
    assert re.search(r"SortMergeJoin\S*\nLeft keys \[2\]: \[lot_id", plan), plan
    assert not re.search(r"BroadcastHashJoin\S*\nLeft keys \[2\]", plan), plan


def test_checks_before_a_load_shuffle_only_keys(spark, small_dir):
    sales, deliveries, buyers = load_tables(spark, small_dir, "sale_records", "deliveries", "buyers")
    known = {name: rows.select(F.col(key).alias("key"), F.lit(True).alias("stored"))
             for name, rows, key in [("deliveries", deliveries, "delivery_id"), ("buyers", buyers, "buyer_id")]}
    plan = _plan(loading.linked_rejections(sales, "sale_records", known))
    shuffled = [block for block in plan.split("\n(") if block.split("\n", 1)[0].endswith(" Exchange")]
    assert shuffled and not any("payment_method" in block or "amount" in block for block in shuffled), plan
