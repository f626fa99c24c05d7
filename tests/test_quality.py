"""Quality rules on hand-built rows: nulls, copies, missing parents and bounds."""

import datetime as dt
import unicodedata
from decimal import Decimal

from mateflow.operators import quality
from mateflow.sources import SCHEMAS


def _tables(spark):
    # Lots, workers and harvests made up for the test; the names are invented.
    lots = spark.createDataFrame([(1, "Lote Norte", Decimal("2.00"), "Misiones", None),
                                  (2, "x" * 31, Decimal("1.00"), None, None)], SCHEMAS["lots"])
    workers = spark.createDataFrame([(3, "Ana", "Cosechero", None, "Activo")], SCHEMAS["workers"])
    ts = dt.datetime(2024, 1, 2)
    harvests = spark.createDataFrame([
        (10, 1, 3, dt.date(2024, 1, 1), 100, ts),
        (10, 1, 3, dt.date(2024, 1, 1), 100, ts),      # an exact copy
        (11, 9, None, dt.date(2026, 2, 1), 50, ts),     # unknown lot, null worker, future day
        (None, None, 3, None, None, ts),                # null key
        (None, 1, 8, None, None, ts),                   # null key again, unknown worker
    ], SCHEMAS["harvests"])
    return {"lots": lots, "workers": workers, "harvests": harvests}


def test_keys_orphans_and_future(spark):
    t = _tables(spark)
    keys = {(r.table_name, r.key_value, r.reason): r.row_count for r in quality.key_violations(t).collect()}
    assert keys == {("harvests", 10, "repeated"): 2, ("harvests", None, "null"): 2}
    orphans = {(r.fk_column, r.child_id, r.missing_value) for r in quality.orphan_rows(t).collect()}
    assert orphans == {("lot_id", 11, 9), ("worker_id", None, 8)}
    assert [r.harvest_id for r in quality.future_harvests(t["harvests"], dt.date(2026, 1, 21)).collect()] == [11]
    assert quality.future_harvests(t["harvests"], dt.date(2026, 2, 1)).count() == 0


def test_bounds_count_code_points_as_stored(spark):
    t = _tables(spark)
    # A made-up name of exactly 30 characters in NFC but 31 code points once decomposed (NFD).
    nfd = unicodedata.normalize("NFD", "é" + "y" * 29)
    t["lots"] = t["lots"].unionByName(spark.createDataFrame([(3, nfd, None, " " * 51, None)], SCHEMAS["lots"]))
    got = {(r.row_id, r.column_name): r.length for r in quality.bound_violations(t).collect()}
    assert got == {(2, "lot_name"): 31, (3, "lot_name"): 31, (3, "location"): 51}
