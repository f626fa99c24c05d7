"""Loads over several tables, the shared farm tables, and the store: hand-worked rows, restarts and failures."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mateflow.operators import reports as ops
from mateflow.operators.follow_up_sql import MERGE_BUYERS_SQL
from mateflow.plans import loads, reports, writes
from mateflow.sources import SCHEMAS, TableStore
from tests.compare import assert_same

DAY = dt.date(2026, 1, 10)


def at(hour):
    return dt.datetime(2026, 1, 12, hour)


def write(spark, folder, tables):
    """Store made-up rows; each call adds a part to the tables that exist."""
    for name, rows in tables.items():
        full = [(*r, *[None] * (len(SCHEMAS[name]) - len(r))) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def farm_dir(spark, tmp_path):
    """A farm made up for the tests: two lots, one stored sale, and deliveries and sales that just came in."""
    write(spark, tmp_path, {
        "lots": [(1, "Lote 1", Decimal("2.00")), (2, "Lote 2", Decimal("4.00")), (3, "Lote 3")],
        "workers": [(1, "Ana", "Cosechero")], "buyers": [(1, "Molino"), (2, "Feria")],
        "harvests": [(5, 1, 1, DAY, 100, at(0)), (5, 1, 1, DAY, 100, at(0)), (6, 2, 1, DAY, 50, at(0))],
        "deliveries": [(7, 5, DAY, 90)], "sale_records": [(4, 7, 1, DAY, Decimal("10.00"), "Cheque", at(0))],
        "sale_audit": [(20, 3, "INSERT", "a", at(0))],
        "incoming_harvests": [(1, 1, 2, 1, DAY, 30, at(1)), (2, 1, 9, 1, DAY, 1, at(1)), (3, 1, None, None, None, None, at(0))],
        "incoming_deliveries": [(1, 5, DAY, 10, at(2)), (2, 7, DAY, 10, at(1)), (3, None, None, None, at(1)), (4, 6, DAY, 40, at(2))],
        "incoming_sales": [(1, 1, 1, DAY, Decimal("3.00"), None, at(3)), (2, 2, 1, DAY, Decimal("3.00"), None, at(1)),
                           (3, None, None, None, None, None, at(1)), (4, 1, 8, DAY, Decimal("100000000.00"), "x" * 51, at(1)),
                           (5, 4, 2, DAY, Decimal("99999999.99"), "x" * 50, at(2)), (6, 5, 1, DAY, Decimal("1.00"), None, at(4))]})
    return str(tmp_path)


def test_load_incoming_sales(spark, farm_dir):
    farm = writes.farm_for(spark, farm_dir)
    sale = lambda r: (r.sale_id, r.line_id, r.delivery_id, r.buyer_id, r.recorded_at)
    for _ in range(2):  # the second run adds nothing
        got = sorted(map(sale, loads.load_incoming_sales(spark, farm_dir).collect()))
        # Delivery 8 is note 3, 9 is note 1 and 10 is note 4. Harvest 7 isn't stored, so note 2 and its sale are refused.
        assert got == [(5, 3, None, None, at(1)), (6, 5, 10, 2, at(2)), (7, 1, 9, 1, at(3))]
        assert sorted((r.delivery_id, r.kilos_delivered) for r in farm.read("deliveries").collect()) == [(7, 90), (8, None), (9, 10), (10, 40)]
        assert sorted((r.log_id, r.sale_id) for r in farm.read("sale_audit").collect()) == [(20, 3), (21, 5), (22, 6), (23, 7)]
    reasons = {(r.line_id, r.reason) for r in farm.store.read("incoming_sales_quarantine").collect()}
    assert reasons == {(2, "unknown_note"), (6, "unknown_note"), (4, "unknown_buyer"), (4, "amount_out_of_range"), (4, "payment_method_too_long")}
    assert [r.note_id for r in farm.store.read("deliveries_quarantine").collect()] == [2]
    # Sale 6 came before its delivery and is loaded once that is there.
    write(spark, farm_dir, {"incoming_deliveries": [(5, 5, DAY, 1, at(5))]})
    assert (8, 6, 11, 1, at(4)) in map(sale, loads.load_incoming_sales(spark, farm_dir).collect())


def test_load_all_incoming_resumes_after_a_stop(spark, farm_dir, monkeypatch):
    writes.publish_reports(spark, farm_dir)
    published = lambda: {r.lot_id: r.total_kilos for r in spark.table("farm_reports.production_by_lot").collect()}
    with monkeypatch.context() as broken:
        broken.setattr(ops, "harvester_ranking", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load_all_incoming(spark, farm_dir)
    assert published() == {1: 100, 2: 50}  # the old reports stay
    for _ in range(2):
        got = {r.lot_id: tuple(r)[1:] for r in loads.load_all_incoming(spark, farm_dir).collect()}
        assert got == {1: (100, 100, Decimal("13.00"), 0, Decimal("3.00")), 2: (80, 40, Decimal("99999999.99"), 30, Decimal("99999999.99"))}
        farm = writes.farm_for(spark, farm_dir)
        assert published() == {r.lot_id: r.total_kilos for r in reports.production_by_lot(spark, farm).collect()} == {1: 100, 2: 80}
        assert sorted(r.harvest_id for r in farm.read("harvests").collect()) == [5, 5, 6, 7, 8]
        assert sorted(r.sale_id for r in farm.read("sale_audit").collect()) == [3, 4, 5, 6, 7]


def test_refreshed_facts_equal_a_full_rebuild(spark, small_dir, tmp_path):
    farm = writes.farm_for(spark, small_dir, f"facts-{tmp_path.name}")
    changed = loads.refresh_yield_facts(spark, small_dir, farm).drop("is_new", "added_amount").collect()
    old = {tuple(r)[1:4]: r for r in farm.store.read("received_yield_facts").collect()}
    stored = farm.store.read("yield_facts").collect()
    rebuilt = ops.yield_facts(*(farm.read(t) for t in ("harvests", "deliveries", "sale_records", "lots")))
    assert sorted((tuple(r)[1:] for r in stored), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)
    assert len({r.fact_id for r in stored}) == len(stored)
    assert all(old[tuple(r)[1:4]].fact_id == r.fact_id for r in stored if tuple(r)[1:4] in old)
    differing = {tuple(r)[1:] for r in stored} - {tuple(r)[1:] for r in old.values()}
    assert changed and {tuple(r) for r in changed} == differing
    loads.refresh_yield_facts(spark, small_dir, farm)
    assert sorted(farm.store.read("yield_facts").collect(), key=str) == sorted(stored, key=str)


def test_ids_reserved_at_the_same_moment_dont_overlap(spark, farm_dir):
    farm = writes.farm_for(spark, farm_dir)
    assert farm.reserve_ids("harvests", "a", 10, 6) == 6
    # Another job, which didn't see this reservation yet, writes down the same ids.
    row = spark.createDataFrame([("b-0", 7, 9)], "taken_by string, first long, last long")
    farm.store.append(row, "harvests_ids", "b-0")
    assert farm.reserve_ids("harvests", "b", 3, 6) == 16
    assert farm.reserve_ids("harvests", "b", 3, 6) == 16


def test_failed_and_repeated_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    numbers = lambda: sorted(r.id for r in store.read("numbers").collect())
    store.replace(spark.range(3), "numbers")
    failing = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("bigint").alias("id"))
    for store_rows in (store.replace, store.append):
        with pytest.raises(Exception, match="stop"):
            store_rows(failing, "numbers")
        assert numbers() == [0, 1, 2]
    for _ in range(2):
        store.append(spark.range(3, 5), "numbers", "once")
        assert numbers() == [0, 1, 2, 3, 4]
    store.replace(store.read("numbers").where("id > 2"), "numbers")  # a table may be replaced by a part of itself
    assert numbers() == [3, 4]


def test_rename_tables_resumes(spark, tmp_path):
    journal, schema = TableStore(spark, str(tmp_path)), f"renaming_{abs(hash(tmp_path.name))}"
    names = {"uno": "one", "dos": "two"}
    for n, old in enumerate(names, 1):
        journal.replace(spark.range(n).union(spark.range(1)), old)
        journal.publish(old, schema, old)
    spark.sql(f"ALTER TABLE {schema}.uno RENAME TO {schema}.one")  # a migration that stopped after its first table
    for _ in range(2):
        got = writes.rename_tables(spark, schema, names, journal)
        assert sorted(map(tuple, got.collect())) == [("dos", "two", 3), ("uno", "one", 2)]
        assert not spark.catalog.tableExists(f"{schema}.dos")
    journal.publish("uno", schema, "uno")
    with pytest.raises(ValueError, match="uno"):
        writes.rename_tables(spark, schema, names, journal)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merge_buyers(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(writes.merge_buyers(spark, path), path, MERGE_BUYERS_SQL)


def test_merging_buyers_moves_their_sales_and_settles(spark, tmp_path):
    # Names made up for the test; the third is the decomposed spelling of the second.
    names = ["Muñoz", "muñoz ", "muñoz", "Munoz", None, None, " ", ""]
    sales = [(1, None, 1), (2, None, 3), (2, None, 3), (3, None, 99), (4, None, None), (5, None, 4)]
    write(spark, tmp_path, {"buyers": list(enumerate(names, 1)), "sale_records": sales})
    got = {r.buyer_id: (r.kept_buyer_id, r.sale_count) for r in writes.merge_buyers(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (4, 1), 5: (5, 0), 6: (6, 0), 7: (7, 0), 8: (8, 0)}
    store = writes.store_for(spark, str(tmp_path))
    moved = store.read("merged_sales")
    assert sorted((r.sale_id, r.buyer_id or 0) for r in moved.collect()) == [(1, 1), (2, 1), (3, 99), (4, 0), (5, 4)]
    again = tmp_path / "again"
    store.read("merged_buyers").write.parquet(f"{again}/buyers.parquet")
    moved.write.parquet(f"{again}/sale_records.parquet")
    assert all(r.buyer_id == r.kept_buyer_id for r in writes.merge_buyers(spark, str(again)).collect())
