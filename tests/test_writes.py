"""Write jobs: stored results, quarantine laws, id rules and idempotent re-runs."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mateflow.operators import reports as ops
from mateflow.plans import reports, writes
from mateflow.sources import SCHEMAS, load_table


@pytest.fixture()
def fresh_dir(small_dir):
    """A private copy of the small tables, so stored outputs start empty for each test."""
    path = tempfile.mkdtemp(prefix="mateflow-tables-")
    for name in os.listdir(small_dir):
        shutil.copy(os.path.join(small_dir, name), path)
    return path


def test_load_incoming_harvests_numbers_and_is_idempotent(spark, fresh_dir):
    first = writes.load_incoming_harvests(spark, fresh_dir).toPandas()
    stored_max = load_table(spark, fresh_dir, "harvests").agg(F.max("harvest_id")).first()[0]
    incoming = load_table(spark, fresh_dir, "incoming_harvests").toPandas()
    rejected = writes.quarantine_incoming_harvests(spark, fresh_dir).toPandas()
    # Accepted and rejected lines are all incoming lines, without overlap.
    assert set(first.line_id).isdisjoint(set(rejected.line_id))
    assert set(first.line_id) | set(rejected.line_id) == set(incoming.line_id)
    # Ids continue after the stored ones, in order of receipt, then line id.
    ordered = incoming[incoming.line_id.isin(first.line_id)].sort_values(["received_at", "line_id"])
    expected = {line: stored_max + i + 1 for i, line in enumerate(ordered.line_id)}
    assert dict(zip(first.line_id, first.harvest_id)) == expected
    assert (first.recorded_at.values == ordered.set_index("line_id").loc[first.line_id].received_at.values).all()
    # A re-run appends nothing and returns the same rows.
    again = writes.load_incoming_harvests(spark, fresh_dir).toPandas()
    assert again.sort_values("line_id").reset_index(drop=True).equals(first.sort_values("line_id").reset_index(drop=True))
    farm = writes.farm_for(spark, fresh_dir)
    assert farm.added("harvests").count() == len(first)
    # Reports over the farm count the loaded lines.
    kilos = lambda tables: sum(r.total_kilos or 0 for r in reports.production_by_lot(spark, tables).collect())
    assert kilos(farm) == kilos(fresh_dir) + first[first.lot_id.notna()].kilos.sum()


def test_load_incoming_fail_mode_writes_nothing(spark, fresh_dir):
    out = writes.load_incoming_harvests(spark, fresh_dir, mode="fail")
    assert out.count() == 0
    assert writes.farm_for(spark, fresh_dir).added("harvests").count() == 0


def test_quarantine_reasons(spark, fresh_dir):
    q = writes.quarantine_incoming_harvests(spark, fresh_dir).toPandas()
    lots = set(load_table(spark, fresh_dir, "lots").toPandas().lot_id)
    workers = set(load_table(spark, fresh_dir, "workers").toPandas().worker_id)
    for row in q.itertuples():
        if row.reason == "unknown_lot":
            assert row.lot_id not in lots
        elif row.reason == "unknown_worker":
            assert row.worker_id not in workers
        else:
            assert row.reason == "future_harvest" and row.harvested_on > dt.date(2026, 1, 21)


def test_register_tasks(spark, fresh_dir):
    got = writes.register_tasks(spark, fresh_dir).toPandas()
    tasks = load_table(spark, fresh_dir, "tasks").toPandas()
    lots = set(load_table(spark, fresh_dir, "lots").toPandas().lot_id)
    workers = set(load_table(spark, fresh_dir, "workers").toPandas().worker_id)
    ok = tasks[(tasks.lot_id.isna() | tasks.lot_id.isin(lots)) & (tasks.worker_id.isna() | tasks.worker_id.isin(workers))
               & (tasks.description.isna() | (tasks.description.str.len() <= 50))]
    assert set(got.task_id) == set(ok.task_id)
    writes.register_tasks(spark, fresh_dir)
    stored = writes.store_for(spark, fresh_dir).read("tasks_registered", SCHEMAS["tasks"])
    assert stored.count() == len(ok)


def test_migrate_worker_roles_law(spark, fresh_dir):
    migrated = writes.migrate_worker_roles(spark, fresh_dir).toPandas()
    rejected = reports.role_domain_violations(spark, fresh_dir).toPandas()
    workers = load_table(spark, fresh_dir, "workers").toPandas()
    assert set(migrated.worker_id) | set(rejected.worker_id) == set(workers.worker_id)
    assert set(migrated.worker_id).isdisjoint(rejected.worker_id)
    assert set(migrated.role) <= {"Capataz", "Cosechero", "Administrativo", "Encargado"}
    with pytest.raises(ValueError):
        if len(rejected):
            writes.migrate_worker_roles(spark, fresh_dir, mode="fail")
        else:
            raise ValueError("nothing to reject")


def test_role_matching_ignores_case_accents_and_spaces(spark):
    import unicodedata
    from mateflow.operators import loading
    # Made-up roles for the test, including an NFD spelling and stray accents.
    rows = [(1, " cosechero "), (2, "CAPATAZ"), (3, unicodedata.normalize("NFD", "Administratívo")),
            (4, "Encargádo\t"), (5, "Chofer"), (6, ""), (7, None), (8, "Cosechero/Chofer")]
    w = spark.createDataFrame([(i, "x", r, None, "Activo") for i, r in rows],
                              "worker_id long, full_name string, role string, started_on date, status string")
    got = {r.worker_id: r.role for r in loading.migrated_workers(w).collect()}
    assert got == {1: "Cosechero", 2: "Capataz", 3: "Administrativo", 4: "Encargado"}
    bad = {r.worker_id: r.reason for r in loading.worker_rejections(w).collect()}
    assert bad == {5: "not_in_domain", 6: "not_in_domain", 7: "null", 8: "not_in_domain"}


def test_audit_then_repair(spark, fresh_dir):
    # "loader@farm" is a made-up account name for the test.
    at = dt.datetime(2026, 1, 21, 10, 30, 15, 999000)
    stored_max = load_table(spark, fresh_dir, "sale_audit").agg(F.max("log_id")).first()[0]
    repaired = writes.repair_sale_audit(spark, fresh_dir, actor="loader@farm", at=at).toPandas()
    unaudited = reports.unaudited_sales(spark, fresh_dir).toPandas()
    assert set(repaired.sale_id) == set(unaudited.sale_id)
    assert (repaired.log_id > stored_max).all() and repaired.log_id.is_unique
    assert (repaired.action == "INSERT").all() and (repaired.actor == "loader@farm").all()
    assert (repaired.logged_at == dt.datetime(2026, 1, 21, 10, 30, 15)).all()
    assert writes.repair_sale_audit(spark, fresh_dir, actor="loader@farm", at=at).count() == 0
    audited = writes.audit_sales(spark, fresh_dir, actor="loader@farm", at=at).toPandas()
    sales = load_table(spark, fresh_dir, "sale_records").toPandas()
    assert sorted(audited.sale_id) == sorted(sales.sale_id.unique())
    assert audited.log_id.min() > stored_max


def test_load_sale_records(spark, fresh_dir):
    got = writes.load_sale_records(spark, fresh_dir, actor="loader@farm").toPandas()
    s = load_table(spark, fresh_dir, "sale_records").toPandas().drop_duplicates()
    d = set(load_table(spark, fresh_dir, "deliveries").toPandas().delivery_id)
    b = set(load_table(spark, fresh_dir, "buyers").toPandas().buyer_id)
    limit = Decimal("99999999.99")
    ok = s[(s.delivery_id.isna() | s.delivery_id.isin(d)) & (s.buyer_id.isna() | s.buyer_id.isin(b))
           & s.amount.map(lambda a: a is None or a != a or abs(a) <= limit)
           & (s.payment_method.isna() | (s.payment_method.str.len() <= 50))]
    assert sorted(got.sale_id) == sorted(ok.sale_id)
    farm = writes.farm_for(spark, fresh_dir)
    audit = farm.added("sale_audit").toPandas()
    assert sorted(audit.sale_id) == sorted(ok.sale_id)
    writes.load_sale_records(spark, fresh_dir, actor="loader@farm")
    assert farm.added("sale_audit").count() == len(audit)


def test_dedupe_and_yield_facts_tables(spark, fresh_dir):
    clean = writes.dedupe_harvests(spark, fresh_dir)
    raw = load_table(spark, fresh_dir, "harvests")
    assert clean.count() == raw.select("harvest_id").distinct().count()
    facts = writes.build_yield_facts(spark, fresh_dir).toPandas()
    assert facts.fact_id.is_unique
    assert not facts.duplicated(["lot_id", "buyer_id", "worker_id"]).any()
    assert list(facts.columns) == SCHEMAS["yield_facts"].names


def test_publish_reports(spark, fresh_dir):
    counts = {r.report_name: r.row_count for r in writes.publish_reports(spark, fresh_dir).collect()}
    for name in writes.PUBLISHED_REPORTS:
        assert counts[name] == getattr(reports, name)(spark, fresh_dir).count()
        assert spark.table(f"farm_reports.{name}").count() == counts[name]


SEED_HARVESTS = [(1, 1, 3, dt.date(2024, 5, 10), 5000), (2, 1, 4, dt.date(2024, 5, 11), 4800),
                 (3, 2, 3, dt.date(2024, 6, 1), 7200), (4, 3, 4, dt.date(2024, 6, 15), 3500),
                 (5, 5, 3, dt.date(2024, 7, 5), 4100)]


def _seed(spark):
    # The farm's sample rows; lot names, places and payment text are made up for the test.
    lots = spark.createDataFrame([(i, f"Lote {i}", Decimal(h), "Misiones", dt.date(2010, 1, 1)) for i, h in
                                  enumerate(["15.50", "20.00", "10.20", "35.00", "12.00"], start=1)], SCHEMAS["lots"])
    harvests = spark.createDataFrame([(*r, None) for r in SEED_HARVESTS], SCHEMAS["harvests"])
    deliveries = spark.createDataFrame([(i, i, None, None) for i in range(1, 6)], SCHEMAS["deliveries"])
    amounts = ["1500000.00", "1450000.00", "2100000.00", "1050000.00", "1200000.00"]
    buyers = [1, 2, 1, 3, 5]
    days = [dt.date(2024, 5, 20), dt.date(2024, 5, 22), dt.date(2024, 6, 10), dt.date(2024, 6, 25), dt.date(2024, 7, 15)]
    sales = spark.createDataFrame([(i + 1, i + 1, buyers[i], days[i], Decimal(amounts[i]), "Transferencia", None)
                                   for i in range(5)], SCHEMAS["sale_records"])
    return lots, harvests, deliveries, sales


def test_yield_facts_seed_rows(spark):
    lots, harvests, deliveries, sales = _seed(spark)
    by_lot = {r.lot_id: r for r in ops.yield_facts_by_lot(harvests, deliveries, sales, lots).collect()}
    assert by_lot[1].total_kilos == 9800 and by_lot[1].total_amount == Decimal("2950000.00")
    assert by_lot[1].yield_per_hectare == Decimal("632.26")
    assert by_lot[2].yield_per_hectare == Decimal("360.00") and 4 not in by_lot
    fine = ops.yield_facts(harvests, deliveries, sales, lots).collect()
    assert len(fine) == 5


def test_yield_counts_a_harvest_once_under_fan_out(spark):
    lots, harvests, _, _ = _seed(spark)
    deliveries = spark.createDataFrame([(1, 1, None, 2500), (2, 1, None, 2400)], SCHEMAS["deliveries"])
    sales = spark.createDataFrame([(i, 1 + i % 2, 7, dt.date(2024, 6, i), Decimal("10.00"), None, None)
                                   for i in range(1, 4)], SCHEMAS["sale_records"])
    rows = ops.yield_facts_by_lot(harvests, deliveries, sales, lots).collect()
    assert len(rows) == 1 and rows[0].total_kilos == 5000 and rows[0].total_amount == Decimal("30.00")


def test_yield_edge_cases(spark):
    from mateflow.functions import per_hectare
    cases = [(1, "8.00", Decimal("0.13")), (9800, "15.50", Decimal("632.26")), (5, "0.00", Decimal("0.00")),
             (5, "-3.00", Decimal("0.00")), (5, None, Decimal("0.00")), (None, "2.00", None),
             (-1, "8.00", Decimal("-0.13")), (2_000_000_000, "0.01", None), (3, "99999999.99", Decimal("0.00"))]
    df = spark.createDataFrame([(k, Decimal(h) if h else None) for k, h, _ in cases], "k int, h decimal(10,2)")
    got = [r[0] for r in df.select(per_hectare(F.col("k"), F.col("h"))).collect()]
    assert got == [e for _, _, e in cases]


def test_tenure_edge_cases(spark):
    from mateflow.functions import completed_years
    cases = [(dt.date(2020, 2, 29), dt.date(2021, 2, 28), 0), (dt.date(2020, 2, 29), dt.date(2021, 3, 1), 1),
             (dt.date(2022, 6, 1), dt.date(2021, 1, 1), -1), (None, dt.date(2021, 1, 1), None)]
    df = spark.createDataFrame([(s, e) for s, e, _ in cases], "s date, e date")
    got = [r[0] for r in df.select(completed_years(F.col("s"), F.col("e"))).collect()]
    assert got == [y for _, _, y in cases]


def test_append_rows_checks_every_rule(spark, tmp_path):
    from mateflow.sources import TableStore
    # Lots, workers and harvests made up for the test; the names are invented.
    store = TableStore(spark, str(tmp_path / "store"))
    lots = spark.createDataFrame([(1, "Lote 1", Decimal("3.00"), "Misiones", None)], SCHEMAS["lots"])
    workers = spark.createDataFrame([(3, "Ana", "Cosechero", None, "Activo")], SCHEMAS["workers"])
    parents = {"lots": lots, "workers": workers}
    good = spark.createDataFrame([(10, 1, 3, dt.date(2025, 5, 1), 7000), (11, None, None, None, None)],
                                 "harvest_id long, lot_id long, worker_id long, harvested_on date, kilos int")
    written = append_rows_call(spark, store, good, parents)
    assert sorted(r.harvest_id for r in written.collect()) == [10, 11]
    bad = spark.createDataFrame([(10, 1, 3, dt.date(2025, 5, 2), 1), (12, 9, 3, dt.date(2027, 1, 1), 1),
                                 (13, 1, 3, dt.date(2025, 1, 1), 1), (13, 1, 3, dt.date(2025, 1, 1), 1),
                                 (14, 1, 3, dt.date(2025, 1, 1), 5)],
                                "harvest_id long, lot_id long, worker_id long, harvested_on date, kilos int")
    with pytest.raises(ValueError):
        append_rows_call(spark, store, bad, parents)
    assert store.read("harvests", SCHEMAS["harvests"]).count() == 2
    kept = append_rows_call(spark, store, bad, parents, "quarantine")
    assert [r.harvest_id for r in kept.collect()] == [14]
    reasons = {(r.harvest_id, r.reason) for r in store.read("harvests_quarantine").collect()}
    assert reasons == {(10, "existing_key"), (12, "unknown_lot_id"), (12, "future_harvest"), (13, "repeated_key")}


def test_append_rows_gives_ids(spark, tmp_path):
    from mateflow.sources import TableStore
    store = TableStore(spark, str(tmp_path / "store"))
    rows = [r[1:] for r in SEED_HARVESTS]
    columns = "lot_id long, worker_id long, harvested_on date, kilos int"
    for begin in (0, len(rows)):  # the second batch goes on where the first one ended
        got = append_rows_call(spark, store, spark.createDataFrame(rows, columns), None).collect()
        assert sorted((r.harvest_id, r.lot_id, r.kilos) for r in got) == [
            (begin + i, lot, kilos) for i, (lot, _, _, kilos) in enumerate(rows, start=1)]


def test_load_database(spark, tmp_path):
    # Farm tables made up for the test: lot 2's name is too long, so its harvest, delivery and sale go too.
    day = dt.date(2025, 5, 1)
    tables = {
        "lots": [(1, "Lote 1", Decimal("3.00"), None, None), (2, "x" * 31, None, None, None)],
        "workers": [(1, "Ana", " capataz", None, None), (2, "Eva", "Chofer", None, None)],
        "buyers": [(1, "Molino")],
        "harvests": [(1, 1, 1, day, 10, None), (1, 1, 1, day, 10, None), (2, 2, 1, day, 10, None), (3, 9, 1, day, 10, None),
                     (4, None, None, dt.date(2026, 1, 22), None, None)],
        "deliveries": [(1, 1, day, 10), (2, 2, day, 10)],
        "sale_records": [(1, 1, 1, day, Decimal("5.00"), None, None), (2, 2, 1, day, Decimal("5.00"), None, None)],
        "tasks": [(1, 1, 2, None, None), (2, None, None, None, None)],
    }
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        full = [(*r, *[None] * (len(schema) - len(r))) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for _ in range(2):  # a re-run replaces the database
        got = {r.table_name: tuple(r)[1:] for r in writes.load_database(spark, str(tmp_path)).collect()}
        assert got == {"lots": (2, 1, 1, 0), "workers": (2, 1, 1, 0), "buyers": (1, 1, 0, 0), "harvests": (4, 1, 3, 1),
                       "deliveries": (2, 1, 1, 1), "sale_records": (2, 1, 1, 1), "tasks": (2, 1, 1, 1)}
    store = writes.store_for(spark, str(tmp_path), "database")
    assert [r.role for r in store.read("workers").collect()] == ["Capataz"]
    assert [r.sale_id for r in store.read("sale_audit").collect()] == [1]
    assert sorted(map(tuple, store.read("harvests_quarantine").collect())) == [
        (2, "unknown_lot_id", True), (3, "unknown_lot_id", False), (4, "future_harvest", False)]


def append_rows_call(spark, store, batch, parents, mode="fail"):
    return writes.append_rows(spark, store, batch, "harvests", parents, mode, as_of=dt.date(2026, 1, 21))


def test_lookups_for_given_ids(spark):
    lots, harvests, _, _ = _seed(spark)
    ids = spark.createDataFrame([(1,), (4,), (99,)], "harvest_id long")
    got = {r.harvest_id: r.yield_per_hectare for r in ops.harvest_yield(harvests, lots, ids).collect()}
    assert got == {1: Decimal("322.58"), 4: Decimal("343.14"), 99: Decimal("0.00")}
    workers = spark.createDataFrame([(1, "Ana", "Capataz", dt.date(2010, 2, 1), "Activo")], SCHEMAS["workers"])
    wids = spark.createDataFrame([(1,), (7,)], "worker_id long")
    years = {r.worker_id: r.years for r in ops.worker_tenure(workers, dt.date(2026, 1, 21), wids).collect()}
    assert years == {1: 15, 7: None}


def test_seed_goldens(spark):
    lots, harvests, deliveries, sales = _seed(spark)
    workers = spark.createDataFrame([(i, f"W{i}", "Cosechero", dt.date(2020, 1, 1), "Activo") for i in range(1, 6)],
                                    SCHEMAS["workers"])
    kilos = {r.lot_id: r.total_kilos for r in ops.production_by_lot(lots, harvests).collect()}
    assert kilos == {1: 9800, 2: 7200, 3: 3500, 5: 4100}
    ranking = [(r.worker_id, r.total_kilos, r.harvest_count) for r in ops.harvester_ranking(workers, harvests).collect()]
    assert ranking == [(3, 16300, 3), (4, 8300, 2)]
    assert sorted(r.sale_id for r in ops.above_average_sales(sales).collect()) == [1, 3]
    assert [r.sale_id for r in ops.sorted_sales(sales, "amount").collect()] == [3, 1, 2, 5, 4]
    assert [r.sale_id for r in ops.sorted_sales(sales, " DATE ").collect()] == [5, 4, 3, 2, 1]
    assert sorted(r.sale_id for r in ops.sorted_sales(sales, None).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.sale_id for r in ops.sorted_sales(sales, "buyer").collect()) == [1, 2, 3, 4, 5]
    equal = spark.createDataFrame([(i, None, 1, None, Decimal("5.00"), None, None) for i in range(3)], SCHEMAS["sale_records"])
    assert ops.above_average_sales(equal).count() == 0


def test_stage_b_season_profile(spark):
    stage_b = [(6, 1, 3, dt.date(2025, 1, 15), 2500), (7, 2, 4, dt.date(2025, 2, 10), 3800),
               (8, 3, 3, dt.date(2025, 3, 5), 6000), (9, 4, 4, dt.date(2025, 4, 12), 5500),
               (10, 5, 3, dt.date(2025, 5, 20), 3200), (11, 1, 4, dt.date(2025, 6, 15), 1500),
               (12, 2, 3, dt.date(2025, 7, 22), 1200), (13, 3, 4, dt.date(2025, 8, 10), 2800),
               (14, 4, 3, dt.date(2025, 9, 5), 4100)]
    h = spark.createDataFrame([(*r, None) for r in SEED_HARVESTS + stage_b], SCHEMAS["harvests"])
    got = {(r.year, r.season): (r.harvest_count, r.total_kilos, r.in_band_count) for r in ops.season_profile(h).collect()}
    assert got == {(2024, "peak"): (2, 9800, 0), (2024, "off_peak"): (3, 14800, 1),
                   (2025, "peak"): (3, 14700, 1), (2025, "off_peak"): (6, 15900, 3)}
    years = {r.year: r.total_kilos for r in ops.yearly_production(h).collect()}
    assert years == {2024: 24600, 2025: 30600}


def test_season_rule_is_a_parameter(spark):
    h = spark.createDataFrame([(*r, None) for r in SEED_HARVESTS], SCHEMAS["harvests"])
    got = {(r.year, r.season): r.in_band_count for r in
           ops.season_profile(h, peak_months=[5, 6], bands={"peak": (4000, 5000), "off_peak": (0, 10000)}).collect()}
    assert got == {(2024, "peak"): 2, (2024, "off_peak"): 1}


def test_month_calendar_edges(spark):
    lots, harvests, _, _ = _seed(spark)
    empty = ops.monthly_lot_calendar(lots, harvests, dt.date(2025, 1, 1), dt.date(2024, 12, 31))
    assert empty.count() == 0 and empty.columns == ["lot_id", "month_start", "total_kilos"]
    got = ops.monthly_lot_calendar(lots, harvests, dt.date(2024, 5, 17), dt.date(2024, 7, 2)).collect()
    assert len(got) == 15 and sum(1 for r in got if r.total_kilos) == 4
    assert min(r.month_start for r in got) == dt.date(2024, 5, 1)
    by_key = {(r.lot_id, r.month_start): r.total_kilos for r in got}
    assert by_key[(1, dt.date(2024, 5, 1))] == 9800 and by_key[(4, dt.date(2024, 6, 1))] == 0


def test_audit_time_ignores_the_session_time_zone(spark):
    from mateflow.operators import loading
    at = dt.datetime(2026, 1, 21, 10, 30, 15, 999000)
    ids = spark.createDataFrame([(1,), (2,)], "sale_id long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
        rows = loading.audit_rows(ids, 0, "loader@farm", at).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.logged_at for r in rows} == {dt.datetime(2026, 1, 21, 10, 30, 15)}
    assert sorted(r.log_id for r in rows) == [1, 2]
