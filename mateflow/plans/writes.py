"""Jobs that write: clean tables, the yield fact table, published reports, loads and audit rows.

Outputs go to a store under the session's shared checkpoint folder (``spark.checkpoint.dir``), in a
sub-folder per source folder so that outputs derived from different sources never mix. Each job
returns what it stored, read back from the store, so the result stays the same however often the caller
acts on it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mateflow.functions import canonical_role
from mateflow.operators import follow_up, loading, reports
from mateflow.operators.common import one_per_key
from mateflow.operators.ranks import assign_ids
from mateflow.plans.reports import RECORDS_DATE
from mateflow.session import checkpoint_root, source_tag
from mateflow.sources import SCHEMAS, TABLE_KEYS, FarmTables, TableStore, load_table

# Bump when the layout of a stored table changes, so that old outputs are not mixed with new ones.
STORE_VERSION = 3
# Catalog schema that holds the published standing reports.
REPORTS_SCHEMA = "farm_reports"


def store_for(spark: SparkSession, tables_dir: str, job: str | None = None) -> TableStore:
    """The store of tables derived from the farm tables in ``tables_dir``, or the part that one job keeps to itself."""
    root = f"{checkpoint_root(spark)}/mateflow_store/v{STORE_VERSION}/{source_tag(tables_dir)}"
    return TableStore(spark, f"{root}/{job}" if job else root)


def farm_for(spark: SparkSession, tables_dir: str, name: str = "farm") -> FarmTables:
    """The farm's tables with what jobs have added to them; jobs that share a ``name`` see each other's rows."""
    return FarmTables(spark, tables_dir, store_for(spark, tables_dir, name))


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def dedupe_harvests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the harvests once per harvest id, the clean input of all reports; nothing else changes."""
    clean = load_table(spark, tables_dir, "harvests").dropDuplicates(["harvest_id"])
    return store_for(spark, tables_dir).replace(clean, "harvests_clean")


def build_yield_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the yield fact table per lot, buyer and worker, replacing its previous content."""
    facts = reports.yield_facts(*_t(spark, tables_dir, "harvests", "deliveries", "sale_records", "lots"))
    keyed = assign_ids(facts, [F.col(c).asc_nulls_first() for c in ("lot_id", "buyer_id", "worker_id")], "fact_id")
    typed = keyed.select("fact_id", "lot_id", "buyer_id", "worker_id", "processed_on",
                         F.col("total_kilos").cast("bigint"),
                         F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
                         "yield_per_hectare")
    return farm_for(spark, tables_dir).store.replace(typed, "yield_facts")


# The standing reports that are published by name.
PUBLISHED_REPORTS = ["production_by_lot", "harvest_detail", "above_average_sales", "harvester_ranking",
                     "buyer_sales_summary"]


def publish_reports(spark: SparkSession, tables_dir: str, schema_name: str = REPORTS_SCHEMA,
                    farm: FarmTables | None = None) -> DataFrame:
    """Write the five standing reports as tables of ``schema_name``, replacing the old ones.

    With ``farm`` they also count the rows that jobs added. Readers see each old report until its new version is
    complete. Returns one row per report with the row count read back from the published table.
    """
    from mateflow.plans import reports as jobs
    store = farm.store if farm else store_for(spark, tables_dir)
    for name in PUBLISHED_REPORTS:
        store.replace(getattr(jobs, name)(spark, farm or tables_dir), f"reports/{name}")
    counts = []
    for name in PUBLISHED_REPORTS:  # switched together, once all of them are written
        table = store.publish(f"reports/{name}", schema_name, name)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def migrate_worker_roles(spark: SparkSession, tables_dir: str, mode: str = "quarantine") -> DataFrame:
    """Rewrite the workers with roles narrowed to the allowed four; quarantine the rest.

    In ``"fail"`` mode nothing is written when any worker is rejected, and a ValueError says how many.
    """
    loading.check_mode(mode)
    workers = load_table(spark, tables_dir, "workers")
    store = store_for(spark, tables_dir)
    rejected = loading.worker_rejections(workers)
    if mode == "fail":
        n = rejected.count()
        if n:
            raise ValueError(f"{n} workers have a role outside the allowed list; nothing was written")
    store.replace(rejected, "workers_quarantine")
    return store.replace(loading.migrated_workers(workers), "workers")


def rename_tables(spark: SparkSession, schema_name: str, renames: dict[str, str], journal: TableStore) -> DataFrame:
    """Rename catalog tables of one schema and prove that no row was lost.

    Before a table is renamed, its row count and a sum of its rows' hashes go into the journal, and afterwards they are
    compared. A migration that stopped goes on with the tables that still have their old name, and one that is
    complete changes nothing. If a table has neither name or both, a ValueError is raised before anything is renamed.
    Returns ``old_name``, ``new_name`` and the ``row_count`` under the new name.
    """
    exists = lambda name: spark.catalog.tableExists(f"{schema_name}.{name}")
    unclear = [old for old, new in renames.items() if exists(old) == exists(new)]
    if unclear:
        raise ValueError(f"found both or neither of the old and new names of {', '.join(unclear)}; nothing was renamed")

    def content(name: str) -> tuple[int, int]:
        table = spark.table(f"{schema_name}.{name}")
        rows, mix = table.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")), F.lit(0))).first()
        return rows, int(mix)

    done = []
    for old, new in renames.items():
        entry = f"{schema_name}-{old}-{new}"
        if exists(old):
            rows, mix = content(old)
            noted = spark.range(1).coalesce(1).select(F.lit(rows).cast("bigint").alias("row_count"), F.lit(str(mix)).alias("content"))
            journal.append(noted, "renames", entry)
            spark.sql(f"ALTER TABLE {schema_name}.{old} RENAME TO {schema_name}.{new}")
        found = content(new)
        if journal.committed("renames", entry):
            noted = journal.read_run("renames", entry).first()
            if (noted["row_count"], int(noted["content"])) != found:
                raise ValueError(f"{new} doesn't hold the rows that {old} had: {found[0]} rows instead of {noted['row_count']}")
        done.append((old, new, found[0]))
    return spark.createDataFrame(done, "old_name string, new_name string, row_count bigint")


def merge_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one buyer of each name and move the sales of its doubles to it.

    Stores the kept buyers as ``merged_buyers`` and every sale once as ``merged_sales``; sales of null or unknown buyers
    stay as they are. Returns each buyer with the one that is kept for it and the number of sales entered under it.
    """
    buyers, sales = _t(spark, tables_dir, "buyers", "sale_records")
    store = store_for(spark, tables_dir)
    kept = store.replace(follow_up.kept_buyers(buyers), "kept_buyers")
    store.replace(buyers.join(kept.where("buyer_id = kept_buyer_id"), "buyer_id", "left_semi"), "merged_buyers")
    moved = kept.where("buyer_id != kept_buyer_id")
    once = one_per_key(sales, "sale_id")
    store.replace(once.join(moved, "buyer_id", "left").withColumn("buyer_id", F.coalesce("kept_buyer_id", "buyer_id"))
                  .select(*sales.columns), "merged_sales")
    counts = once.groupBy("buyer_id").agg(F.count("*").alias("sale_count"))
    return kept.join(counts, "buyer_id", "left").select("buyer_id", "kept_buyer_id", F.coalesce("sale_count", F.lit(0)).alias("sale_count"))


def register_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register task requests: store the accepted ones (once each), quarantine the rejected ones."""
    tasks, lots, workers = _t(spark, tables_dir, "tasks", "lots", "workers")
    store = store_for(spark, tables_dir)
    accepted = loading.accepted_tasks(tasks, lots, workers)
    store.replace(loading.task_rejections(tasks, lots, workers), "tasks_quarantine")
    stored = store.read("tasks_registered", SCHEMAS["tasks"])
    new = loading.unseen(accepted, stored, "task_id").checkpoint(eager=True)
    if not new.isEmpty():
        store.append(new, "tasks_registered")
    registered = store.read("tasks_registered", SCHEMAS["tasks"])
    return registered.join(accepted.select("task_id"), "task_id", "left_semi")


def log_sales(farm: FarmTables, sales: DataFrame, logged: DataFrame, actor: str | None = None,
              at: dt.datetime | None = None, above: int | None = None) -> DataFrame:
    """Add one audit row for each of ``sales`` that ``logged`` doesn't have yet; returns the added rows."""
    new = loading.unseen(sales.select("sale_id").where(F.col("sale_id").isNotNull()).distinct(), logged, "sale_id")
    added = farm.add("sale_audit", loading.audit_entries(new, actor, at), "sale_id", ["sale_id"], above=above)
    return added.select(*SCHEMAS["sale_audit"].names)


def audit_sales(spark: SparkSession, tables_dir: str, actor: str | None = None,
                at: dt.datetime | None = None, farm: FarmTables | None = None) -> DataFrame:
    """Log every stored sale once (action INSERT, the actor and the time, to the second), as the insert trigger does.

    Log ids continue after every log id already stored. Sales that a load, a stream or an earlier audit of the same
    farm has logged keep that row. Returns the rows of all stored sales.
    """
    farm = farm or farm_for(spark, tables_dir)
    sales = load_table(spark, tables_dir, "sale_records").select("sale_id").distinct()
    log_sales(farm, sales, farm.added("sale_audit"), actor, at)
    return farm.added("sale_audit").join(sales, "sale_id", "left_semi").select(*SCHEMAS["sale_audit"].names)


def repair_sale_audit(spark: SparkSession, tables_dir: str, actor: str | None = None,
                      at: dt.datetime | None = None, farm: FarmTables | None = None) -> DataFrame:
    """Append audit rows for the stored sales that have none; a second run finds nothing to add.

    By default this repairs the log as it came in. Given a ``farm``, it repairs the log that the farm's other jobs
    write to, and a sale counts as logged wherever its row came from.
    """
    farm = farm or farm_for(spark, tables_dir, "repaired")
    return log_sales(farm, farm.read("sale_records"), farm.read("sale_audit"), actor, at)


def load_sale_records(spark: SparkSession, tables_dir: str, actor: str | None = None,
                      at: dt.datetime | None = None, farm: FarmTables | None = None) -> DataFrame:
    """Keep the valid sales as the typed sales table, quarantine the rest, then log the sales not logged yet."""
    sales, deliveries, buyers = _t(spark, tables_dir, "sale_records", "deliveries", "buyers")
    farm = farm or farm_for(spark, tables_dir)
    farm.store.replace(loading.sale_rejections(sales, deliveries, buyers), "sales_quarantine")
    stored = farm.store.replace(loading.accepted_sales(sales, deliveries, buyers), "sales")
    log_sales(farm, stored, farm.added("sale_audit"), actor, at)
    return stored


def quarantine_incoming_harvests(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    """Write the incoming lines the load rejects, one row per line and broken rule, to quarantine."""
    incoming, lots, workers = _t(spark, tables_dir, "incoming_harvests", "lots", "workers")
    return store_for(spark, tables_dir).replace(
        loading.incoming_rejections(incoming, lots, workers, as_of), "harvest_quarantine")


def load_incoming_harvests(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE,
                           mode: str = "quarantine", farm: FarmTables | None = None) -> DataFrame:
    """Validate incoming lines and append the accepted ones to the farm's harvests with new ids.

    Ids continue after the largest stored harvest id, in order of receipt time, then line id. Lines
    already loaded, by this job or by the stream, keep their ids and are not appended again. In ``"fail"`` mode a
    batch with any rejected line appends nothing and returns no rows. Reports over the farm count the loaded rows.
    """
    loading.check_mode(mode)
    incoming, lots, workers = _t(spark, tables_dir, "incoming_harvests", "lots", "workers")
    farm, columns = farm or farm_for(spark, tables_dir), SCHEMAS["harvest_loads"]
    rejected = loading.incoming_rejections(incoming, lots, workers, as_of)
    accepted = loading.accepted_incoming(incoming, lots, workers, as_of)
    if mode == "fail" and not rejected.isEmpty():
        return spark.createDataFrame([], columns)
    farm.store.replace(rejected, "harvest_quarantine")
    add_harvests(farm, accepted)
    return farm.added("harvests", columns).join(accepted.select("line_id"), "line_id", "left_semi").select(*columns.names)


def add_harvests(farm: FarmTables, accepted: DataFrame, above: int | None = None) -> None:
    """Add accepted incoming lines to the farm's harvests, except those that are there already."""
    known = farm.added("harvests", SCHEMAS["harvest_loads"])
    new = loading.unseen(accepted, known, "line_id").select(
        "line_id", "lot_id", "worker_id", "harvested_on", "kilos", F.col("received_at").alias("recorded_at"))
    farm.add("harvests", new, "line_id", ["recorded_at", "line_id"], above=above)


def append_rows(spark: SparkSession, store: TableStore, batch: DataFrame, table: str,
                parents: dict[str, DataFrame] | None = None, on_violation: str = "fail",
                as_of: dt.date | None = None) -> DataFrame:
    """Append a batch to a stored table after checking every declared rule of that table.

    Columns missing from the batch are null, as in an INSERT that names fewer columns. A batch without the
    key column gets new keys in the order of its rows, after the largest stored key. With
    ``on_violation="fail"`` (the default, like a failing INSERT) nothing is written when any row breaks a
    rule and a ValueError is raised; with ``"quarantine"`` the good rows are appended and the rejected
    ones written to ``<table>_quarantine`` with their reasons. Returns the rows appended by this call.
    """
    loading.check_mode(on_violation)
    schema, key = SCHEMAS[table], TABLE_KEYS[table]
    stored = store.read(table, schema)
    if key not in batch.columns:
        checkpoint_root(spark)
        in_order = batch.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
        batch = assign_ids(in_order, ["_row"], key, loading.max_id((stored, key)))
    for field in schema.fields:
        if field.name not in batch.columns:
            batch = batch.withColumn(field.name, F.lit(None).cast(field.dataType))
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).checkpoint(eager=True)
    rejected = loading.batch_rejections(batch, table, parents or {}, stored, as_of).checkpoint(eager=True)
    if not rejected.isEmpty():
        if on_violation == "fail":
            raise ValueError(f"{rejected.count()} rule violations in the {table} batch; nothing was written")
        store.append(rejected, f"{table}_quarantine")
    good = batch.join(rejected.select(key).distinct(), batch[key].eqNullSafe(rejected[key]), "left_anti")
    if good.isEmpty():
        return spark.createDataFrame([], schema)
    _, written = store.append(good, table)
    return written.select(*schema.names)


# The tables of the farm database, parents before the tables that refer to them.
DATABASE_TABLES = ["lots", "workers", "buyers", "harvests", "deliveries", "sale_records", "tasks"]


def load_database(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE) -> DataFrame:
    """Load all tables into one consistent database, so that every stored row keeps every declared rule.

    A row whose parent was rejected is rejected too. Rejected rows go to ``<table>_quarantine`` with their
    reasons, roles are stored in their declared spelling, and each stored sale gets an audit row. A re-run
    replaces the database. Returns one row per table: ``table_name``, ``row_count``, ``stored_count``,
    ``rejected_count`` and ``inherited_count``, the rows rejected only because a parent was.
    """
    store = store_for(spark, tables_dir, "database")
    known: dict[str, DataFrame] = {}
    counts = []
    for name in DATABASE_TABLES:
        key, rows = TABLE_KEYS[name], load_table(spark, tables_dir, name)
        faults = store.replace(loading.linked_rejections(rows, name, known, as_of), f"{name}_quarantine")
        rejected = faults.groupBy(key).agg(F.bool_and("inherited").alias("inherited"))
        good = rows.where(F.col(key).isNotNull()).dropDuplicates([key]).join(rejected.hint("merge"), key, "left_anti").select(*rows.columns)
        if name == "workers":
            good = good.withColumn("role", canonical_role(F.col("role")))
        stored = store.replace(good, name)
        known[name] = (stored.select(F.col(key).alias("key"), F.lit(True).alias("stored"))
                       .union(rejected.where(F.col(key).isNotNull()).select(key, F.lit(False))))
        counts.append(stored.agg(F.count("*").alias("stored_count"))
                      .join(rejected.agg(F.count("*").alias("rejected_count"), F.count_if("inherited").alias("inherited_count")))
                      .select(F.lit(name).alias("table_name"), (F.col("stored_count") + F.col("rejected_count")).alias("row_count"),
                              "stored_count", "rejected_count", "inherited_count"))
    store.replace(loading.audit_rows(store.read("sale_records"), 0), "sale_audit")
    return store.replace(reduce(DataFrame.unionByName, counts), "load_counts")
