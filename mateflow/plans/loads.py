"""Loads that span several tables: deliveries with their sales, everything received, and the facts they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mateflow.operators import loading, reports
from mateflow.operators.common import one_per_key
from mateflow.operators.ranks import assign_ids
from mateflow.plans.reports import RECORDS_DATE
from mateflow.plans.writes import farm_for, load_incoming_harvests, log_sales, publish_reports
from mateflow.sources import SCHEMAS, FarmTables, load_table

_REJECTED_NOTES = T.StructType([T.StructField("note_id", T.LongType()), T.StructField("harvest_id", T.LongType()),
                                T.StructField("reason", T.StringType())])


def load_incoming_sales(spark: SparkSession, tables_dir: str, actor: str | None = None, at: dt.datetime | None = None,
                        farm: FarmTables | None = None) -> DataFrame:
    """Load new deliveries and their sales, which know each other only by the number of the delivery note.

    Deliveries are stored first and get ids in order of receipt, then note number. Their sales are linked to these
    ids, stored and logged. A delivery that names no stored harvest is quarantined for good; a sale is looked at
    again in every load, because its delivery may arrive after it. Returns the loaded sales.
    """
    farm = farm or farm_for(spark, tables_dir)
    notes, lines, buyers = (load_table(spark, tables_dir, t) for t in ("incoming_deliveries", "incoming_sales", "buyers"))

    refused = farm.store.read("deliveries_quarantine", _REJECTED_NOTES)
    known = farm.added("deliveries", SCHEMAS["delivery_loads"])
    undecided = loading.unseen(loading.unseen(notes, known, "note_id"), refused, "note_id").checkpoint()
    if not undecided.isEmpty():
        rejected = loading.delivery_rejections(undecided, farm.read("harvests")).checkpoint()
        farm.add("deliveries", loading.unseen(undecided, rejected, "note_id"), "note_id", ["received_at", "note_id"])
        farm.store.append(rejected, "deliveries_quarantine")

    flagged = loading.incoming_sale_rules(lines, farm.added("deliveries", SCHEMAS["delivery_loads"]), buyers).checkpoint()
    farm.store.replace(loading.incoming_sale_rejections(flagged), "incoming_sales_quarantine")
    accepted = loading.accepted_incoming_sales(flagged)
    new = loading.unseen(accepted, farm.added("sale_records", SCHEMAS["sale_loads"]), "line_id")
    farm.add("sale_records", new, "line_id", ["recorded_at", "line_id"])
    loaded = farm.added("sale_records", SCHEMAS["sale_loads"])
    log_sales(farm, loaded, farm.added("sale_audit"), actor, at)
    return loaded.join(accepted.select("line_id"), "line_id", "left_semi").select(*SCHEMAS["sale_loads"].names)


def lot_standing(farm: FarmTables, lots: DataFrame) -> DataFrame:
    """Kilos harvested, delivered and sold per lot over the farm's tables, and what part of it was loaded."""
    loaded = lambda table, key, *columns: (
        one_per_key(load_table(farm.spark, farm.tables_dir, table), key, *columns).withColumn("loaded", F.lit(False))
        .unionByName(farm.added(table).select(key, *columns).withColumn("loaded", F.lit(True))))
    part = lambda column: F.sum(F.when(F.col("loaded"), F.col(column)))
    sales = loaded("sale_records", "sale_id", "delivery_id", "amount").groupBy("delivery_id").agg(
        F.sum("amount").alias("sold"), part("amount").alias("sold_loaded"))
    deliveries = (loaded("deliveries", "delivery_id", "harvest_id", "kilos_delivered").join(sales, "delivery_id", "left")
                  .groupBy("harvest_id").agg(F.sum("kilos_delivered").alias("delivered"), F.sum("sold").alias("sold"),
                                             F.sum("sold_loaded").alias("sold_loaded")))
    harvests = loaded("harvests", "harvest_id", "lot_id", "kilos").where(F.col("lot_id").isNotNull())
    whole = lambda total, kind: F.coalesce(total, F.lit(0)).cast(kind)
    per_lot = harvests.join(deliveries, "harvest_id", "left").groupBy("lot_id").agg(
        whole(F.sum("kilos"), "bigint").alias("harvested_kilos"), whole(F.sum("delivered"), "bigint").alias("delivered_kilos"),
        whole(F.sum("sold"), "decimal(22,2)").alias("sold_amount"), whole(part("kilos"), "bigint").alias("loaded_kilos"),
        whole(F.sum("sold_loaded"), "decimal(22,2)").alias("loaded_amount"))
    return per_lot.join(lots.select("lot_id"), "lot_id", "left_semi")


def load_all_incoming(spark: SparkSession, tables_dir: str, as_of: dt.date = RECORDS_DATE, actor: str | None = None,
                      at: dt.datetime | None = None, farm: FarmTables | None = None) -> DataFrame:
    """Load all received deliveries, sales and harvests into the farm, complete its audit log and publish its reports.

    Each step adds only what isn't there yet, so a load that stopped midway is finished by running it again. The
    published reports change once everything is loaded. Returns where each lot then stands.
    """
    farm = farm or farm_for(spark, tables_dir)
    load_incoming_sales(spark, tables_dir, actor, at, farm)  # first: a delivery can't name a harvest of this load
    load_incoming_harvests(spark, tables_dir, as_of, farm=farm)
    log_sales(farm, farm.read("sale_records"), farm.read("sale_audit"), actor, at)
    publish_reports(spark, tables_dir, farm=farm)
    return farm.store.replace(lot_standing(farm, load_table(spark, tables_dir, "lots")), "lot_standing")


def refresh_yield_facts(spark: SparkSession, tables_dir: str, farm: FarmTables | None = None) -> DataFrame:
    """Bring the yield facts up to date with newly received sales, touching only the facts that these change.

    The facts of the tables that came in are computed once. A loaded sale adds its amount to the fact of its lot,
    buyer and worker, and its harvest's kilos unless that buyer had bought of this harvest before. Facts keep their
    ``fact_id``. Returns the facts that are new or differ from those of the tables that came in.
    """
    farm = farm or farm_for(spark, tables_dir)
    harvests, deliveries, sales, lots = (load_table(spark, tables_dir, t) for t in ("harvests", "deliveries", "sale_records", "lots"))
    load_incoming_sales(spark, tables_dir, farm=farm)
    grain, columns = ["lot_id", "buyer_id", "worker_id"], SCHEMAS["yield_facts"].names
    fact_order = lambda: [F.asc_nulls_first(c) for c in grain]
    if not farm.store.exists("received_yield_facts"):
        facts = reports.yield_facts(harvests, deliveries, sales, lots).withColumn("total_amount", F.col("total_amount").cast("decimal(22,2)"))
        farm.store.replace(assign_ids(facts, fact_order(), "fact_id").select(columns), "received_yield_facts")
    before = farm.store.read("received_yield_facts", SCHEMAS["yield_facts"])

    # Only harvests that a loaded sale reaches can change a fact.
    new = farm.added("sale_records").join(farm.added("deliveries").select("delivery_id", "harvest_id"), "delivery_id")
    sold = new.groupBy("harvest_id", "buyer_id").agg(F.sum("amount").alias("amount"), F.max("sold_on").alias("last_sold_on"))
    reached = one_per_key(deliveries, "delivery_id", "harvest_id").join(sold.select("harvest_id").distinct(), "harvest_id", "left_semi")
    earlier = (one_per_key(sales, "sale_id", "delivery_id", "buyer_id").join(reached, "delivery_id")
               .select(F.col("harvest_id").alias("_harvest"), F.col("buyer_id").alias("_buyer")).distinct().withColumn("_counted", F.lit(True)))
    kilos = F.when(F.col("_counted").isNull(), F.col("kilos"))
    change = (sold.join(earlier, (F.col("harvest_id") == F.col("_harvest")) & F.col("buyer_id").eqNullSafe(F.col("_buyer")), "left")
              .join(one_per_key(farm.read("harvests"), "harvest_id", "lot_id", "worker_id", "kilos"), "harvest_id")
              .groupBy(*[F.col(c).alias(f"_{c}") for c in grain])
              .agg(F.max("last_sold_on").alias("_sold_on"), F.sum(kilos).alias("_kilos"), F.sum("amount").alias("_amount")))

    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in grain]
    plus = lambda a, b: F.when(F.col(a).isNotNull() | F.col(b).isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    after = (change.join(before, same, "left")
             .select("fact_id", *[F.col(f"_{c}").alias(c) for c in grain], F.greatest("processed_on", "_sold_on").alias("new_processed_on"),
                     plus("total_kilos", "_kilos").cast("bigint").alias("new_kilos"), plus("total_amount", "_amount").cast("decimal(22,2)").alias("new_amount"),
                     "processed_on", "total_kilos", "total_amount")
             .where(F.col("fact_id").isNull() | ~(F.col("processed_on").eqNullSafe(F.col("new_processed_on")) & F.col("total_kilos").eqNullSafe(F.col("new_kilos"))
                                                  & F.col("total_amount").eqNullSafe(F.col("new_amount")))))
    changed = (after.join(lots.select("lot_id", "hectares"), "lot_id", "left")
               .select("fact_id", *grain, F.col("fact_id").isNull().alias("is_new"), F.col("new_processed_on").alias("processed_on"),
                       F.col("new_kilos").alias("total_kilos"), F.col("new_amount").alias("total_amount"),
                       (F.coalesce("new_amount", F.lit(0)) - F.coalesce("total_amount", F.lit(0))).cast("decimal(22,2)").alias("added_amount"),
                       reports.per_hectare(F.col("new_kilos"), F.col("hectares")).alias("yield_per_hectare")).checkpoint())
    last = loading.max_id((before, "fact_id"))
    new_facts = assign_ids(changed.where("is_new").drop("fact_id"), fact_order(), "fact_id", last)
    kept = before.join(changed.select("fact_id").where("fact_id is not null"), "fact_id", "left_anti")
    farm.store.replace(kept.select(columns).union(changed.where("not is_new").select(columns)).union(new_facts.select(columns)), "yield_facts")
    return changed.select(*grain, "is_new", "processed_on", "total_kilos", "total_amount", "added_amount", "yield_per_hectare")
