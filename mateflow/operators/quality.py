"""Data-quality checks: the constraints of the business model, run as jobs that return violations.

The business model rejects a bad row at insert time (primary and foreign keys, column widths, the role
list, no harvest dated in the future). Parquet stores whatever it is given, so each rule becomes a job
that returns the violating rows with a reason, and the loaders use the same rules to quarantine rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mateflow.functions import canonical_role, char_length
from mateflow.operators.common import one_per_key, with_known_flag
from mateflow.sources.schemas import AMOUNT_MAX, AMOUNT_MIN, FOREIGN_KEYS, TABLE_KEYS, TEXT_BOUNDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations_of(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values of one table that are null or occur in two or more rows (copies included).

    One aggregation per table: the null group of ``groupBy`` counts the null keys.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
                    "row_count"))


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys in every given table (the key is the table's first column)."""
    return _union([key_violations_of(df.select(TABLE_KEYS[name]), name, TABLE_KEYS[name])
                   for name, df in tables.items()])


def orphans_of(child: DataFrame, child_table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null foreign key names no parent row; a null foreign key never is one."""
    child_key = TABLE_KEYS[child_table]
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return (child.select(child_key, fk).where(F.col(fk).isNotNull())
            .join(parents, fk, "left_anti")
            .distinct()
            .select(F.lit(child_table).alias("child_table"), F.lit(fk).alias("fk_column"),
                    F.col(child_key).alias("child_id"), F.col(fk).alias("missing_value")))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values that point to no parent row, for every declared foreign key."""
    frames = [orphans_of(tables[child], child, fk, tables[parent], TABLE_KEYS[parent])
              for child, fk, parent in FOREIGN_KEYS if child in tables and parent in tables]
    return _union(frames)


def bound_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that break a declared bound: over-long text ('too_long') or money out of range."""
    frames = []
    for table, column, bound in TEXT_BOUNDS:
        if table not in tables:
            continue
        key = TABLE_KEYS[table]
        frames.append(tables[table].select(key, column)
                      .where(char_length(F.col(column)) > bound)
                      .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                              F.lit(column).alias("column_name"), F.lit("too_long").alias("reason"),
                              char_length(F.col(column)).cast("int").alias("length")))
    if "sale_records" in tables:
        amount = F.col("amount")
        frames.append(tables["sale_records"].select("sale_id", "amount")
                      .where((amount < F.lit(AMOUNT_MIN).cast("decimal(10,2)"))
                             | (amount > F.lit(AMOUNT_MAX).cast("decimal(10,2)")))
                      .select(F.lit("sale_records").alias("table_name"), F.col("sale_id").alias("row_id"),
                              F.lit("amount").alias("column_name"), F.lit("out_of_range").alias("reason"),
                              F.lit(None).cast("int").alias("length")))
    return _union(frames).distinct()


def role_domain_violations(workers: DataFrame) -> DataFrame:
    """Workers whose role is null ('null') or names none of the four roles ('not_in_domain')."""
    return (workers.select("worker_id", "role", canonical_role(F.col("role")).alias("_canon"))
            .where(F.col("_canon").isNull())
            .select("worker_id", "role",
                    F.when(F.col("role").isNull(), F.lit("null")).otherwise(F.lit("not_in_domain")).alias("reason")))


def future_harvests(harvests: DataFrame, as_of: dt.date) -> DataFrame:
    """Stored harvests dated after ``as_of``, which the insert check refuses. Today and null pass."""
    return (one_per_key(harvests, "harvest_id", "lot_id", "worker_id", "harvested_on", "kilos")
            .where(F.col("harvested_on") > F.lit(as_of)))


def unaudited_sales(sales: DataFrame, audit: DataFrame) -> DataFrame:
    """Stored sales that have no row in the sale audit log."""
    return (one_per_key(sales, "sale_id", "sold_on", "recorded_at")
            .join(audit.select("sale_id").distinct(), "sale_id", "left_anti"))


def orphan_audit_rows(audit: DataFrame, sales: DataFrame) -> DataFrame:
    """Audit rows that name a sale that is not stored."""
    return (audit.select("log_id", "sale_id", "actor", "logged_at")
            .join(sales.select("sale_id").distinct(), "sale_id", "left_anti")
            .select("log_id", "sale_id", "actor", "logged_at"))


def repeated_audit_rows(audit: DataFrame) -> DataFrame:
    """Sales logged more than once, with the first log (earliest, then smallest id) and the span."""
    return (audit.groupBy("sale_id")
            .agg(F.count(F.lit(1)).alias("audit_count"),
                 F.min(F.struct("logged_at", "log_id")).alias("_first"),
                 F.max("logged_at").alias("last_logged_at"))
            .where(F.col("audit_count") >= 2)
            .select("sale_id", "audit_count", F.col("_first.log_id").alias("first_log_id"),
                    F.col("_first.logged_at").alias("first_logged_at"), "last_logged_at"))


def over_delivered_harvests(harvests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Harvests whose deliveries carry more kilos than were harvested (a report, not a rejection)."""
    per_harvest = (one_per_key(deliveries, "delivery_id", "harvest_id", "kilos_delivered")
                   .where(F.col("harvest_id").isNotNull())
                   .groupBy("harvest_id")
                   .agg(F.sum("kilos_delivered").alias("delivered_kilos"),
                        F.count(F.lit(1)).alias("delivery_count"))
                   .where(F.col("delivered_kilos").isNotNull()))
    h = one_per_key(harvests.where(F.col("kilos").isNotNull()), "harvest_id", "kilos")
    return (h.join(per_harvest, "harvest_id", "inner")
            .where(F.col("delivered_kilos") > F.col("kilos"))
            .select("harvest_id", "kilos", "delivered_kilos", "delivery_count"))


def _table_scorecard(name: str, df: DataFrame, tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """All checks of one table in a single pass: one row per check with its violation count and rows.

    Every row is flagged for every rule that applies to its table (parents are joined as distinct key
    sets), then the table is grouped once by its key: the group sizes give the key check and the row
    count, and each other check counts the keys with at least one flagged row, which is what the
    individual checks return for tables whose repeated rows are copies.
    """
    key = TABLE_KEYS[name]
    flags: list[tuple[str, F.Column]] = []
    flagged = df
    for child, fk, parent in FOREIGN_KEYS:
        if child == name and parent in tables:
            flagged = with_known_flag(flagged, fk, tables[parent], TABLE_KEYS[parent], f"_{fk}_ok")
            flags.append((f"orphan:{fk}", ~F.col(f"_{fk}_ok")))
    for t, column, bound in TEXT_BOUNDS:
        if t == name:
            flags.append((f"bound:{column}", char_length(F.col(column)) > bound))
    if name == "sale_records":
        flags.append(("bound:amount", (F.col("amount") < F.lit(AMOUNT_MIN).cast("decimal(10,2)"))
                      | (F.col("amount") > F.lit(AMOUNT_MAX).cast("decimal(10,2)"))))
        audited = tables["sale_audit"].select(F.col("sale_id").alias("_audited_id")).distinct() \
            .withColumn("_audited", F.lit(True))
        flagged = flagged.join(audited, flagged["sale_id"] == audited["_audited_id"], "left")
        flags.append(("unaudited:", F.col("_audited").isNull()))
    if name == "workers":
        flags.append(("domain:", canonical_role(F.col("role")).isNull()))
    if name == "harvests":
        flags.append(("future:", F.col("harvested_on") > F.lit(as_of)))
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(f"_f{i}") for i, (_, cond) in enumerate(flags)])
    repeated = F.col(key).isNull() | (F.col("_n") > 1)
    checks = sorted({label.split(":")[0] for label, _ in flags})
    totals = [F.sum(F.when(repeated, F.col("_n")).otherwise(0)).alias("key"), F.sum("_n").alias("_rows")]
    for check in checks:
        cols = [F.col(f"_f{i}") for i, (label, _) in enumerate(flags) if label.split(":")[0] == check]
        total = cols[0]
        for c in cols[1:]:
            total = total + c
        totals.append(F.sum(total).alias(check))
    summary = per_key.agg(*totals)
    names = ["key", *checks]
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("violations"))
                      for c in names])
    return summary.select(F.explode(pairs).alias("_c"), F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "_c.check_name", "_c.violations", "rows")


# The checks the scorecard reports, per table: key everywhere, then the table's own rules.
SCORECARD_CHECKS = ([(t, "key") for t in TABLE_KEYS]
                    + [(t, "orphan") for t in ["harvests", "deliveries", "sale_records", "tasks", "incoming_harvests"]]
                    + [(t, "bound") for t in ["lots", "workers", "buyers", "sale_records", "tasks"]]
                    + [("workers", "domain"), ("harvests", "future"), ("sale_records", "unaudited")])


def data_quality_summary(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """One scorecard: violation count and row count per table and check (0 when clean).

    Each table is read and grouped once for all of its checks, so the scorecard costs one aggregation
    per table plus the joins to parent keys, however many rules a table has.
    """
    cards = _union([_table_scorecard(name, df, tables, as_of) for name, df in tables.items()])
    wanted = {(t, c) for t, c in SCORECARD_CHECKS}
    keep = F.struct("table_name", "check_name").isin(*[F.struct(F.lit(t), F.lit(c)) for t, c in sorted(wanted)])
    return cards.where(keep).select("table_name", "check_name",
                                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"), "rows")
