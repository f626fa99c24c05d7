"""Validated loading: the insert-time rules of the business model applied to whole batches.

A batch is split into accepted rows and rejections (one row per broken rule, with a reason). The
loaders either quarantine the rejections and store the rest, or, in ``"fail"`` mode, store nothing
when any row is rejected, as a failing INSERT statement does.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mateflow.functions import canonical_role, char_length
from mateflow.operators.common import with_known_flag
from mateflow.operators.ranks import assign_ids
from mateflow.sources.schemas import AMOUNT_MAX, AMOUNT_MIN, FOREIGN_KEYS, TABLE_KEYS, TEXT_BOUNDS

MODES = ("quarantine", "fail")


def check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def _rejections(df: DataFrame, key_cols: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per row and broken rule: ``rules`` maps a reason to a 'rule broken' condition."""
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))
                                        for reason, cond in rules]))
    return df.select(*key_cols, F.explode(reasons).alias("reason"))


def incoming_rules(incoming: DataFrame, lots: DataFrame, workers: DataFrame, as_of: dt.date) -> DataFrame:
    """Incoming harvest lines with one flag per load rule (true when the rule is broken)."""
    flagged = with_known_flag(incoming, "lot_id", lots, "lot_id", "_lot_ok")
    flagged = with_known_flag(flagged, "worker_id", workers, "worker_id", "_worker_ok")
    return (flagged.withColumn("unknown_lot", ~F.col("_lot_ok"))
            .withColumn("unknown_worker", ~F.col("_worker_ok"))
            .withColumn("future_harvest", F.coalesce(F.col("harvested_on") > F.lit(as_of), F.lit(False)))
            .drop("_lot_ok", "_worker_ok"))


def incoming_rejections(incoming: DataFrame, lots: DataFrame, workers: DataFrame, as_of: dt.date) -> DataFrame:
    """Rejected incoming lines, one row per line and broken rule, with the line's key values."""
    flagged = incoming_rules(incoming, lots, workers, as_of)
    return (_rejections(flagged, ["line_id", "batch_no", "lot_id", "worker_id", "harvested_on"],
                        [(r, F.col(r)) for r in ("unknown_lot", "unknown_worker", "future_harvest")])
            .select("line_id", "batch_no", "reason", "lot_id", "worker_id", "harvested_on"))


def accepted_incoming(incoming: DataFrame, lots: DataFrame, workers: DataFrame, as_of: dt.date) -> DataFrame:
    """Incoming lines that break no load rule (nulls break none; re-sent copies are separate lines)."""
    flagged = incoming_rules(incoming, lots, workers, as_of)
    return (flagged.where(~(F.col("unknown_lot") | F.col("unknown_worker") | F.col("future_harvest")))
            .select(*incoming.columns))


def sale_rules(sales: DataFrame, deliveries: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct sales with one flag per storage rule (true when broken)."""
    s = sales.dropDuplicates(["sale_id"])
    s = with_known_flag(s, "delivery_id", deliveries, "delivery_id", "_delivery_ok")
    s = with_known_flag(s, "buyer_id", buyers, "buyer_id", "_buyer_ok")
    amount = F.col("amount")
    return (s.withColumn("unknown_delivery", ~F.col("_delivery_ok"))
            .withColumn("unknown_buyer", ~F.col("_buyer_ok"))
            .withColumn("amount_out_of_range", (amount < F.lit(AMOUNT_MIN).cast("decimal(10,2)"))
                        | (amount > F.lit(AMOUNT_MAX).cast("decimal(10,2)")))
            .withColumn("payment_method_too_long", char_length(F.col("payment_method")) > 50)
            .drop("_delivery_ok", "_buyer_ok"))


_SALE_REASONS = ("unknown_delivery", "unknown_buyer", "amount_out_of_range", "payment_method_too_long")


def accepted_sales(sales: DataFrame, deliveries: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sales that pass every rule, typed as the sales table (amount as DECIMAL(10,2))."""
    flagged = sale_rules(sales, deliveries, buyers)
    broken = reduce(lambda a, b: a | b, [F.coalesce(F.col(r), F.lit(False)) for r in _SALE_REASONS])
    return (flagged.where(~broken)
            .select("sale_id", "delivery_id", "buyer_id", "sold_on", F.col("amount").cast("decimal(10,2)"),
                    "payment_method", "recorded_at"))


def sale_rejections(sales: DataFrame, deliveries: DataFrame, buyers: DataFrame) -> DataFrame:
    """Rejected sales, one row per sale and broken rule."""
    flagged = sale_rules(sales, deliveries, buyers)
    return _rejections(flagged, ["sale_id"], [(r, F.col(r)) for r in _SALE_REASONS])


def delivery_rejections(notes: DataFrame, harvests: DataFrame) -> DataFrame:
    """Incoming delivery notes that name no stored harvest."""
    flagged = with_known_flag(notes, "harvest_id", harvests, "harvest_id", "_harvest_ok")
    return flagged.where(~F.col("_harvest_ok")).select("note_id", "harvest_id", F.lit("unknown_harvest").alias("reason"))


def incoming_sale_rules(lines: DataFrame, deliveries: DataFrame, buyers: DataFrame) -> DataFrame:
    """Incoming sales with the ``delivery_id`` that their note was stored under, and one flag per broken rule."""
    stored = deliveries.select("note_id", "delivery_id")
    s = with_known_flag(lines.join(stored, "note_id", "left"), "buyer_id", buyers, "buyer_id", "_buyer_ok")
    return (s.withColumn("unknown_note", F.col("note_id").isNotNull() & F.col("delivery_id").isNull())
            .withColumn("unknown_buyer", ~F.col("_buyer_ok"))
            .withColumn("amount_out_of_range", ~F.coalesce(F.col("amount").between(
                *(F.lit(end).cast("decimal(10,2)") for end in (AMOUNT_MIN, AMOUNT_MAX))), F.lit(True)))
            .withColumn("payment_method_too_long", F.coalesce(char_length(F.col("payment_method")) > 50, F.lit(False)))
            .drop("_buyer_ok"))


_INCOMING_SALE_REASONS = ("unknown_note", "unknown_buyer", "amount_out_of_range", "payment_method_too_long")


def accepted_incoming_sales(flagged: DataFrame) -> DataFrame:
    """Incoming sales that break no rule, as rows of the sales table that don't have an id yet."""
    broken = reduce(lambda a, b: a | b, [F.col(r) for r in _INCOMING_SALE_REASONS])
    return flagged.where(~broken).select("line_id", "delivery_id", "buyer_id", "sold_on", F.col("amount").cast("decimal(10,2)"),
                                         "payment_method", F.col("received_at").alias("recorded_at"))


def incoming_sale_rejections(flagged: DataFrame) -> DataFrame:
    return _rejections(flagged, ["line_id", "note_id"], [(r, F.col(r)) for r in _INCOMING_SALE_REASONS])


def task_rules(tasks: DataFrame, lots: DataFrame, workers: DataFrame) -> DataFrame:
    t = with_known_flag(tasks, "lot_id", lots, "lot_id", "_lot_ok")
    t = with_known_flag(t, "worker_id", workers, "worker_id", "_worker_ok")
    return (t.withColumn("unknown_lot", ~F.col("_lot_ok"))
            .withColumn("unknown_worker", ~F.col("_worker_ok"))
            .withColumn("description_too_long", char_length(F.col("description")) > 50)
            .drop("_lot_ok", "_worker_ok"))


_TASK_REASONS = ("unknown_lot", "unknown_worker", "description_too_long")


def accepted_tasks(tasks: DataFrame, lots: DataFrame, workers: DataFrame) -> DataFrame:
    """Task registrations whose lot and worker exist (or are null) and whose description fits."""
    flagged = task_rules(tasks, lots, workers)
    broken = reduce(lambda a, b: a | b, [F.coalesce(F.col(r), F.lit(False)) for r in _TASK_REASONS])
    return flagged.where(~broken).select(*tasks.columns)


def task_rejections(tasks: DataFrame, lots: DataFrame, workers: DataFrame) -> DataFrame:
    flagged = task_rules(tasks, lots, workers)
    return _rejections(flagged, ["task_id"], [(r, F.col(r)) for r in _TASK_REASONS])


def migrated_workers(workers: DataFrame) -> DataFrame:
    """Workers whose role names an allowed role, with the role in its declared spelling."""
    return (workers.withColumn("_canon", canonical_role(F.col("role")))
            .where(F.col("_canon").isNotNull())
            .select("worker_id", "full_name", F.col("_canon").alias("role"), "started_on", "status"))


def worker_rejections(workers: DataFrame) -> DataFrame:
    """Workers the role migration rejects: a null role, or one naming no allowed role."""
    return (workers.withColumn("_canon", canonical_role(F.col("role")))
            .where(F.col("_canon").isNull())
            .select("worker_id", "role",
                    F.when(F.col("role").isNull(), F.lit("null")).otherwise(F.lit("not_in_domain")).alias("reason")))


def logged_at(at: dt.datetime | None) -> Column:
    """The audit time: ``at`` (or the current local time) truncated to whole seconds, without zone."""
    # A wall-clock time without zone: built from its text, so no session or process time zone applies.
    ts = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def _new_entry(actor: str | None, at: dt.datetime | None) -> list[Column]:
    who = F.lit(actor) if actor is not None else F.current_user()
    return [F.lit("INSERT").alias("action"), who.alias("actor"), logged_at(at).alias("logged_at")]


def _sales_to_log(sale_ids: DataFrame) -> DataFrame:
    return sale_ids.select("sale_id").where(F.col("sale_id").isNotNull()).distinct()


def audit_entries(sale_ids: DataFrame, actor: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """One INSERT audit row per distinct sale id, without a log id yet.

    ``actor`` defaults to the session user, as the insert trigger records the connected account.
    """
    return _sales_to_log(sale_ids).select("sale_id", *_new_entry(actor, at))


def audit_rows(sale_ids: DataFrame, after_log_id: int | Column, actor: str | None = None,
               at: dt.datetime | None = None) -> DataFrame:
    """Audit rows with consecutive log ids after ``after_log_id``."""
    numbered = assign_ids(_sales_to_log(sale_ids), [F.col("sale_id").asc()], "log_id", after_log_id)
    return numbered.select("log_id", "sale_id", *_new_entry(actor, at))


def max_id(*frames_and_cols: tuple[DataFrame, str]) -> int:
    """The largest id over several tables (0 when all are empty): a single aggregate per table."""
    values = [df.agg(F.max(col)).first()[0] for df, col in frames_and_cols]
    return max([v for v in values if v is not None], default=0)


def unseen(rows: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Rows whose key does not occur in ``seen``: what a re-run still has to write."""
    return rows.join(seen.select(key).distinct(), key, "left_anti")


__all__ = ["MODES", "accepted_incoming", "incoming_rejections", "accepted_sales",
           "sale_rejections", "accepted_tasks", "task_rejections", "migrated_workers", "worker_rejections",
           "audit_entries", "audit_rows", "logged_at", "max_id", "unseen", "batch_rejections", "linked_rejections"]


def value_rules(table: str, as_of: dt.date | None = None) -> list[tuple[str, Column]]:
    """The declared rules that a row of ``table`` keeps or breaks by its own values: reasons and 'rule broken' conditions."""
    rules = [(f"{column}_too_long", char_length(F.col(column)) > bound) for t, column, bound in TEXT_BOUNDS if t == table]
    if table in ("sale_records", "sales"):
        rules.append(("amount_out_of_range", (F.col("amount") < F.lit(AMOUNT_MIN).cast("decimal(10,2)"))
                      | (F.col("amount") > F.lit(AMOUNT_MAX).cast("decimal(10,2)"))))
    if table == "workers":
        rules.append(("role_not_in_domain", canonical_role(F.col("role")).isNull()))
    if table == "harvests" and as_of is not None:
        rules.append(("future_harvest", F.col("harvested_on") > F.lit(as_of)))
    return rules


def linked_rejections(rows: DataFrame, table: str, parents: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Every declared rule that rows of ``table`` break when all tables are loaded together, parents first.

    ``parents`` gives each parent table's keys once, as ``key``, and whether the row was ``stored``. Returns the table's
    key, ``reason`` and ``inherited``: whether the rule is only broken because the parent was rejected. Rows may come
    repeatedly. Only keys take part in the joins, and only rejected rows are freed of copies.
    """
    key = TABLE_KEYS[table]
    fault = lambda broken, reason, inherited: F.when(F.coalesce(broken, F.lit(False)), F.struct(F.lit(reason).alias("reason"), inherited.alias("inherited")))
    own = F.array_compact(F.array(*[fault(broken, reason, F.lit(False)) for reason, broken in
                                    [("null_key", F.col(key).isNull()), *value_rules(table, as_of)]]))
    links = [(fk, parent) for child, fk, parent in FOREIGN_KEYS if child == table and parent in parents]
    checked = rows.select(key, *[fk for fk, _ in links], own.alias("_faults"))
    for fk, parent in links:
        known = parents[parent].select(F.col("key").alias("_key"), F.col("stored").alias("_stored"))
        unknown = F.array_compact(F.array(fault(F.col(fk).isNotNull() & ~F.coalesce("_stored", F.lit(False)), f"unknown_{fk}",
                                                F.col("_stored").isNotNull())))
        checked = (checked.join(known, F.col(fk) == F.col("_key"), "left").withColumn("_faults", F.concat("_faults", unknown))
                   .drop(fk, "_key", "_stored"))
    return checked.select(key, F.explode("_faults").alias("_fault")).select(key, "_fault.reason", "_fault.inherited").distinct()


def batch_rejections(batch: DataFrame, table: str, parents: dict[str, DataFrame],
                     stored: DataFrame | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Every declared rule a batch of ``table`` rows breaks, one row per row key and reason.

    The rules come from the table's declarations: its primary key (not null, once in the batch, not
    already stored), its foreign keys (a non-null value must name a row of the parent given in
    ``parents``), its text bounds, the money range, the worker-role list, and for harvests no harvest day
    after ``as_of``. Parents that are not given are not checked.
    """
    key = TABLE_KEYS[table]
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    flagged = batch.join(counts, batch[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    rules: list[tuple[str, Column]] = [("null_key", F.col(key).isNull()), ("repeated_key", F.col("_n") > 1)]
    if stored is not None:
        seen = stored.select(F.col(key).alias("_stored_key")).distinct().withColumn("_is_stored", F.lit(True))
        flagged = flagged.join(seen, flagged[key] == seen["_stored_key"], "left").drop("_stored_key")
        rules.append(("existing_key", F.col("_is_stored")))
    for child, fk, parent in FOREIGN_KEYS:
        if child == table and parent in parents:
            flagged = with_known_flag(flagged, fk, parents[parent], TABLE_KEYS[parent], f"_{fk}_ok")
            rules.append((f"unknown_{fk}", ~F.col(f"_{fk}_ok")))
    rules += value_rules(table, as_of)
    return _rejections(flagged, [key], rules).distinct()
