"""DuckDB SQL stating what the quality checks return, over views named after the tables."""

_KEYS = [("lots", "lot_id"), ("workers", "worker_id"), ("buyers", "buyer_id"), ("harvests", "harvest_id"),
         ("deliveries", "delivery_id"), ("sale_records", "sale_id"), ("sale_audit", "log_id"),
         ("tasks", "task_id"), ("incoming_harvests", "line_id")]

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, "
    f"CASE WHEN {k} IS NULL THEN 'null' ELSE 'repeated' END AS reason, COUNT(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in _KEYS)

_FKS = [("harvests", "harvest_id", "lot_id", "lots"), ("harvests", "harvest_id", "worker_id", "workers"),
        ("deliveries", "delivery_id", "harvest_id", "harvests"), ("sale_records", "sale_id", "delivery_id", "deliveries"),
        ("sale_records", "sale_id", "buyer_id", "buyers"), ("tasks", "task_id", "lot_id", "lots"),
        ("tasks", "task_id", "worker_id", "workers"), ("incoming_harvests", "line_id", "lot_id", "lots"),
        ("incoming_harvests", "line_id", "worker_id", "workers")]
_PK = dict(_KEYS)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS child_table, '{fk}' AS fk_column, {ck} AS child_id, {fk} AS missing_value "
    f"FROM {c} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {_PK[p]} FROM {p} WHERE {_PK[p]} IS NOT NULL)"
    for c, ck, fk, p in _FKS)

_TEXT = [("lots", "lot_id", "lot_name", 30), ("lots", "lot_id", "location", 50), ("workers", "worker_id", "full_name", 50),
         ("workers", "worker_id", "status", 20), ("buyers", "buyer_id", "buyer_name", 70),
         ("sale_records", "sale_id", "payment_method", 50), ("tasks", "task_id", "description", 50)]

BOUND_VIOLATIONS_SQL = "\nUNION\n".join(
    [f"SELECT '{t}' AS table_name, {k} AS row_id, '{c}' AS column_name, 'too_long' AS reason, "
     f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}" for t, k, c, n in _TEXT]
    + ["SELECT 'sale_records', sale_id, 'amount', 'out_of_range', CAST(NULL AS INTEGER) FROM sale_records "
       "WHERE amount < -99999999.99 OR amount > 99999999.99"])

ROLE_DOMAIN_VIOLATIONS_SQL = """
SELECT worker_id, role, CASE WHEN role IS NULL THEN 'null' ELSE 'not_in_domain' END AS reason
FROM workers
WHERE role IS NULL
   OR strip_accents(lower(nfc_normalize(trim(role)))) NOT IN ('capataz', 'cosechero', 'administrativo', 'encargado')
"""

FUTURE_HARVESTS_SQL = """
SELECT DISTINCT harvest_id, lot_id, worker_id, harvested_on, kilos FROM harvests WHERE harvested_on > DATE '2026-01-21'
"""

UNAUDITED_SALES_SQL = """
SELECT DISTINCT sale_id, sold_on, recorded_at FROM sale_records
WHERE sale_id NOT IN (SELECT sale_id FROM sale_audit)
"""

ORPHAN_AUDIT_ROWS_SQL = """
SELECT log_id, sale_id, actor, logged_at FROM sale_audit
WHERE sale_id NOT IN (SELECT sale_id FROM sale_records)
"""

REPEATED_AUDIT_ROWS_SQL = """
SELECT sale_id, COUNT(*) AS audit_count, arg_min(log_id, (logged_at, log_id)) AS first_log_id,
       MIN(logged_at) AS first_logged_at, MAX(logged_at) AS last_logged_at
FROM sale_audit GROUP BY 1 HAVING COUNT(*) >= 2
"""

OVER_DELIVERED_HARVESTS_SQL = """
WITH d AS (SELECT harvest_id, CAST(SUM(kilos_delivered) AS BIGINT) AS delivered_kilos, COUNT(*) AS delivery_count
           FROM (SELECT DISTINCT * FROM deliveries) WHERE harvest_id IS NOT NULL GROUP BY 1)
SELECT h.harvest_id, h.kilos, d.delivered_kilos, d.delivery_count
FROM (SELECT DISTINCT * FROM harvests) h JOIN d ON h.harvest_id = d.harvest_id
WHERE h.kilos IS NOT NULL AND d.delivered_kilos IS NOT NULL AND d.delivered_kilos > h.kilos
"""
