"""DuckDB SQL that states what the follow-up reports return, for the tests. It compares every pair of rows."""

UNSOLD_STOCK_BY_MONTH_SQL = """
WITH c AS (SELECT LEAST(last_day(CAST(m AS DATE)), DATE '2026-01-21') AS closing_day
           FROM generate_series(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS g(m)),
     s AS (SELECT delivery_id, MIN(COALESCE(sold_on, CAST(recorded_at AS DATE))) AS sold FROM sale_records GROUP BY 1),
     d AS (SELECT DISTINCT d.delivery_id, delivered_on, kilos_delivered, sold FROM deliveries d LEFT JOIN s ON s.delivery_id = d.delivery_id)
SELECT closing_day, COUNT(delivery_id) AS delivery_count, CAST(COALESCE(SUM(kilos_delivered), 0) AS BIGINT) AS total_kilos,
       MIN(delivered_on) AS oldest_delivered_on
FROM c LEFT JOIN d ON delivered_on <= closing_day AND (sold IS NULL OR sold > closing_day) GROUP BY 1
"""

TREATMENT_RECALL_SQL = """
WITH t AS (SELECT DISTINCT lot_id, done_on FROM (SELECT *, nfc_normalize(lower(description)) AS d FROM tasks)
           WHERE contains(d, 'control de plagas') OR contains(d, 'control de hormigas') OR contains(d, 'aplicación de herbicida')),
     a AS (SELECT h.harvest_id, h.lot_id, h.harvested_on, MAX(t.done_on) AS treated_on
           FROM (SELECT DISTINCT harvest_id, lot_id, harvested_on FROM harvests) h
           JOIN t ON t.lot_id = h.lot_id AND t.done_on BETWEEN h.harvested_on - 30 AND h.harvested_on GROUP BY 1, 2, 3)
SELECT sale_id, buyer_id, sold_on, a.harvest_id, lot_id, harvested_on, treated_on
FROM (SELECT DISTINCT sale_id, delivery_id, buyer_id, sold_on FROM sale_records) s
JOIN (SELECT DISTINCT delivery_id, harvest_id FROM deliveries) d ON d.delivery_id = s.delivery_id JOIN a ON a.harvest_id = d.harvest_id
"""

HARVESTS_AFTER_FIELD_WORK_SQL = """
WITH w AS (SELECT DISTINCT nfc_normalize(lower(trim(description))) AS work, lot_id, done_on FROM tasks WHERE trim(description) <> ''),
     h AS (SELECT DISTINCT harvest_id, lot_id, harvested_on, kilos FROM harvests
           WHERE lot_id IS NOT NULL AND harvested_on IS NOT NULL AND kilos IS NOT NULL),
     u AS (SELECT lot_id, month(harvested_on) AS m, median(kilos) AS usual FROM h GROUP BY 1, 2),
     f AS (SELECT DISTINCT work, harvest_id, kilos > usual AS above FROM h JOIN u ON u.lot_id = h.lot_id AND u.m = month(h.harvested_on)
           JOIN w ON w.lot_id = h.lot_id AND w.done_on BETWEEN h.harvested_on - 30 AND h.harvested_on)
SELECT work, COUNT(*) AS harvest_count, COUNT(*) FILTER (WHERE above) AS above_count,
       CAST(COUNT(*) FILTER (WHERE above) AS DOUBLE) / COUNT(*) AS above_share FROM f GROUP BY 1
"""

PRODUCTION_REVISIONS_SQL = """
WITH g AS (SELECT CAST(date_trunc('month', harvested_on) AS DATE) AS month_start,
                  CAST(GREATEST(date_diff('month', harvested_on, CAST(recorded_at AS DATE)), 0) AS INTEGER) AS months_late,
                  COUNT(*) AS harvest_count, CAST(COALESCE(SUM(kilos), 0) AS BIGINT) AS added_kilos
           FROM (SELECT DISTINCT harvest_id, harvested_on, recorded_at, kilos FROM harvests WHERE harvested_on IS NOT NULL) GROUP BY 1, 2)
SELECT a.*, k.known_kilos, CASE WHEN k.total > 0 THEN CAST(k.known_kilos AS DOUBLE) / k.total END AS known_share
FROM g a JOIN (SELECT a.month_start, a.months_late, CAST(SUM(b.added_kilos) FILTER (WHERE b.months_late <= a.months_late) AS BIGINT) AS known_kilos,
                      SUM(b.added_kilos) AS total FROM g a JOIN g b ON b.month_start = a.month_start GROUP BY 1, 2) k
  ON k.month_start = a.month_start AND k.months_late = a.months_late
"""

MERGE_BUYERS_SQL = """
WITH n AS (SELECT buyer_id, NULLIF(nfc_normalize(lower(trim(buyer_name))), '') AS name FROM buyers)
SELECT a.buyer_id, COALESCE((SELECT MIN(b.buyer_id) FROM n b WHERE b.name = a.name), a.buyer_id) AS kept_buyer_id,
       (SELECT COUNT(DISTINCT sale_id) FROM sale_records s WHERE s.buyer_id = a.buyer_id) AS sale_count
FROM n a
"""
