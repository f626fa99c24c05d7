"""DuckDB SQL stating what the analytical reports return, over views named after the tables.

Date-relative statements use the default report day, 2026-01-21.
"""

UNSOLD_HARVESTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM harvests), d AS (SELECT DISTINCT * FROM deliveries),
reached AS (SELECT DISTINCT d.harvest_id FROM d JOIN sale_records s ON s.delivery_id = d.delivery_id)
SELECT h.harvest_id, h.lot_id, h.harvested_on, h.kilos,
       EXISTS (SELECT 1 FROM d WHERE d.harvest_id = h.harvest_id) AS delivered
FROM h WHERE h.harvest_id NOT IN (SELECT harvest_id FROM reached WHERE harvest_id IS NOT NULL)
"""

SALE_LINEAGE_SQL = """
SELECT s.sale_id, s.delivery_id, s.buyer_id, s.sold_on, s.amount, d.harvest_id, d.delivered_on,
       h.lot_id, h.worker_id, h.harvested_on
FROM (SELECT DISTINCT * FROM sale_records) s
LEFT JOIN (SELECT DISTINCT * FROM deliveries) d ON s.delivery_id = d.delivery_id
LEFT JOIN (SELECT DISTINCT * FROM harvests) h ON d.harvest_id = h.harvest_id
"""

WORKER_YEARLY_RANKING_SQL = """
WITH t AS (SELECT CAST(year(h.harvested_on) AS INTEGER) AS year, h.worker_id,
                  CAST(SUM(h.kilos) AS BIGINT) AS total_kilos, COUNT(*) AS harvest_count
           FROM (SELECT DISTINCT * FROM harvests) h
           WHERE h.harvested_on IS NOT NULL AND h.worker_id IN (SELECT worker_id FROM workers)
           GROUP BY 1, 2)
SELECT year, worker_id, total_kilos, harvest_count,
       CAST(RANK() OVER (PARTITION BY year ORDER BY total_kilos DESC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

TOP_LOTS_BY_YIELD_SQL = """
WITH t AS (SELECT l.lot_id, l.lot_name, l.hectares, CAST(SUM(h.kilos) AS BIGINT) AS total_kilos
           FROM (SELECT DISTINCT * FROM harvests) h JOIN lots l ON h.lot_id = l.lot_id
           WHERE l.hectares > 0 AND h.kilos IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY CAST(total_kilos AS DOUBLE) / CAST(hectares AS DOUBLE) DESC, lot_id) AS position,
             sign(total_kilos) * ((20000 * abs(CAST(total_kilos AS HUGEINT)) + CAST(hectares * 100 AS HUGEINT))
                                  // NULLIF(2 * CAST(hectares * 100 AS HUGEINT), 0)) AS hundredths
      FROM t)
SELECT CAST(position AS INTEGER) AS position, lot_id, lot_name, hectares, total_kilos,
       CAST(CAST(hundredths AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS yield_per_hectare
FROM r WHERE position <= 10 ORDER BY position
"""

CUMULATIVE_LOT_PRODUCTION_SQL = """
WITH m AS (SELECT lot_id, CAST(date_trunc('month', harvested_on) AS DATE) AS month_start,
                  CAST(COALESCE(SUM(kilos), 0) AS BIGINT) AS month_kilos
           FROM (SELECT DISTINCT * FROM harvests) WHERE lot_id IS NOT NULL AND harvested_on IS NOT NULL GROUP BY 1, 2)
SELECT lot_id, month_start, month_kilos,
       CAST(SUM(month_kilos) OVER (PARTITION BY lot_id ORDER BY month_start) AS BIGINT) AS running_kilos
FROM m
"""

BUYER_PURCHASE_SPAN_SQL = """
SELECT s.buyer_id, MIN(s.sold_on) AS first_sold_on, MAX(s.sold_on) AS last_sold_on, COUNT(*) AS sale_count,
       COUNT(DISTINCT date_trunc('month', s.sold_on)) AS active_months, CAST(SUM(s.amount) AS DECIMAL(22,2)) AS total_spent
FROM (SELECT DISTINCT * FROM sale_records) s WHERE s.buyer_id IN (SELECT buyer_id FROM buyers)
GROUP BY 1
"""

YIELD_BY_PLANT_AGE_SQL = """
SELECT CAST(trunc(((year(h.harvested_on) * 10000 + month(h.harvested_on) * 100 + day(h.harvested_on))
                 - (year(l.planted_on) * 10000 + month(l.planted_on) * 100 + day(l.planted_on))) / 10000.0) AS INTEGER) AS age_years,
       COUNT(*) AS harvest_count, CAST(SUM(h.kilos) AS BIGINT) AS total_kilos, AVG(h.kilos) AS avg_kilos
FROM (SELECT DISTINCT * FROM harvests) h JOIN lots l ON h.lot_id = l.lot_id
WHERE h.harvested_on IS NOT NULL AND l.planted_on IS NOT NULL GROUP BY 1
"""

TASK_ACTIVITY_BY_LOT_MONTH_SQL = """
WITH t AS (SELECT lot_id, CAST(date_trunc('month', done_on) AS DATE) AS month_start, COUNT(*) AS task_count,
                  COUNT(DISTINCT nfc_normalize(lower(trim(description)))) AS task_kinds
           FROM tasks WHERE lot_id IS NOT NULL AND done_on IS NOT NULL GROUP BY 1, 2),
h AS (SELECT lot_id, CAST(date_trunc('month', harvested_on) AS DATE) AS month_start, SUM(kilos) AS k
      FROM (SELECT DISTINCT * FROM harvests) WHERE lot_id IS NOT NULL AND harvested_on IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(t.lot_id, h.lot_id) AS lot_id, COALESCE(t.month_start, h.month_start) AS month_start,
       CAST(COALESCE(t.task_count, 0) AS BIGINT) AS task_count, CAST(COALESCE(t.task_kinds, 0) AS BIGINT) AS task_kinds,
       CAST(COALESCE(h.k, 0) AS BIGINT) AS harvest_kilos
FROM t FULL OUTER JOIN h ON t.lot_id = h.lot_id AND t.month_start = h.month_start
"""

TENURE_VS_OUTPUT_SQL = """
WITH w AS (SELECT worker_id,
                  CAST(trunc((20260121 - (year(started_on) * 10000 + month(started_on) * 100 + day(started_on))) / 10000.0)
                       AS INTEGER) AS years FROM workers),
p AS (SELECT worker_id, COUNT(*) AS n, SUM(kilos) AS k FROM (SELECT DISTINCT * FROM harvests)
      WHERE worker_id IS NOT NULL GROUP BY 1)
SELECT w.years, COUNT(*) AS worker_count, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS harvest_count,
       CAST(SUM(p.k) AS BIGINT) AS total_kilos, CAST(SUM(p.k) AS DOUBLE) / COUNT(*) AS kilos_per_worker
FROM w LEFT JOIN p ON w.worker_id = p.worker_id GROUP BY 1
"""

LATE_RECORDED_HARVESTS_SQL = """
SELECT harvest_id, harvested_on, recorded_at, CAST(CAST(recorded_at AS DATE) - harvested_on AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM harvests)
WHERE harvested_on IS NOT NULL AND CAST(recorded_at AS DATE) - harvested_on > 30
"""

HARVEST_TO_SALE_LEAD_TIME_SQL = """
SELECT CAST(year(h.harvested_on) AS INTEGER) AS year, COUNT(*) AS chain_count,
       AVG(d.delivered_on - h.harvested_on) AS avg_days_to_deliver, AVG(s.sold_on - d.delivered_on) AS avg_days_to_sell,
       CAST(MAX(s.sold_on - h.harvested_on) AS INTEGER) AS max_days_total
FROM (SELECT DISTINCT * FROM sale_records) s JOIN (SELECT DISTINCT * FROM deliveries) d ON s.delivery_id = d.delivery_id
JOIN (SELECT DISTINCT * FROM harvests) h ON d.harvest_id = h.harvest_id
WHERE h.harvested_on IS NOT NULL AND d.delivered_on IS NOT NULL AND s.sold_on IS NOT NULL GROUP BY 1
"""

BUYER_MONTHLY_SPEND_SQL = """
SELECT buyer_id, strftime(sold_on, '%Y-%m') AS month, COUNT(*) AS sale_count, SUM(amount) AS total_spent
FROM (SELECT DISTINCT * FROM sale_records) WHERE buyer_id IS NOT NULL AND sold_on IS NOT NULL GROUP BY 1, 2
"""

TOP_BUYERS_BY_YEAR_SQL = """
WITH t AS (SELECT CAST(year(sold_on) AS INTEGER) AS year, buyer_id, SUM(amount) AS total_spent
           FROM (SELECT DISTINCT * FROM sale_records)
           WHERE buyer_id IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_spent DESC, buyer_id) AS position FROM t)
SELECT year, CAST(position AS INTEGER) AS position, buyer_id, CAST(total_spent AS DECIMAL(22,2)) AS total_spent
FROM r WHERE position <= 5
"""

PRICE_OUTLIER_SALES_SQL = """
WITH p AS (SELECT s.sale_id, CAST(year(s.sold_on) AS INTEGER) AS year,
                  CAST(s.amount AS DOUBLE) / d.kilos_delivered AS price
           FROM (SELECT DISTINCT * FROM sale_records) s JOIN (SELECT DISTINCT * FROM deliveries) d
             ON s.delivery_id = d.delivery_id
           WHERE s.amount IS NOT NULL AND s.sold_on IS NOT NULL AND d.kilos_delivered > 0),
m AS (SELECT year, median(price) AS median_price FROM p GROUP BY 1)
SELECT p.sale_id, p.year, p.price, m.median_price, p.price / m.median_price AS ratio
FROM p JOIN m ON p.year = m.year
WHERE p.price > 3 * m.median_price OR p.price < m.median_price / 3
"""

WORKER_LOT_KILOS_SQL = """
SELECT lot_id, worker_id, COUNT(*) AS harvest_count, CAST(SUM(kilos) AS BIGINT) AS total_kilos,
       MIN(harvested_on) AS first_on, MAX(harvested_on) AS last_on
FROM (SELECT DISTINCT * FROM harvests) GROUP BY 1, 2
"""

IDLE_LOTS_SQL = """
SELECT l.lot_id, l.lot_name, l.hectares,
       (SELECT MAX(h.harvested_on) FROM harvests h WHERE h.lot_id = l.lot_id AND h.harvested_on <= DATE '2026-01-21')
         AS last_harvested_on
FROM lots l
WHERE NOT EXISTS (SELECT 1 FROM harvests h WHERE h.lot_id = l.lot_id
                  AND h.harvested_on > DATE '2025-01-21' AND h.harvested_on <= DATE '2026-01-21')
"""

ACTIVE_HARVESTERS_BY_MONTH_SQL = """
SELECT strftime(harvested_on, '%Y-%m') AS month, COUNT(DISTINCT worker_id) AS active_workers,
       CAST(SUM(kilos) AS BIGINT) AS total_kilos,
       CASE WHEN COUNT(DISTINCT worker_id) > 0 THEN CAST(SUM(kilos) AS DOUBLE) / COUNT(DISTINCT worker_id) END
         AS kilos_per_worker
FROM (SELECT DISTINCT * FROM harvests) WHERE harvested_on IS NOT NULL GROUP BY 1
"""

LOT_YIELD_BY_YEAR_SQL = """
WITH t AS (SELECT h.lot_id, CAST(year(h.harvested_on) AS INTEGER) AS year, CAST(SUM(h.kilos) AS BIGINT) AS total_kilos,
                  l.hectares
           FROM (SELECT DISTINCT * FROM harvests) h JOIN lots l ON h.lot_id = l.lot_id
           WHERE h.harvested_on IS NOT NULL GROUP BY 1, 2, 4),
q AS (SELECT *, sign(total_kilos) * ((20000 * abs(CAST(total_kilos AS HUGEINT)) + CAST(hectares * 100 AS HUGEINT))
                                     // NULLIF(2 * CAST(hectares * 100 AS HUGEINT), 0)) AS hundredths FROM t)
SELECT lot_id, year, total_kilos,
       CASE WHEN hectares IS NULL OR hectares <= 0 THEN CAST(0 AS DECIMAL(10,2))
            WHEN abs(hundredths) <= 9999999999 THEN CAST(CAST(hundredths AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))
       END AS yield_per_hectare
FROM q
"""

TRANSPORT_LOSS_BY_LOT_SQL = """
WITH d AS (SELECT harvest_id, SUM(kilos_delivered) AS delivered FROM (SELECT DISTINCT * FROM deliveries)
           WHERE harvest_id IS NOT NULL GROUP BY 1),
t AS (SELECT h.lot_id, CAST(SUM(h.kilos) AS BIGINT) AS harvested_kilos, CAST(SUM(d.delivered) AS BIGINT) AS delivered_kilos
      FROM (SELECT DISTINCT * FROM harvests) h JOIN d ON h.harvest_id = d.harvest_id GROUP BY 1)
SELECT lot_id, harvested_kilos, delivered_kilos, harvested_kilos - delivered_kilos AS loss_kilos,
       CASE WHEN harvested_kilos > 0 THEN CAST(harvested_kilos - delivered_kilos AS DOUBLE) / harvested_kilos END AS loss_ratio
FROM t
"""

REVENUE_PER_KILO_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
s AS (SELECT s.*, strftime(s.sold_on, '%Y-%m') AS month FROM (SELECT DISTINCT * FROM sale_records) s
      WHERE s.sold_on IS NOT NULL AND s.delivery_id IN (SELECT delivery_id FROM d)),
a AS (SELECT month, COUNT(*) AS sale_count, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM s GROUP BY 1),
k AS (SELECT m.month, CAST(SUM(d.kilos_delivered) AS BIGINT) AS kilos_sold
      FROM (SELECT DISTINCT month, delivery_id FROM s) m JOIN d ON m.delivery_id = d.delivery_id GROUP BY 1)
SELECT a.month, a.sale_count, a.revenue, k.kilos_sold,
       CASE WHEN k.kilos_sold > 0 THEN CAST(a.revenue AS DOUBLE) / k.kilos_sold END AS price_per_kilo
FROM a JOIN k ON a.month = k.month
"""

PAYMENT_METHOD_MIX_SQL = """
WITH s AS (SELECT CAST(year(sold_on) AS INTEGER) AS year,
                  CASE WHEN payment_method IS NULL OR trim(payment_method) = '' THEN 'unknown'
                       ELSE lower(trim(payment_method)) END AS method, amount
           FROM (SELECT DISTINCT * FROM sale_records)),
g AS (SELECT year, method, COUNT(*) AS sale_count, SUM(amount) AS revenue FROM s GROUP BY 1, 2)
SELECT year, method, sale_count, revenue,
       CAST(sale_count AS DOUBLE) / SUM(sale_count) OVER (PARTITION BY year) AS share
FROM g
"""

INCOMING_BATCH_SUMMARY_SQL = """
WITH f AS (SELECT i.*,
                  (i.lot_id IS NULL OR i.lot_id IN (SELECT lot_id FROM lots))
                  AND (i.worker_id IS NULL OR i.worker_id IN (SELECT worker_id FROM workers))
                  AND (i.harvested_on IS NULL OR i.harvested_on <= DATE '2026-01-21') AS ok
           FROM incoming_harvests i)
SELECT batch_no, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE ok) AS accepted, COUNT(*) FILTER (WHERE NOT ok) AS rejected,
       CAST(SUM(kilos) FILTER (WHERE ok) AS BIGINT) AS accepted_kilos,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM f GROUP BY 1
"""

RESENT_INCOMING_LINES_SQL = """
WITH r AS (SELECT *, FIRST_VALUE(line_id) OVER (PARTITION BY lot_id, worker_id, harvested_on, kilos
                                                 ORDER BY received_at, line_id) AS original_line_id
           FROM incoming_harvests)
SELECT line_id, original_line_id, batch_no, received_at FROM r WHERE line_id <> original_line_id
"""

WORKER_TASK_ACTIVITY_SQL = """
SELECT worker_id, CAST(date_trunc('month', done_on) AS DATE) AS month_start, COUNT(*) AS task_count,
       COUNT(DISTINCT nfc_normalize(lower(trim(description)))) AS task_kinds, COUNT(DISTINCT lot_id) AS lots_worked
FROM tasks
WHERE done_on IS NOT NULL AND worker_id IN (SELECT worker_id FROM workers WHERE worker_id IS NOT NULL)
GROUP BY 1, 2
"""
