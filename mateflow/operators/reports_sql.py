"""DuckDB SQL stating what the standing reports return, over views named after the tables.

These are independent statements of the report definitions, used to check the Spark operators; copies
of a row under one id are removed with SELECT DISTINCT, since such copies are identical.
"""

PRODUCTION_BY_LOT_SQL = """
SELECT l.lot_id, l.lot_name, l.location, CAST(SUM(h.kilos) AS BIGINT) AS total_kilos
FROM (SELECT DISTINCT * FROM harvests) h JOIN lots l ON h.lot_id = l.lot_id
GROUP BY l.lot_id, l.lot_name, l.location
"""

HARVEST_DETAIL_SQL = """
SELECT h.harvest_id, h.harvested_on, l.lot_name, w.full_name AS harvester_name, h.kilos
FROM (SELECT DISTINCT * FROM harvests) h
JOIN lots l ON h.lot_id = l.lot_id JOIN workers w ON h.worker_id = w.worker_id
"""

ABOVE_AVERAGE_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM sale_records)
SELECT * FROM s
WHERE amount * (SELECT COUNT(amount) FROM s) > (SELECT SUM(amount) FROM s)
"""

HARVESTER_RANKING_SQL = """
SELECT w.worker_id, w.full_name, CAST(SUM(h.kilos) AS BIGINT) AS total_kilos, COUNT(*) AS harvest_count
FROM (SELECT DISTINCT * FROM harvests) h JOIN workers w ON h.worker_id = w.worker_id
GROUP BY w.worker_id, w.full_name
ORDER BY total_kilos DESC NULLS LAST, worker_id
"""

BUYER_SALES_SUMMARY_SQL = """
SELECT b.buyer_id, b.buyer_name, COUNT(*) AS purchase_count, SUM(s.amount) AS total_spent
FROM (SELECT DISTINCT * FROM sale_records) s JOIN buyers b ON s.buyer_id = b.buyer_id
GROUP BY b.buyer_id, b.buyer_name
"""

SALES_BY_AMOUNT_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM sale_records) ORDER BY amount DESC NULLS LAST, sale_id
"""

SALES_BY_DATE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM sale_records) ORDER BY sold_on DESC NULLS LAST, sale_id
"""

MONTHLY_PRODUCTION_SQL = """
SELECT strftime(harvested_on, '%Y-%m') AS month, CAST(SUM(kilos) AS BIGINT) AS total_kilos
FROM (SELECT DISTINCT * FROM harvests) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

YEARLY_PRODUCTION_SQL = """
SELECT CAST(year(harvested_on) AS INTEGER) AS year, CAST(SUM(kilos) AS BIGINT) AS total_kilos
FROM (SELECT DISTINCT * FROM harvests) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

# Yield in hundredths: (20000 * |kilos| + h) // (2 * h) with h the area in hundredths, signed like the kilos.
HARVEST_YIELD_SQL = """
WITH h AS (SELECT DISTINCT harvest_id, lot_id, kilos FROM harvests),
q AS (
  SELECT h.harvest_id, l.hectares,
         sign(h.kilos) * ((20000 * abs(CAST(h.kilos AS HUGEINT)) + CAST(l.hectares * 100 AS HUGEINT))
                          // NULLIF(2 * CAST(l.hectares * 100 AS HUGEINT), 0)) AS hundredths
  FROM h LEFT JOIN lots l ON h.lot_id = l.lot_id)
SELECT harvest_id,
       CASE WHEN hectares IS NULL OR hectares <= 0 THEN CAST(0 AS DECIMAL(10,2))
            WHEN abs(hundredths) <= 9999999999 THEN CAST(CAST(hundredths AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))
       END AS yield_per_hectare
FROM q
"""

WORKER_TENURE_SQL = """
SELECT worker_id, full_name,
       CAST(trunc(((20260121) - (year(started_on) * 10000 + month(started_on) * 100 + day(started_on))) / 10000.0)
            AS INTEGER) AS years
FROM workers
"""

SEASON_PROFILE_SQL = """
SELECT CAST(year(harvested_on) AS INTEGER) AS year,
       CASE WHEN month(harvested_on) IN (3, 4, 5) THEN 'peak' ELSE 'off_peak' END AS season,
       COUNT(*) AS harvest_count, CAST(SUM(kilos) AS BIGINT) AS total_kilos,
       COUNT(*) FILTER (WHERE (month(harvested_on) IN (3, 4, 5) AND kilos BETWEEN 6000 AND 7999)
                           OR (month(harvested_on) NOT IN (3, 4, 5) AND kilos BETWEEN 2500 AND 3999)) AS in_band_count
FROM (SELECT DISTINCT * FROM harvests) WHERE harvested_on IS NOT NULL GROUP BY 1, 2
"""

SEASON_BAND_OUTLIERS_SQL = """
WITH h AS (
  SELECT harvest_id, harvested_on, kilos,
         CASE WHEN month(harvested_on) IN (3, 4, 5) THEN 'peak' ELSE 'off_peak' END AS season
  FROM (SELECT DISTINCT * FROM harvests) WHERE harvested_on IS NOT NULL AND kilos IS NOT NULL),
b AS (SELECT *, CASE season WHEN 'peak' THEN 6000 ELSE 2500 END AS lo,
                CASE season WHEN 'peak' THEN 7999 ELSE 3999 END AS hi FROM h)
SELECT harvest_id, harvested_on, season, kilos,
       CASE WHEN kilos < lo THEN 'below' ELSE 'above' END AS side,
       CAST(CASE WHEN kilos < lo THEN lo - kilos ELSE kilos - hi END AS BIGINT) AS gap
FROM b WHERE kilos < lo OR kilos > hi
"""

MONTHLY_LOT_CALENDAR_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month_start
                FROM range(DATE '2016-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) t(m)),
sums AS (SELECT lot_id, CAST(date_trunc('month', harvested_on) AS DATE) AS month_start, SUM(kilos) AS k
         FROM (SELECT DISTINCT * FROM harvests)
         WHERE lot_id IS NOT NULL AND harvested_on >= DATE '2016-01-01' AND harvested_on < DATE '2026-02-01'
         GROUP BY 1, 2)
SELECT l.lot_id, m.month_start, CAST(COALESCE(s.k, 0) AS BIGINT) AS total_kilos
FROM lots l CROSS JOIN months m LEFT JOIN sums s ON s.lot_id = l.lot_id AND s.month_start = m.month_start
"""

YIELD_FACTS_BY_LOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM sale_records), d AS (SELECT DISTINCT * FROM deliveries),
h AS (SELECT DISTINCT * FROM harvests),
reach AS (SELECT s.sale_id, s.amount, s.sold_on, d.harvest_id
          FROM s JOIN d ON s.delivery_id = d.delivery_id JOIN h ON d.harvest_id = h.harvest_id),
per_harvest AS (SELECT harvest_id, SUM(amount) AS amount, MAX(sold_on) AS last_sold FROM reach GROUP BY 1),
per_lot AS (SELECT h.lot_id, MAX(p.last_sold) AS processed_on, SUM(h.kilos) AS total_kilos, SUM(p.amount) AS total_amount
            FROM per_harvest p JOIN h ON p.harvest_id = h.harvest_id GROUP BY 1),
q AS (SELECT p.*, l.hectares,
             sign(p.total_kilos) * ((20000 * abs(CAST(p.total_kilos AS HUGEINT)) + CAST(l.hectares * 100 AS HUGEINT))
                                    // NULLIF(2 * CAST(l.hectares * 100 AS HUGEINT), 0)) AS hundredths
      FROM per_lot p LEFT JOIN lots l ON p.lot_id = l.lot_id)
SELECT lot_id, processed_on, CAST(total_kilos AS BIGINT) AS total_kilos, CAST(total_amount AS DECIMAL(22,2)) AS total_amount,
       CASE WHEN hectares IS NULL OR hectares <= 0 THEN CAST(0 AS DECIMAL(10,2))
            WHEN abs(hundredths) <= 9999999999 THEN CAST(CAST(hundredths AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))
       END AS yield_per_hectare
FROM q
"""

# The yield facts per lot, buyer and worker, without the surrogate fact id.
YIELD_FACTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM sale_records), d AS (SELECT DISTINCT * FROM deliveries),
h AS (SELECT DISTINCT * FROM harvests),
reach AS (SELECT s.sale_id, s.amount, s.sold_on, s.buyer_id, d.harvest_id
          FROM s JOIN d ON s.delivery_id = d.delivery_id JOIN h ON d.harvest_id = h.harvest_id),
hb AS (SELECT harvest_id, buyer_id, SUM(amount) AS amount, MAX(sold_on) AS last_sold FROM reach GROUP BY 1, 2),
g AS (SELECT h.lot_id, hb.buyer_id, h.worker_id, MAX(hb.last_sold) AS processed_on, SUM(h.kilos) AS total_kilos,
             SUM(hb.amount) AS total_amount
      FROM hb JOIN h ON hb.harvest_id = h.harvest_id GROUP BY 1, 2, 3),
q AS (SELECT g.*, l.hectares, sign(g.total_kilos) * ((20000 * abs(CAST(g.total_kilos AS HUGEINT)) + CAST(l.hectares * 100 AS HUGEINT))
             // NULLIF(2 * CAST(l.hectares * 100 AS HUGEINT), 0)) AS hundredths FROM g LEFT JOIN lots l ON g.lot_id = l.lot_id)
SELECT lot_id, buyer_id, worker_id, processed_on, CAST(total_kilos AS BIGINT) AS total_kilos,
       CAST(total_amount AS DECIMAL(22,2)) AS total_amount,
       CASE WHEN hectares IS NULL OR hectares <= 0 THEN CAST(0 AS DECIMAL(10,2))
            WHEN abs(hundredths) <= 9999999999 THEN CAST(CAST(hundredths AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) END AS yield_per_hectare
FROM q
"""
