-- One scan over each store's distinct sale times.
WITH times AS (SELECT DISTINCT store_id, sold_at FROM sales_fact WHERE store_id IS NOT NULL),
gaps AS (
    SELECT store_id, LAG(sold_at) OVER (PARTITION BY store_id ORDER BY sold_at) AS gap_start, sold_at AS gap_end FROM times
), measured AS (
    SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS length FROM gaps WHERE gap_start IS NOT NULL
), stores AS (SELECT store_id, SUM(length)::HUGEINT AS span, COUNT(*) AS n FROM measured GROUP BY store_id)
SELECT m.store_id, m.gap_start, m.gap_end, m.length // 1000000 AS gap_seconds
FROM measured m JOIN stores s ON s.store_id = m.store_id WHERE m.length::HUGEINT * s.n > 10 * s.span
