-- For every close at which a line of a store and day arrived: all of its lines that had arrived by then.
WITH lines AS (
    SELECT DISTINCT sale_id, store_id, store_sales, CAST(sold_at AS DATE) AS sale_date, CAST(ingested_at AS DATE) AS close_date
    FROM sales_fact WHERE store_id IS NOT NULL
), closes AS (SELECT DISTINCT store_id, sale_date, close_date FROM lines)
SELECT c.store_id, c.sale_date, c.close_date,
       (SELECT MIN(n.close_date) FROM closes n
        WHERE n.store_id = c.store_id AND n.sale_date = c.sale_date AND n.close_date > c.close_date) AS next_close_date,
       COUNT(*) AS known_rows, CAST(SUM(l.store_sales) AS DECIMAL(28, 4)) AS known_sales
FROM closes c JOIN lines l ON l.store_id = c.store_id AND l.sale_date = c.sale_date AND l.close_date <= c.close_date
GROUP BY c.store_id, c.sale_date, c.close_date
