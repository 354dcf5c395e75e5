-- For every store and date, all lines of the 28 dates up to it.
WITH lines AS (SELECT DISTINCT sale_id, store_id, store_sales, CAST(sold_at AS DATE) AS sold_on FROM sales_fact),
days AS (
    SELECT store_id, CAST(UNNEST(generate_series(MIN(sold_on), (SELECT MAX(sold_on) FROM lines), INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM lines WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT d.store_id, d.sale_date, COUNT(l.sale_id) AS sale_rows_28d,
       CAST(COALESCE(SUM(l.store_sales), 0) AS DECIMAL(28, 4)) AS sales_28d
FROM days d LEFT JOIN lines l ON l.store_id = d.store_id AND l.sold_on BETWEEN d.sale_date - 27 AND d.sale_date
GROUP BY d.store_id, d.sale_date
