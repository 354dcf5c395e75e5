-- store_sales_share: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH totals AS (
    SELECT store_id, SUM(store_sales) AS total
    FROM sales_fact WHERE store_id IS NOT NULL
    GROUP BY store_id HAVING SUM(store_sales) IS NOT NULL
), grand AS (
    SELECT SUM(total) AS g FROM totals
)
SELECT store_id, CAST(total AS DECIMAL(28,4)) AS total_sales,
       CASE WHEN g = 0 THEN NULL ELSE CAST(total AS DOUBLE) / CAST(g AS DOUBLE) END AS share
FROM totals, grand
ORDER BY total DESC, store_id
