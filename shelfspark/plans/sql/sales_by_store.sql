-- sales_by_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT CAST(store_id AS VARCHAR) AS store_id, CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales
FROM sales_fact
WHERE store_id IS NOT NULL
GROUP BY store_id
HAVING SUM(store_sales) IS NOT NULL
