-- redelivered_sales_by_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH deliveries AS (
    SELECT store_id, sale_id, COUNT(*) AS n FROM sales_fact GROUP BY store_id, sale_id
)
SELECT store_id, COUNT(*) AS redelivered_sales, CAST(SUM(n - 1) AS BIGINT) AS extra_rows
FROM deliveries
WHERE n > 1
GROUP BY store_id
ORDER BY extra_rows DESC, store_id NULLS LAST
