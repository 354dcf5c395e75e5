-- refunds_by_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT store_id,
       COUNT(*) FILTER (WHERE store_sales < 0) AS refund_rows,
       CAST(-SUM(store_sales) FILTER (WHERE store_sales < 0) AS DECIMAL(28,4)) AS refunded_amount,
       COUNT(*) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE store_sales < 0) AS DOUBLE) / COUNT(*) AS refund_share
FROM sales_fact
WHERE store_id IS NOT NULL
GROUP BY store_id
HAVING COUNT(*) FILTER (WHERE store_sales < 0) > 0
ORDER BY refunded_amount DESC, store_id
