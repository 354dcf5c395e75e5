-- monthly_store_sales: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT store_id,
       CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS sale_month,
       COUNT(*) AS sales_rows,
       CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(SUM(store_cost) AS DECIMAL(28,4)) AS total_costs
FROM sales_fact
WHERE store_id IS NOT NULL
GROUP BY ALL
ORDER BY store_id, sale_month
