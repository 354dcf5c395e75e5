-- sales_by_country: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT sales_country, COUNT(*) AS sales_rows,
       CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(SUM(store_cost) AS DECIMAL(28,4)) AS total_costs,
       COUNT(DISTINCT store_id) AS stores
FROM sales_fact
GROUP BY sales_country
ORDER BY sales_rows DESC, sales_country NULLS LAST
