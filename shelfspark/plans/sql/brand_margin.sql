-- brand_margin: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH line AS (
    SELECT DISTINCT sale_id, store_sales, store_cost FROM sales_fact
    WHERE store_sales IS NOT NULL AND store_cost IS NOT NULL
), sold AS (SELECT DISTINCT sale_id, food_id FROM sale_food)
SELECT brand_name, COUNT(*) AS sale_rows,
       CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(SUM(store_cost) AS DECIMAL(28,4)) AS total_costs,
       CAST(SUM(store_sales) - SUM(store_cost) AS DECIMAL(28,4)) AS gross_margin,
       CAST(SUM(store_sales) - SUM(store_cost) AS DOUBLE) / NULLIF(CAST(SUM(store_sales) AS DOUBLE), 0) AS margin_ratio
FROM line LEFT JOIN sold USING (sale_id) LEFT JOIN food_info USING (food_id)
GROUP BY brand_name
