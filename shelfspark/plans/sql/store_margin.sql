-- store_margin: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH totals AS (
    SELECT store_id,
           CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales,
           CAST(SUM(store_cost) AS DECIMAL(28,4)) AS total_costs
    FROM (SELECT DISTINCT ON (sale_id) * FROM sales_fact WHERE store_sales IS NOT NULL AND store_cost IS NOT NULL) WHERE store_id IS NOT NULL
    GROUP BY store_id
    HAVING SUM(store_sales) IS NOT NULL AND SUM(store_cost) IS NOT NULL
)
SELECT store_id, total_sales, total_costs,
       CAST(total_sales - total_costs AS DECIMAL(28,4)) AS gross_margin,
       CASE WHEN total_sales = 0 THEN NULL
            ELSE CAST(total_sales - total_costs AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS margin_ratio
FROM totals
ORDER BY gross_margin DESC, store_id
