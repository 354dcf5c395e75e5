-- sales_costs_long: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH totals AS (
    SELECT CAST(store_id AS VARCHAR) AS store_id,
           CAST(SUM(store_sales) AS DECIMAL(28,4)) AS s,
           CAST(SUM(store_cost) AS DECIMAL(28,4)) AS c
    FROM sales_fact WHERE store_id IS NOT NULL
    GROUP BY store_id
    HAVING SUM(store_sales) IS NOT NULL AND SUM(store_cost) IS NOT NULL
)
SELECT store_id, variable, value FROM (
    SELECT store_id, 'total_sales' AS variable, s AS value, 0 AS block FROM totals
    UNION ALL
    SELECT store_id, 'total_costs' AS variable, c AS value, 1 AS block FROM totals
)
ORDER BY block
