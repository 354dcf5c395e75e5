-- avg_sales_costs: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH m AS (
    SELECT CAST(SUM(store_sales) AS DOUBLE) / COUNT(store_sales) AS s,
           CAST(SUM(store_cost) AS DOUBLE) / COUNT(store_cost) AS c
    FROM sales_fact
), r AS (
    SELECT round_even(s * 100, 0) / 100 AS avg_sales, round_even(c * 100, 0) / 100 AS avg_costs FROM m
)
SELECT avg_sales, avg_costs,
       CAST(avg_sales AS VARCHAR) || 'M' AS avg_sales_label,
       CAST(avg_costs AS VARCHAR) || 'M' AS avg_costs_label
FROM r
