-- store_scorecard: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT s.store_id, s.store_type,
       COALESCE(a.sales_rows, 0) AS sales_rows, a.total_sales, a.total_costs,
       COALESCE(c.customers, 0) AS customers, COALESCE(f.foods, 0) AS foods
FROM store_info s
LEFT JOIN (
    SELECT store_id, COUNT(*) AS sales_rows,
           CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales,
           CAST(SUM(store_cost) AS DECIMAL(28,4)) AS total_costs
    FROM sales_fact GROUP BY store_id
) a ON s.store_id = a.store_id
LEFT JOIN (
    SELECT store_id, COUNT(DISTINCT customer_id) AS customers FROM customer_store GROUP BY store_id
) c ON s.store_id = c.store_id
LEFT JOIN (
    SELECT store_id, COUNT(DISTINCT food_id) AS foods FROM food_store GROUP BY store_id
) f ON s.store_id = f.store_id
