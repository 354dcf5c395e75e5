SELECT f.sales_country, s.store_state, s.store_type,
       GROUPING(f.sales_country) = 1 AS all_countries, GROUPING(s.store_state) = 1 AS all_states, GROUPING(s.store_type) = 1 AS all_types,
       COUNT(*) AS sales_rows, CAST(SUM(f.store_sales) AS DECIMAL(28, 4)) AS total_sales, CAST(SUM(f.store_cost) AS DECIMAL(28, 4)) AS total_costs
FROM sales_fact f LEFT JOIN store_info s ON s.store_id = f.store_id
GROUP BY CUBE (f.sales_country, s.store_state, s.store_type)
