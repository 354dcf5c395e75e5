-- sales_by_store_type_state: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT si.store_type, si.store_state, COUNT(*) AS sales_rows,
       CAST(SUM(sf.store_sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(SUM(sf.store_cost) AS DECIMAL(28,4)) AS total_costs
FROM sales_fact sf
JOIN store_info si ON sf.store_id = si.store_id
GROUP BY si.store_type, si.store_state
ORDER BY total_sales DESC NULLS LAST, si.store_type NULLS LAST, si.store_state NULLS LAST
