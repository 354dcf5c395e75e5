-- store_locations: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT DISTINCT s.store_id, s.store_type, s.store_city, s.store_state, s.store_sqft, f.sales_country
FROM store_info s
LEFT JOIN sales_fact f ON s.store_id = f.store_id
