-- stores_per_city: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH locations AS (
    SELECT DISTINCT s.store_id, s.store_type, s.store_city, s.store_state, s.store_sqft, f.sales_country
    FROM store_info s LEFT JOIN sales_fact f ON s.store_id = f.store_id
)
SELECT store_city, store_state, COUNT(*) AS count
FROM locations
WHERE store_city IS NOT NULL AND store_state IS NOT NULL
GROUP BY store_city, store_state
