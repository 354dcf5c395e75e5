-- brand_pair_cooccurrence: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH bought AS (
    SELECT DISTINCT cf.customer_id, fi.brand_name
    FROM customer_food cf JOIN food_info fi ON cf.food_id = fi.food_id
    WHERE cf.customer_id IS NOT NULL AND fi.brand_name IS NOT NULL
)
SELECT x.brand_name AS brand_a, y.brand_name AS brand_b, COUNT(*) AS customers
FROM bought x
JOIN bought y ON x.customer_id = y.customer_id AND x.brand_name < y.brand_name
GROUP BY x.brand_name, y.brand_name
ORDER BY customers DESC, brand_a, brand_b
