-- brand_reach: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT fi.brand_name, COUNT(*) AS purchase_rows, COUNT(DISTINCT cf.customer_id) AS distinct_customers
FROM customer_food cf
JOIN food_info fi ON cf.food_id = fi.food_id
GROUP BY fi.brand_name
ORDER BY distinct_customers DESC, purchase_rows DESC, fi.brand_name NULLS LAST
