-- brand_gaps_per_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT cs.store_id, f.brand_name, COUNT(DISTINCT cs.customer_id) AS customers
FROM (SELECT DISTINCT customer_id, store_id FROM customer_store) cs
JOIN (SELECT DISTINCT customer_id, food_id FROM customer_food) cf USING (customer_id)
JOIN food_info f USING (food_id)
WHERE f.brand_name IS NOT NULL
  AND cs.store_id IN (SELECT store_id FROM store_info)
  AND (cs.store_id, f.brand_name) NOT IN (
      SELECT (fs.store_id, g.brand_name) FROM food_store fs JOIN food_info g USING (food_id)
      WHERE fs.store_id IS NOT NULL AND g.brand_name IS NOT NULL)
GROUP BY ALL
