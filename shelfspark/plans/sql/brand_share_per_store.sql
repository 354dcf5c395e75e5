-- brand_share_per_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT fs.store_id, fi.brand_name, COUNT(*) AS food_rows
    FROM food_store fs LEFT JOIN food_info fi ON fs.food_id = fi.food_id
    GROUP BY fs.store_id, fi.brand_name
)
SELECT store_id, brand_name, food_rows,
       CAST(food_rows AS DOUBLE) / SUM(food_rows) OVER (PARTITION BY store_id) AS share
FROM counts
