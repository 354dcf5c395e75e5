-- brand_store_coverage: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH stocked AS (
    SELECT fi.brand_name, fs.store_id
    FROM food_store fs JOIN food_info fi ON fs.food_id = fi.food_id
    WHERE fs.store_id IS NOT NULL AND fi.brand_name IS NOT NULL
), per_brand AS (
    SELECT brand_name, COUNT(DISTINCT store_id) AS stores FROM stocked GROUP BY brand_name
), everywhere AS (
    SELECT COUNT(DISTINCT store_id) AS n FROM food_store WHERE store_id IS NOT NULL
)
SELECT brand_name, stores, CAST(stores AS DOUBLE) / n AS store_share
FROM per_brand, everywhere
ORDER BY stores DESC, brand_name
