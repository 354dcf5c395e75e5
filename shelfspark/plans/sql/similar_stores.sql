-- All pairs of stores.
WITH stocked AS (SELECT DISTINCT store_id, food_id FROM food_store WHERE store_id IS NOT NULL),
sizes AS (SELECT store_id, COUNT(*) AS n FROM stocked GROUP BY store_id),
pairs AS (
    SELECT a.store_id AS store_a, b.store_id AS store_b, COUNT(*) AS shared_foods
    FROM stocked a JOIN stocked b ON a.food_id = b.food_id AND a.store_id < b.store_id GROUP BY ALL
)
SELECT store_a, store_b, shared_foods, x.n + y.n - shared_foods AS all_foods, shared_foods / (x.n + y.n - shared_foods) AS overlap
FROM pairs JOIN sizes x ON x.store_id = store_a JOIN sizes y ON y.store_id = store_b
WHERE 10 * shared_foods >= 3 * (x.n + y.n - shared_foods)
