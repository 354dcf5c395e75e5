-- overview_counts: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT
    (SELECT COUNT(*) FROM customer_info) AS total_customer,
    (SELECT COUNT(*) FROM store_info) AS total_store,
    (SELECT COUNT(*) FROM food_info) AS total_food
