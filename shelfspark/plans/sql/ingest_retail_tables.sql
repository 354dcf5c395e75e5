-- ingest_retail_tables: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT 'customer_info' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM customer_info
UNION ALL
SELECT 'store_info' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM store_info
UNION ALL
SELECT 'food_info' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM food_info
UNION ALL
SELECT 'promotion' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM promotion
UNION ALL
SELECT 'sales_fact' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM sales_fact
UNION ALL
SELECT 'customer_food' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM customer_food
UNION ALL
SELECT 'food_store' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM food_store
UNION ALL
SELECT 'customer_store' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM customer_store
UNION ALL
SELECT 'customer_promo' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM customer_promo
UNION ALL
SELECT 'customer_media' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, TRUE AS accepted FROM customer_media
