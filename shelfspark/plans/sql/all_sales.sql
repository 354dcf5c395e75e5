-- all_sales: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT sale_id, store_id, store_sales, store_cost, sales_country, sold_at, ingested_at
FROM sales_fact
