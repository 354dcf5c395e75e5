-- daily_store_sales_on_time: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT store_id, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, COUNT(*) AS sale_rows,
       CAST(SUM(store_sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(SUM(store_cost) AS DECIMAL(28,4)) AS total_costs
FROM (SELECT DISTINCT * FROM sales_fact
      WHERE store_id IS NOT NULL
        AND epoch_us(ingested_at) - epoch_us(sold_at) <= CAST(172800000000 AS BIGINT))
GROUP BY ALL
