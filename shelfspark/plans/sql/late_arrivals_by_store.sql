-- late_arrivals_by_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH delays AS (
    SELECT store_id, epoch_us(ingested_at) - epoch_us(sold_at) AS d FROM sales_fact
)
SELECT store_id,
       COUNT(*) FILTER (WHERE d > CAST(172800000000 AS BIGINT)) AS late_rows,
       COUNT(*) AS total_rows,
       CAST(floor(MAX(d) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays
GROUP BY store_id
HAVING COUNT(*) FILTER (WHERE d > CAST(172800000000 AS BIGINT)) > 0
ORDER BY late_rows DESC, store_id NULLS LAST
