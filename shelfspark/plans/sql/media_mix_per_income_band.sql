-- media_mix_per_income_band: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT c.avg_yearly_income, cm.media_type, COUNT(DISTINCT cm.customer_id) AS customers
    FROM customer_info c JOIN customer_media cm ON c.customer_id = cm.customer_id
    GROUP BY c.avg_yearly_income, cm.media_type
)
SELECT avg_yearly_income, media_type, customers,
       CAST(customers AS DOUBLE) / SUM(customers) OVER (PARTITION BY avg_yearly_income) AS share
FROM counts
