-- income_share: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT avg_yearly_income, COUNT(customer_id) AS n FROM customer_info GROUP BY avg_yearly_income
)
SELECT avg_yearly_income, n AS number_of_customers,
       CAST(n AS DOUBLE) / SUM(n) OVER () AS percentage
FROM counts
ORDER BY CASE avg_yearly_income WHEN '$10K - $30K' THEN 1 WHEN '$30K - $50K' THEN 2 WHEN '$50K - $70K' THEN 3 WHEN '$70K - $90K' THEN 4 WHEN '$90K - $110K' THEN 5 WHEN '$110K - $130K' THEN 6 WHEN '$130K - $150K' THEN 7 WHEN '$150K +' THEN 8 END NULLS LAST, avg_yearly_income NULLS LAST
