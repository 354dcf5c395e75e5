-- store_income_long: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH joined AS (
    SELECT cs.store_id, c.avg_yearly_income
    FROM customer_store cs JOIN customer_info c ON cs.customer_id = c.customer_id
), stores AS (
    SELECT DISTINCT store_id FROM joined
), bands AS (
    SELECT * FROM (VALUES ('$10K - $30K'), ('$30K - $50K'), ('$50K - $70K'), ('$70K - $90K'), ('$90K - $110K'), ('$110K - $130K'), ('$130K - $150K'), ('$150K +')) AS b(avg_yearly_income)
), counts AS (
    SELECT store_id, avg_yearly_income, COUNT(*) AS n FROM joined GROUP BY ALL
)
SELECT s.store_id, b.avg_yearly_income, COALESCE(c.n, 0) AS count
FROM stores s CROSS JOIN bands b
LEFT JOIN counts c
  ON c.store_id IS NOT DISTINCT FROM s.store_id AND c.avg_yearly_income = b.avg_yearly_income
