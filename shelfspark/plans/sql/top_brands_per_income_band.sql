-- top_brands_per_income_band: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT c.avg_yearly_income, fi.brand_name, COUNT(*) AS purchase_rows
    FROM customer_info c
    JOIN customer_food cf ON c.customer_id = cf.customer_id
    JOIN food_info fi ON cf.food_id = fi.food_id
    GROUP BY c.avg_yearly_income, fi.brand_name
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (
        PARTITION BY avg_yearly_income ORDER BY purchase_rows DESC, brand_name NULLS LAST) AS INTEGER) AS rank
    FROM counts
)
SELECT avg_yearly_income, rank, brand_name, purchase_rows
FROM ranked WHERE rank <= 10
ORDER BY CASE avg_yearly_income WHEN '$10K - $30K' THEN 1 WHEN '$30K - $50K' THEN 2 WHEN '$50K - $70K' THEN 3 WHEN '$70K - $90K' THEN 4 WHEN '$90K - $110K' THEN 5 WHEN '$110K - $130K' THEN 6 WHEN '$130K - $150K' THEN 7 WHEN '$150K +' THEN 8 END NULLS LAST, avg_yearly_income NULLS LAST, rank
