-- store_income_matrix: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH joined AS (
    SELECT cs.store_id, c.avg_yearly_income
    FROM customer_store cs JOIN customer_info c ON cs.customer_id = c.customer_id
)
SELECT store_id,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$10K - $30K') AS DOUBLE) / COUNT(*) AS income_10k_30k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$30K - $50K') AS DOUBLE) / COUNT(*) AS income_30k_50k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$50K - $70K') AS DOUBLE) / COUNT(*) AS income_50k_70k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$70K - $90K') AS DOUBLE) / COUNT(*) AS income_70k_90k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$90K - $110K') AS DOUBLE) / COUNT(*) AS income_90k_110k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$110K - $130K') AS DOUBLE) / COUNT(*) AS income_110k_130k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$130K - $150K') AS DOUBLE) / COUNT(*) AS income_130k_150k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income = '$150K +') AS DOUBLE) / COUNT(*) AS income_150k_share,
    CAST(COUNT(*) FILTER (WHERE avg_yearly_income IS NULL OR avg_yearly_income NOT IN ('$10K - $30K', '$30K - $50K', '$50K - $70K', '$70K - $90K', '$90K - $110K', '$110K - $130K', '$130K - $150K', '$150K +')) AS DOUBLE) / COUNT(*) AS income_other_share
FROM joined
GROUP BY store_id
