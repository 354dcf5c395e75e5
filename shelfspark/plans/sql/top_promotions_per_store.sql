-- top_promotions_per_store: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT cs.store_id, p.promotion_name, COUNT(DISTINCT cs.customer_id) AS customers
    FROM customer_store cs
    JOIN customer_promo cp ON cs.customer_id = cp.customer_id
    JOIN promotion p ON cp.promotion_id = p.promotion_id
    GROUP BY cs.store_id, p.promotion_name
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (
        PARTITION BY store_id ORDER BY customers DESC, promotion_name NULLS LAST) AS INTEGER) AS rank
    FROM counts
)
SELECT store_id, rank, promotion_name, customers
FROM ranked WHERE rank <= 10
ORDER BY store_id NULLS LAST, rank
