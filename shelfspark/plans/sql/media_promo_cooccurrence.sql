-- media_promo_cooccurrence: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH joined AS (
    SELECT cm.customer_id, cm.media_type, p.promotion_name
    FROM customer_media cm
    JOIN customer_promo cp ON cm.customer_id = cp.customer_id
    JOIN promotion p ON cp.promotion_id = p.promotion_id
)
SELECT media_type, promotion_name, COUNT(*) AS joined_rows,
       COUNT(DISTINCT customer_id) AS distinct_customers
FROM joined
GROUP BY media_type, promotion_name
ORDER BY joined_rows DESC, media_type NULLS LAST, promotion_name NULLS LAST
