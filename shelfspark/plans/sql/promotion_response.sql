-- promotion_response: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH customer_purchases AS (
    SELECT c.customer_id, COUNT(cf.customer_id) AS bought
    FROM (SELECT DISTINCT customer_id FROM customer_info) c LEFT JOIN customer_food cf USING (customer_id)
    GROUP BY c.customer_id
), reach AS (
    SELECT DISTINCT promotion_name, customer_id FROM customer_promo JOIN promotion USING (promotion_id)
)
SELECT n.promotion_name,
       COUNT(r.customer_id) AS reached_customers,
       AVG(p.bought) FILTER (r.customer_id IS NOT NULL) AS reached_mean_purchases,
       COUNT(*) FILTER (r.customer_id IS NULL) AS other_customers,
       AVG(p.bought) FILTER (r.customer_id IS NULL) AS other_mean_purchases
FROM (SELECT DISTINCT promotion_name FROM promotion) n
CROSS JOIN customer_purchases p
LEFT JOIN reach r ON r.customer_id = p.customer_id AND r.promotion_name IS NOT DISTINCT FROM n.promotion_name
GROUP BY n.promotion_name
