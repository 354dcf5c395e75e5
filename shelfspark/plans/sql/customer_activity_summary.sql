-- customer_activity_summary: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT a.customer_id,
       COALESCE(f.purchases, 0) AS purchases, COALESCE(f.foods, 0) AS foods,
       COALESCE(s.stores, 0) AS stores, COALESCE(p.promotions, 0) AS promotions,
       COALESCE(m.media, 0) AS media
FROM (SELECT DISTINCT customer_id FROM customer_info) a
LEFT JOIN (SELECT customer_id, COUNT(*) AS purchases, COUNT(DISTINCT food_id) AS foods
           FROM customer_food GROUP BY customer_id) f ON a.customer_id = f.customer_id
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT store_id) AS stores
           FROM customer_store GROUP BY customer_id) s ON a.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT promotion_id) AS promotions
           FROM customer_promo GROUP BY customer_id) p ON a.customer_id = p.customer_id
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT media_type) AS media
           FROM customer_media GROUP BY customer_id) m ON a.customer_id = m.customer_id
