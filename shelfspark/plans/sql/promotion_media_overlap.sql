-- promotion_media_overlap: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH reached AS (
    SELECT DISTINCT cp.customer_id, p.promotion_name
    FROM customer_promo cp JOIN promotion p ON cp.promotion_id = p.promotion_id
), media AS (
    SELECT * FROM (VALUES ('TV'), ('Radio'), ('Daily Paper'), ('Sunday Paper'), ('Street Flyer'), ('In-Store Coupon'), ('Email'), ('Mobile App'), ('Billboard'), ('Mail Catalog')) AS m(media_type)
), users AS (
    SELECT DISTINCT customer_id, media_type FROM customer_media
), totals AS (
    SELECT promotion_name, COUNT(*) AS reached FROM reached GROUP BY promotion_name
), hits AS (
    SELECT r.promotion_name, u.media_type, COUNT(*) AS customers
    FROM reached r JOIN users u ON r.customer_id = u.customer_id
    GROUP BY r.promotion_name, u.media_type
)
SELECT t.promotion_name, m.media_type, COALESCE(h.customers, 0) AS customers,
       CAST(COALESCE(h.customers, 0) AS DOUBLE) / t.reached AS share
FROM totals t CROSS JOIN media m
LEFT JOIN hits h
  ON h.promotion_name IS NOT DISTINCT FROM t.promotion_name AND h.media_type = m.media_type
