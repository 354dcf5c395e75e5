-- store_media_matrix: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH joined AS (
    SELECT cs.store_id, cs.customer_id, cm.media_type
    FROM customer_store cs JOIN customer_media cm ON cs.customer_id = cm.customer_id
)
SELECT store_id,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'TV') AS tv,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Radio') AS radio,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Daily Paper') AS daily_paper,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Sunday Paper') AS sunday_paper,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Street Flyer') AS street_flyer,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'In-Store Coupon') AS in_store_coupon,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Email') AS email,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Mobile App') AS mobile_app,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Billboard') AS billboard,
    COUNT(DISTINCT customer_id) FILTER (WHERE media_type = 'Mail Catalog') AS mail_catalog
FROM joined
GROUP BY store_id
