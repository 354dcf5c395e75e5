-- media_usage: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT media_type, COUNT(media_type) AS number_of_customer
FROM customer_media
GROUP BY media_type
ORDER BY number_of_customer DESC, media_type NULLS LAST
