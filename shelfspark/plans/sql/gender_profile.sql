-- gender_profile: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT gender, COUNT(customer_id) AS n FROM customer_info GROUP BY gender
), total AS (
    SELECT CAST(SUM(n) AS BIGINT) AS t FROM counts
), rounded AS (
    SELECT gender, n, (20000 * n + t) // (2 * t) AS b FROM counts, total
)
SELECT gender, n AS number_of_customers,
       printf('%d.%02d%%', b // 100, b % 100) AS percentage
FROM rounded
ORDER BY CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 2 END NULLS LAST, gender NULLS LAST
