-- education_profile: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
WITH counts AS (
    SELECT education, COUNT(customer_id) AS n FROM customer_info GROUP BY education
), total AS (
    SELECT CAST(SUM(n) AS BIGINT) AS t FROM counts
), rounded AS (
    SELECT education, n, (20000 * n + t) // (2 * t) AS b FROM counts, total
)
SELECT education, n AS number_of_customers,
       printf('%d.%02d%%', b // 100, b % 100) AS percentage
FROM rounded
ORDER BY CASE education WHEN 'Graduate Degree' THEN 1 WHEN 'Partial College' THEN 2 WHEN 'High School Degree' THEN 3 WHEN 'Bachelors Degree' THEN 4 WHEN 'Partial High School' THEN 5 END NULLS LAST, education NULLS LAST
